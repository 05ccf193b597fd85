"""Attribute audit events to the tables whose storage they touched.

Two rules:

* **segment** (the default): an event of date ``d`` on path ``P`` belongs to a
  snapshot row of date ``d`` whose location ``L`` (on the default file
  system, prefix and trailing ``/`` removed) equals ``P`` or encloses it by
  whole path segments.  Each path is exploded into its segment prefixes and
  equi-joined on ``(date, prefix)``.
* **contains**: the older substring rule, kept for comparison: ``"src=" + P``
  contains the stored ``src``.  So ``/w/a_bak/x`` also counts for ``/w/a``,
  and a ``src`` ending in ``/`` misses the directory itself.

Neither rule compares every event with every table.  The table side is
broadcast only after its row count is proven below a bound; beyond it the
join shuffles on ``(date, prefix)`` after a broadcast semi-join (when the key
set itself is small) has removed prefixes that are no table's location, such
as the warehouse root that every event shares.  Adaptive execution splits a
hot table's partition if one table takes a large share of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions import paths
from lakewatch.session import at_most, checkpointed, key_side
from lakewatch.settings import DEFAULT

ATTRIBUTED_COLUMNS = ["date", "db", "table_name", "location", "cmd", "path"]


def table_keys(snapshot: DataFrame, fs_prefix: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows with the ``key`` an event path is matched against."""
    return (snapshot.select("date", "db", "table_name", "location", *extra,
                            paths.log_path_key("location", fs_prefix).alias("key"))
            .where(F.col("key").isNotNull() & F.col("date").isNotNull()))


def _segment_join(events: DataFrame, tables: DataFrame, max_broadcast_rows: int,
                  carry: list[str], stats=None) -> DataFrame:
    small, lo, hi = stats or key_side(tables, "key", max_broadcast_rows)
    if small:
        exploded = paths.explode_prefixes(events.select(*carry), "path", "key", lo, hi)
        return exploded.join(F.broadcast(tables), ["date", "key"])
    return _enclosing(events.select(*carry), tables, max_broadcast_rows, lo, hi).join(tables, ["date", "key"])


def _enclosing(events: DataFrame, tables: DataFrame, max_broadcast_rows: int, lo: int, hi: int) -> DataFrame:
    """Each event with every prefix of its path that may be a table's ``key``."""
    # Only prefixes as deep as some table key can match: shallower ones (the
    # warehouse root, shared by every event) are never generated.
    exploded = paths.explode_prefixes(events, "path", "key", lo, hi)
    keyset = tables.select("key").distinct()
    if at_most(keyset, max_broadcast_rows):
        exploded = exploded.join(F.broadcast(keyset), "key", "left_semi")
    return exploded


def attribute_segment(events: DataFrame, snapshot: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                      max_broadcast_rows: int = DEFAULT.broadcast_rows, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (event, enclosing snapshot table), with the event's columns ``carry``; repeated events repeat."""
    tables = table_keys(snapshot, fs_prefix)
    ev = events.where(F.col("date").isNotNull() & F.col("path").isNotNull())
    joined = _segment_join(ev, tables, max_broadcast_rows, ["date", "cmd", "path", *carry])
    return joined.select(*ATTRIBUTED_COLUMNS, *carry)


def segment_access_counts(events: DataFrame, snapshot: DataFrame,
                          fs_prefix: str = DEFAULT.fs_prefix,
                          max_broadcast_rows: int = DEFAULT.broadcast_rows,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Attributed events counted per (``carry``..., date, db, table_name, location, cmd).

    With a broadcastable table side, events are attributed and counted with
    no shuffle of events at all (the count is partially aggregated before its
    shuffle).  Otherwise the snapshot is first brought down to a row per table and
    month (see :func:`monthly_access_counts`).

    ``carry`` names event columns kept in the grouping (such as the user).
    """
    tables = table_keys(snapshot, fs_prefix)
    stats = key_side(tables, "key", max_broadcast_rows)
    if not stats[0]:
        return monthly_access_counts(events, monthly_tables(snapshot, fs_prefix), max_broadcast_rows, carry)
    # No shuffle of events: attribute each one and count map-side first.
    ev = events.where(F.col("date").isNotNull() & F.col("path").isNotNull())
    joined = _segment_join(ev, tables, max_broadcast_rows, [*carry, "date", "cmd", "path"], stats)
    return (joined.groupBy(*carry, "date", "db", "table_name", "location", "cmd")
            .agg(F.count(F.lit(1)).alias("cmdcount")))


def monthly_tables(snapshot: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                   visible_from: str | None = None) -> DataFrame:
    """Snapshot rows brought down to one row per table, location and month.

    Daily snapshots repeat a table's names and location every day.  Here ``days`` holds
    the number of rows of each day of the ``month`` instead.  ``visible_from`` names a
    date column; ``wait`` is the number of days from a row's own date to it, or NULL.
    """
    wait = F.date_diff(F.col(visible_from), F.col("date")) if visible_from else F.lit(None).cast("int")
    day = F.dayofmonth("date")
    return (table_keys(snapshot, fs_prefix, (visible_from,) if visible_from else ())
            .groupBy(F.trunc("date", "month").alias("month"), "db", "table_name", "location", wait.alias("wait"))
            .agg(F.array(*[F.count_if(day == i) for i in range(1, 32)]).alias("days"))
            .withColumn("key", paths.log_path_key("location", fs_prefix)))


def monthly_access_counts(events: DataFrame, tables: DataFrame,
                          max_broadcast_rows: int = DEFAULT.broadcast_rows,
                          carry: tuple[str, ...] = (), table_columns: tuple[str, ...] = ()) -> DataFrame:
    """What :func:`segment_access_counts` returns, from the rows of :func:`monthly_tables`.

    Events are first counted per (``carry``..., date, cmd, enclosing directory), so that one
    row stands for all files of a table and names join only finished counts.  The last
    grouping includes the directory, by which the rows are already dealt out: it needs no
    further shuffle.

    A table row with a ``wait`` matches only events whose ``log_day`` (then one of
    ``carry``) is at least that many days after its date.  ``table_columns`` names further
    columns of ``tables``, fixed by the location, to return.
    """
    small, lo, hi = key_side(tables, "key", max_broadcast_rows)
    ev = events.where(F.col("date").isNotNull() & F.col("path").isNotNull())
    # Only prefixes as deep as some table key can match: shallower ones (the
    # warehouse root, shared by every event) are never generated.
    found = paths.explode_prefixes(ev.select(*carry, "date", "cmd", "path"), "path", "key", lo, hi)
    # Most prefixes are no table's location. Hashes of the keys drop them early; the join below compares
    # the keys themselves. A hash takes about a fifth of the room of a table's row.
    codes = tables.select(F.xxhash64("key").alias("code"))
    if small or at_most(codes := codes.distinct(), 5 * max_broadcast_rows):
        found = found.join(F.broadcast(codes), F.xxhash64("key") == F.col("code"), "left_semi")
    counted = (found.groupBy(*carry, "date", "cmd", "key").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("month", F.trunc("date", "month")))
    joined = counted.join(F.broadcast(tables) if small else tables, ["month", "key"])
    rows = F.get("days", F.dayofmonth("date") - 1)
    joined = joined.where(rows > 0)
    if "log_day" in carry:
        joined = joined.where(F.col("wait").isNull() | (F.date_add("date", F.col("wait")) <= F.col("log_day")))
    out = [*carry, "date", "db", "table_name", "location", "cmd", *table_columns]
    return (joined.groupBy(*out, "month", "key").agg(F.sum(F.col("n") * rows).alias("cmdcount"))
            .select(*out, "cmdcount"))


# --- the substring rule --------------------------------------------------

_NO_PARENT = "\u0000"


def _count_of(text: F.Column, sub: str) -> F.Column:
    """Occurrences of ``sub`` in ``text`` (``sub`` cannot overlap itself)."""
    return (F.length(text) - F.length(F.replace(text, F.lit(sub), F.lit("")))) / len(sub)


def _explode_anchors(df: DataFrame) -> DataFrame:
    """One row per anchor of ``path``: the suffixes that follow ``src=`` in
    ``"src=" + path``, i.e. the path itself and the text after each ``src=``
    inside it."""
    n = _count_of(F.col("path"), "src=").cast("int")
    i = F.col("__anchor")
    after = F.call_function("substring_index", F.col("path"), F.lit("src="), -(n - i + 1))
    return (df.select("*", F.explode(F.sequence(F.lit(0), n)).alias("__anchor"))
            .withColumn("anchor", F.when(i == 0, F.col("path")).otherwise(after))
            .drop("__anchor"))


def _explode_split_points(df: DataFrame) -> DataFrame:
    """One row per segment of ``anchor``: ``parent`` (the text before it, a
    sentinel for the first segment) and the ``segment`` itself."""
    j = F.col("__seg")
    head = F.call_function("substring_index", F.col("anchor"), F.lit("/"), j)
    parent = F.call_function("substring_index", F.col("anchor"), F.lit("/"), j - 1)
    return (df.select("*", F.explode(F.sequence(F.lit(1), paths.segment_count("anchor")))
                      .alias("__seg"))
            .withColumn("parent", F.when(j == 1, F.lit(_NO_PARENT)).otherwise(parent))
            .withColumn("segment", F.call_function("substring_index", head, F.lit("/"),
                                                   F.lit(-1)))
            .drop("__seg", "anchor"))


def _explode_leaves(df: DataFrame, shortest: int, longest: int) -> DataFrame:
    """One row per character prefix of ``segment`` whose length lies between
    ``shortest`` and ``longest`` (the leaf lengths that occur among tables)."""
    c = F.col("__len")
    top = F.least(F.length("segment"), F.lit(longest))
    return (df.where(F.length("segment") >= shortest)
            .select("*", F.explode(F.sequence(F.lit(shortest), top)).alias("__len"))
            .withColumn("leaf", F.substr(F.col("segment"), F.lit(1), c))
            .drop("__len", "segment"))


def attribute_contains(events: DataFrame, snapshot: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                       max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """The substring rule as exact equi-joins.

    The snapshot's stored ``src`` is used when present (else it is derived
    from the location).  For a stored ``src = "src=" + K``, ``"src=" + P`` contains it exactly when
    some anchor ``A`` of ``P`` (see :func:`_explode_anchors`) starts with ``K``.  With
    ``K = parent/leaf``, that means ``A`` has a segment following ``parent``
    that starts with ``leaf``.  So the join key is ``(date, parent, leaf)``,
    and each event contributes the character prefixes of the few segments
    whose parent is some table's parent: linear work, no candidate pairs.

    Rows whose ``src`` does not start with ``src=`` (the location lacked the
    prefix) are matched from each ``/`` of the text on, or, if they hold no
    ``/``, against the substrings of its segments.
    """
    src = (F.col("src") if "src" in snapshot.columns
           else paths.location_match_key("location", fs_prefix))
    snap = snapshot.select("date", "db", "table_name", "location", src.alias("src"))
    snap = snap.where(F.col("src").isNotNull() & F.col("date").isNotNull())
    ev = (events.where(F.col("date").isNotNull() & F.col("path").isNotNull())
          .select("date", "cmd", "path"))
    unanchored = snap.where(~F.col("src").startswith("src="))
    slash_free = unanchored.where(~F.col("src").contains("/"))
    has_unanchored = not at_most(unanchored, 0)
    if has_unanchored:
        # All branches below read the events: materialize them once.
        ev = checkpointed(ev.withColumn("event_id", F.monotonically_increasing_id()))

    k = F.substr(F.col("src"), F.lit(5))
    anchored = snap.where(F.col("src").startswith("src=")).select(
        "date", "db", "table_name", "location", "src",
        F.when(k.contains("/"), F.regexp_extract(k, r"^(.*)/[^/]*$", 1))
        .otherwise(F.lit(_NO_PARENT)).alias("parent"),
        F.regexp_extract(k, r"([^/]*)$", 1).alias("leaf"))

    at = F.length("path") - F.length("anchor") + 1  # where the anchor's "src=" stands in "src=" + path
    points = _explode_split_points(
        _explode_anchors(ev.select("date", "cmd", "path")).withColumn("at", at))
    parents = anchored.select("parent").distinct()
    if at_most(parents, max_broadcast_rows):
        parents = F.broadcast(parents)
    shortest, longest = anchored.agg(F.min(F.length("leaf")), F.max(F.length("leaf"))).first()
    candidates = _explode_leaves(points.join(parents, "parent", "left_semi"),
                                 shortest or 0, longest or 0)
    side = anchored
    if at_most(anchored, max_broadcast_rows):
        side = F.broadcast(anchored)
    # An event reaches one table through several anchors when its path itself contains "src=":
    # only the first one counts.
    first = F.call_function("instr", F.concat(F.lit("src="), F.col("path")), F.col("src"))
    matched = (candidates.join(side, ["date", "parent", "leaf"]).where(F.col("at") == first)
               .select(*ATTRIBUTED_COLUMNS))

    if not has_unanchored:
        return matched
    sloped = _slashed_matches(ev, unanchored.where(F.col("src").contains("/")),
                              max_broadcast_rows)
    other = _segment_matches(ev, slash_free, max_broadcast_rows)
    return (matched.unionByName(sloped.select(*ATTRIBUTED_COLUMNS))
            .unionByName(other.select(*ATTRIBUTED_COLUMNS)))


def _segment_matches(ev: DataFrame, rows: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Substring matches of stored ``src`` values without any ``/``.

    Such a value lies inside one segment of ``"src=" + path``, so it is equi-joined with the
    segments' substrings of the lengths that occur among the values.
    """
    # Lengths of path segments: a small set, however many values there are.
    lengths = [r[0] for r in rows.select(F.length("src")).distinct().collect()]
    if not lengths:
        lengths = [1]  # of no value
    segments = F.array_distinct(F.split(F.concat(F.lit("src="), F.col("path")), "/"))
    parts = (ev.select("*", F.explode(segments).alias("__segment"))
             .select("*", F.explode(F.array(*map(F.lit, lengths))).alias("__len"))
             .where(F.length("__segment") >= F.col("__len"))
             .select("*", F.explode(F.sequence(
                 F.lit(1), F.length("__segment") - F.col("__len") + 1)).alias("__at"))
             .withColumn("src", F.substr("__segment", F.col("__at"), F.col("__len"))))
    side = F.broadcast(rows) if at_most(rows, max_broadcast_rows) else rows
    return (parts.join(side, ["date", "src"])
            .select("event_id", *ATTRIBUTED_COLUMNS)
            .dropDuplicates(["event_id", "db", "table_name"]))


def _slashed_matches(ev: DataFrame, rows: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Substring matches of stored ``src`` values that lack the ``src=`` prefix but hold a ``/``.

    Write such a value as ``H + V``: ``H`` before its first ``/``, ``V`` from
    there on, and ``V = parent + "/" + leaf`` at its last ``/``.  An
    occurrence in ``T = "src=" + path`` puts the first ``/`` of the value on
    some ``/`` of ``T``; from there the rest of ``T`` has ``parent`` among its
    segment prefixes and a next segment starting with ``leaf``, and the text
    of ``T`` before that ``/`` ends with ``H``.  The first two conditions are
    an exact equi-join; ``H`` is checked on the joined candidates.
    """
    v = F.substr(F.col("src"), F.length(F.call_function(
        "substring_index", F.col("src"), F.lit("/"), F.lit(1))) + 1)
    keys = rows.select(
        "date", "db", "table_name", "location",
        F.call_function("substring_index", F.col("src"), F.lit("/"), F.lit(1)).alias("head"),
        F.regexp_extract(v, r"^(.*)/[^/]*$", 1).alias("parent"),
        F.regexp_extract(v, r"([^/]*)$", 1).alias("leaf"))
    text = F.concat(F.lit("src="), F.col("path"))
    n_slash = _count_of(text, "/").cast("int")
    k = F.col("__slash")
    rest = F.concat(F.lit("/"), F.call_function("substring_index", text, F.lit("/"),
                                                -(n_slash - k + 1)))
    starts = (ev.select("event_id", "date", "cmd", "path",
                        F.explode(F.sequence(F.lit(1), n_slash)).alias("__slash"))
              .where(n_slash > 0)
              .withColumn("before", F.call_function("substring_index", text, F.lit("/"), k))
              .withColumn("anchor", rest).drop("__slash"))
    points = _explode_split_points(starts.withColumn("anchor", F.col("anchor")))
    parents = keys.select("parent").distinct()
    if at_most(parents, max_broadcast_rows):
        parents = F.broadcast(parents)
    shortest, longest = keys.agg(F.min(F.length("leaf")), F.max(F.length("leaf"))).first()
    candidates = _explode_leaves(points.join(parents, "parent", "left_semi"),
                                 shortest or 0, longest or 0)
    side = F.broadcast(keys) if at_most(keys, max_broadcast_rows) else keys
    return (candidates.join(side, ["date", "parent", "leaf"])
            .where(F.col("before").endswith(F.col("head")))
            .select("event_id", *ATTRIBUTED_COLUMNS)
            .dropDuplicates(["event_id", "db", "table_name"]))
