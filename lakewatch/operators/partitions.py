"""Partitions: when they are written, whether the metastore knows them, and data they keep outside their table.

``partitions`` holds the metastore's registered partitions: ``tbl_id``, ``part_name``
(``column=value`` pieces joined by ``/``) and ``location``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions import audit as fa
from lakewatch.functions import paths
from lakewatch.operators.attribution import attribute_segment
from lakewatch.operators.audit import completed_log_files, with_tokens
from lakewatch.session import key_side
from lakewatch.settings import DEFAULT

TABLE = ["db", "table_name"]


def written_paths(lines: DataFrame) -> DataFrame:
    """Allowed writes of finished log files: ``date, cmd, path`` and the time ``written_at`` as logged.

    A rename writes its target, the token behind its source.
    """
    tokens = F.col("tokens")
    fields, time = fa.parsed_fields(tokens), F.get(tokens, fa.TIME_POSITION)
    target = None
    for count, (_, _, source) in fa.LAYOUTS.items():
        token = F.regexp_replace(F.get(tokens, source + 1), "^dst=", "")
        target = F.when(F.size(tokens) == count, token) if target is None else target.when(F.size(tokens) == count, token)
    calls = with_tokens(completed_log_files(lines)).where(
        (F.get(tokens, fa.ALLOWED_POSITION) == "allowed=true") & time.rlike(fa.TIME_PATTERN)).select(
        fields["date"].alias("date"), fields["cmd"].alias("cmd"),
        F.when(fields["cmd"] == "rename", target).otherwise(fields["path"]).alias("path"),
        F.concat_ws(" ", F.get(tokens, 0), time).alias("written_at"))
    return calls.where(F.col("date").isNotNull() & F.col("cmd").isin("create", "append", "rename"))


def partition_arrivals(writes: DataFrame, snapshot: DataFrame, first: dt.date, last: dt.date,
                       fs_prefix: str = DEFAULT.fs_prefix, max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Writes to each table's ``dt=`` partition of every day from ``first`` to ``last``, with the earliest and latest.

    Tables without any such write have no rows; the others have one for each day, so days that never arrived show.
    """
    below = F.substr(F.col("path"), F.length(paths.log_path_key("location", fs_prefix)) + 2)
    arrived = (attribute_segment(writes, snapshot, fs_prefix, max_broadcast_rows, carry=("written_at",))
               .select(*TABLE, paths.partition_date(below).alias("partition_date"), "written_at")
               .where(F.col("partition_date").between(first, last)))
    days = arrived.groupBy(*TABLE, "partition_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("written_at").alias("first"), F.max("written_at").alias("last"))
    # A table's days are few, so the days without writes are found among its own rows.
    known = days.groupBy(*TABLE).agg(F.map_from_entries(F.collect_list(
        F.struct("partition_date", F.struct("n", "first", "last")))).alias("days"))
    day = F.col("days")[F.col("partition_date")]
    return (known.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("partition_date"))
            .select(*TABLE, "partition_date", F.coalesce(day["n"], F.lit(0)).cast("bigint").alias("n_writes"),
                    day["first"].alias("first_write"), day["last"].alias("last_write")))


def partition_columns(name) -> F.Column:
    """The columns of a partition name, joined by ``/``; NULL if a piece has no ``=``."""
    name = F.col(name) if isinstance(name, str) else name
    pieces = F.split(name, "/")
    columns = F.array_join(F.transform(pieces, lambda p: F.call_function("substring_index", p, F.lit("="), F.lit(1))), "/")
    return F.when(F.forall(pieces, lambda p: p.contains("=")), columns)


def partition_repair_list(kept: DataFrame, partitions: DataFrame, files: DataFrame, fs_prefix: str = DEFAULT.fs_prefix,
                          max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Partitions to ``add`` to or ``drop`` from the metastore so that it matches the listed directories.

    A directory is added if its name below the table's location has the columns of a registered
    partition and neither the name nor the place is registered. A partition on the
    default file system is dropped if its directory is gone. ``kept`` needs a ``tbl_id``.
    """
    registered = kept.select("tbl_id", *TABLE).join(
        partitions.select("tbl_id", "part_name", "location", paths.strip_trailing_slashes("location").alias("path"),
                          partition_columns("part_name").alias("columns")), "tbl_id")
    folders = files.where("is_dir").select("path")
    own = F.col("location").startswith(fs_prefix + "/")
    gone = registered.where(own).join(folders, "path", "left_anti").select(*TABLE, F.lit("drop").alias("action"), "part_name", "location")

    tables = kept.select("tbl_id", *TABLE, paths.strip_trailing_slashes("location").alias("key"))
    small, lo, hi = key_side(tables, "key", max_broadcast_rows)
    named = folders.where(F.call_function("substring_index", F.col("path"), F.lit("/"), F.lit(-1)).contains("="))
    found = (paths.explode_prefixes(named, "path", "key", lo, hi).join(F.broadcast(tables) if small else tables, "key")
             .where(F.col("path") != F.col("key"))
             .withColumn("part_name", F.substr(F.col("path"), F.length("key") + 2))
             .withColumn("columns", partition_columns("part_name")))
    new = (found.join(registered.select("tbl_id", "columns").distinct(), ["tbl_id", "columns"], "left_semi")
           .join(registered.select("tbl_id", "part_name"), ["tbl_id", "part_name"], "left_anti")
           .join(registered.select("tbl_id", "path"), ["tbl_id", "path"], "left_anti")
           .select(*TABLE, F.lit("add").alias("action"), "part_name", F.col("path").alias("location")))
    return new.unionByName(gone).distinct()


def table_places(kept: DataFrame, partitions: DataFrame) -> DataFrame:
    """``db, table_name, own, place``: each table's location and those of its partitions that lie elsewhere.

    Trailing ``/`` are removed. Partitions at or below the table's own location are part of it and
    left out, so a table has few places however many partitions it has.
    """
    tables = kept.select("tbl_id", *TABLE, paths.strip_trailing_slashes("location").alias("own"))
    place = paths.strip_trailing_slashes("location")
    elsewhere = (partitions.where("location <> ''").select("tbl_id", place.alias("place")).join(tables, "tbl_id")
                 .where(~F.concat("place", F.lit("/")).startswith(F.concat("own", F.lit("/")))))
    return elsewhere.select(*TABLE, "own", "place").distinct().unionByName(tables.select(*TABLE, "own", F.col("own").alias("place")))


def outermost_places(places: DataFrame) -> DataFrame:
    """The places that lie below no other place of the same table, so that nothing is met twice."""
    above = F.regexp_replace("place", "/[^/]*$", "")
    outer = places.select(*TABLE, F.col("place").alias("above"))
    _, lo, hi = key_side(outer, "above", 0)
    nested = (paths.explode_prefixes(places.withColumn("parent", above), "parent", "above", lo, hi)
              .join(outer, [*TABLE, "above"], "left_semi").select(*TABLE, "place").distinct())
    return places.join(nested, [*TABLE, "place"], "left_anti")


def partitioned_table_usage(events: DataFrame, kept: DataFrame, partitions: DataFrame, files: DataFrame,
                            fs_prefix: str = DEFAULT.fs_prefix, max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Events and bytes of each table, with partitions stored outside the table's directory.

    An event or file counts once for a table, however many of its places hold it.
    ``outside_bytes`` are those not at or below the table's own location. Only
    listed places are sized; a table without any has NULL sizes.
    """
    places = table_places(kept, partitions)

    keys = outermost_places(places).select(*TABLE, paths.log_path_key("place", fs_prefix).alias("key")).where("key IS NOT NULL")
    small, lo, hi = key_side(keys, "key", max_broadcast_rows)
    calls = events.where("path IS NOT NULL").groupBy("date", "cmd", "path").agg(F.count(F.lit(1)).alias("n"))
    counts = (paths.explode_prefixes(calls, "path", "key", lo, hi).join(F.broadcast(keys) if small else keys, "key")
              .groupBy("date", *TABLE, "cmd").agg(F.sum("n").alias("cmdcount")))

    # A partition below the table's location counts by itself where the location isn't listed.
    every = kept.select("tbl_id", *TABLE, paths.strip_trailing_slashes("location").alias("own"))
    inside = (partitions.where("location <> ''").select("tbl_id", paths.strip_trailing_slashes("location").alias("place"))
              .join(every.join(files.select(F.col("path").alias("own")), "own", "left_anti"), "tbl_id").select(*TABLE, "own", "place"))
    listed = places.unionByName(inside).distinct().join(files.select(F.col("path").alias("place")), "place", "left_semi")
    sized = outermost_places(listed)
    small, lo, hi = key_side(sized, "place", max_broadcast_rows)
    within = F.concat("path", F.lit("/")).startswith(F.concat("own", F.lit("/")))
    sizes = (paths.explode_prefixes(files.select("path", "length"), "path", "place", lo, hi)
             .join(F.broadcast(sized) if small else sized, "place")
             .groupBy(*TABLE).agg(F.sum("length").alias("filesize"),
                                  F.sum(F.when(within, 0).otherwise(F.col("length"))).alias("outside_bytes")))
    return counts.join(sizes, TABLE, "left").select("date", *TABLE, "cmd", "cmdcount", "filesize", "outside_bytes")
