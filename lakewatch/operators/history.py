"""Reports over the stored snapshot history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import audit as fa
from lakewatch.functions import paths
from lakewatch.operators.storage import path_rollup
from lakewatch.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_KEY
from lakewatch.session import at_most, key_side
from lakewatch.settings import DEFAULT

INTEGER_PATTERN = r"^-?[0-9]+$"


def parse_integer(c) -> F.Column:
    """An integer in text form as a bigint; NULL for ``null``, blanks or other text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def typed_snapshot(text_rows: DataFrame) -> DataFrame:
    """Snapshot rows kept as text (as a relational result table stores them), typed."""
    return text_rows.select(
        fa.parse_date(F.col("date")).alias("date"), "db", "table_name",
        parse_integer("sd_id").alias("sd_id"), "tbl_type",
        parse_integer("create_time").alias("create_time"), "location", "slib",
        parse_integer("filesize").alias("filesize"),
        parse_integer("write_count").alias("write_count"),
        parse_integer("read_count").alias("read_count"), "src",
    ).select(*SNAPSHOT_COLUMNS)


def text_snapshot_history(text_rows: DataFrame):
    """A history reader over text snapshot rows for :class:`SnapshotStore`.

    Wanted dates are matched on the stored text (a valid ``yyyy-MM-dd`` date
    has exactly one spelling), so the filter reaches the scan of the text
    rows instead of parsing all of them first.
    """
    def read(dates=None) -> DataFrame:
        rows = text_rows
        if dates is not None:
            rows = rows.where(F.col("date").isin([d.isoformat() for d in dates]))
        return typed_snapshot(rows)
    return read


def stored_snapshot_validation(text_rows: DataFrame, fs_prefix: str) -> DataFrame:
    """Text snapshot rows failing at least one check, with the sorted failed checks."""
    def is_int(c):
        return F.coalesce(parse_integer(c).isNotNull(), F.lit(False))

    date_ok = F.coalesce(fa.parse_date(F.col("date")).isNotNull(), F.lit(False))
    size_ok = is_int("filesize") | F.coalesce(F.col("filesize") == "null", F.lit(False))
    src_ok = F.coalesce(
        F.col("src") == paths.location_match_key("location", fs_prefix), F.lit(False))
    # Check names in alphabetical order, so the compacted array is sorted.
    checks = [("create_time", is_int("create_time")), ("date", date_ok),
              ("filesize", size_ok), ("sd_id", is_int("sd_id")), ("src", src_ok)]
    problems = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))
    return (text_rows.select("date", "db", "table_name", problems.alias("problems"))
            .where(F.size("problems") > 0))


def database_storage_daily(snapshots: DataFrame) -> DataFrame:
    """Tables, bytes and unsized tables per (date, db)."""
    return snapshots.groupBy("date", "db").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.coalesce(F.sum("filesize"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("filesize").isNull(), True)).alias("n_unsized"))


def table_size_change(snapshots: DataFrame) -> DataFrame:
    """Each stored row with the table's previous stored date and size."""
    w = Window.partitionBy("db", "table_name").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_size = F.lag("filesize").over(w)
    return snapshots.select(
        "date", "db", "table_name", "filesize", prev_date.alias("prev_date"),
        prev_size.alias("prev_filesize"),
        (F.col("filesize") - prev_size).alias("delta"))


def table_size_forecast(snapshots: DataFrame, start, end, horizon, min_points: int = 7
                        ) -> DataFrame:
    """Least-squares trend of each table's size, extrapolated to ``horizon``.

    ``x`` is days since ``start``; only rows from ``start`` to ``end`` with a
    size count, and tables need ``min_points`` of them.
    """
    start, end, horizon = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
                           for d in (start, end, horizon))
    x = F.datediff(F.col("date"), F.lit(start)).cast("double")
    y = F.col("filesize").cast("double")
    rows = snapshots.where(F.col("date").between(start, end) & F.col("filesize").isNotNull())
    fit = (rows.groupBy("db", "table_name")
           .agg(F.count(F.lit(1)).alias("n_points"), F.regr_slope(y, x).alias("slope"),
                F.regr_intercept(y, x).alias("intercept"))
           .where(F.col("n_points") >= min_points))
    h = float((horizon - start).days)
    return fit.select("db", "table_name", "n_points", "slope", "intercept",
                      (F.col("intercept") + F.col("slope") * F.lit(h)).alias("forecast"))


def catalog_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tables added, dropped or moved between a stored snapshot and the catalog."""
    o = old.select("db", "table_name", F.col("location").alias("old_location"),
                   F.lit(True).alias("in_old"))
    n = new.select("db", "table_name", F.col("location").alias("new_location"),
                   F.lit(True).alias("in_new"))
    j = o.join(n, ["db", "table_name"], "full_outer")
    change = (F.when(F.col("in_new").isNull(), "dropped")
              .when(F.col("in_old").isNull(), "added")
              .when(~F.col("old_location").eqNullSafe(F.col("new_location")), "moved"))
    return (j.select("db", "table_name", change.alias("change"), "old_location", "new_location")
            .where(F.col("change").isNotNull()))


def storage_by_owner(snapshots: DataFrame, tbls: DataFrame, dbs: DataFrame,
                     max_broadcast_rows: int) -> DataFrame:
    """Tables, bytes and unsized tables per (date, current table owner).

    Owners come from today's metastore; stored rows of dropped tables fall
    under a NULL owner.  The owner lookup has one row per table and is
    broadcast only after its size is checked.
    """
    owners = (tbls.select("db_id", F.col("tbl_name").alias("table_name"), "owner")
              .join(dbs.select("db_id", F.col("name").alias("db")), "db_id")
              .select("db", "table_name", "owner"))
    if at_most(owners, max_broadcast_rows):
        owners = F.broadcast(owners)
    return (snapshots.join(owners, ["db", "table_name"], "left")
            .groupBy("date", "owner")
            .agg(F.count(F.lit(1)).alias("n_tables"),
                 F.coalesce(F.sum("filesize"), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.count(F.when(F.col("filesize").isNull(), True)).alias("n_unsized")))


def rebuilt_history(stored: DataFrame, kept: DataFrame, listings: DataFrame, fs_prefix: str,
                    max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Snapshot rows of every listed day, sized from that day's own listing.

    A row stored for the day gives all other columns. Tables of today's catalog fill the days since their
    creation (UTC) that have no stored row; tables dropped meanwhile keep their stored days.
    """
    days = [r[0] for r in listings.select("listing_date").distinct().collect()]  # calendar days
    dates = F.array(*map(F.lit, sorted(days))) if days else F.array().cast("array<date>")
    created = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.col("create_time") / 86400).cast("int"))
    known = stored.where(F.col("date").isin(days))
    today = (kept.select("*", F.explode(dates).alias("date")).where(F.col("date") >= created)
             .join(known.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")
             .withColumns({"write_count": F.lit(0).cast("bigint"), "read_count": F.lit(0).cast("bigint"),
                           "src": paths.location_match_key("location", fs_prefix)}))
    unsized = [c for c in SNAPSHOT_COLUMNS if c != "filesize"]
    rows = known.select(*unsized).unionByName(today.select(*unsized)).withColumn("prefix", paths.strip_trailing_slashes("location"))
    sizes = (path_rollup(listings, rows, max_broadcast_rows, by=("listing_date",)).where("exists")
             .select(F.col("listing_date").alias("date"), "prefix", F.col("total_bytes").alias("filesize")))
    return rows.join(sizes, ["date", "prefix"], "left").select(*SNAPSHOT_COLUMNS)


def changed_files(listings: DataFrame) -> DataFrame:
    """Files that differ between a listed day and the one listed before it: ``date, path, old_length, new_length``.

    A NULL length says that the file wasn't there. Each path's days meet once, in order; a path has as many rows as days.
    """
    days = sorted(r[0] for r in listings.select("listing_date").distinct().collect())  # calendar days
    if len(days) < 2:
        return listings.sparkSession.createDataFrame([], "date date, path string, old_length bigint, new_length bigint")
    following = F.create_map(*(F.lit(d) for pair in zip(days, days[1:]) for d in pair))[F.col("listing_date")]
    path = Window.partitionBy("path").orderBy("listing_date")
    seen = listings.where(~F.col("is_dir")).select(
        "path", "listing_date", "length", following.alias("following"),
        F.lag("listing_date").over(path).alias("before"), F.lead("listing_date").over(path).alias("next"), F.lead("length").over(path).alias("next_length"))
    preceding = F.create_map(*(F.lit(d) for pair in zip(days[1:], days) for d in pair))[F.col("listing_date")]
    came = F.when(preceding.isNotNull() & (F.col("before").isNull() | (F.col("before") != preceding)),
                  F.struct(F.col("listing_date").alias("date"), F.lit(None).cast("bigint").alias("old_length"), F.col("length").alias("new_length")))
    stays = F.coalesce(F.col("next") == F.col("following"), F.lit(False))
    left = F.when(F.col("following").isNotNull() & (~stays | (F.col("next_length") != F.col("length"))),
                  F.struct(F.col("following").alias("date"), F.col("length").alias("old_length"), F.when(stays, F.col("next_length")).alias("new_length")))
    return seen.select("path", F.explode(F.array_compact(F.array(came, left))).alias("change")).select(
        "change.date", "path", "change.old_length", "change.new_length")


def storage_growth_causes(stored: DataFrame, listings: DataFrame, max_broadcast_rows: int = DEFAULT.broadcast_rows) -> DataFrame:
    """Per day and table: bytes of the files that appeared, disappeared or were rewritten since the day listed before.

    Tables lie where their latest stored day says. Only changed files look for their tables.
    """
    latest = stored.where(F.col("date").isNotNull()).groupBy("db", "table_name").agg(F.max_by(F.struct("location"), "date").alias("at"))
    keys = latest.select("db", "table_name", paths.strip_trailing_slashes("at.location").alias("key")).where("key <> ''")
    small, lo, hi = key_side(keys, "key", max_broadcast_rows)
    old, new = F.col("old_length"), F.col("new_length")

    def total(of: F.Column) -> F.Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("bigint")

    return (paths.explode_prefixes(changed_files(listings), "path", "key", lo, hi).join(F.broadcast(keys) if small else keys, "key")
            .groupBy("date", "db", "table_name").agg(
                F.count(F.lit(1)).alias("n_changed"), total(F.when(old.isNull(), new)).alias("added_bytes"),
                total(F.when(new.isNull(), old)).alias("removed_bytes"), total(new - old).alias("rewritten_bytes")))
