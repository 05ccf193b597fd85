"""The daily job: snapshot the catalog with sizes, count table accesses, store both.

For a run date ``R`` and a lag ``k`` the job describes day ``D = R - k``:

1. Join the metastore relations into the catalog, drop HBase-backed tables
   and tables without a SerDe, and set aside (and report) tables with a NULL
   or empty location.
2. Size every distinct location from the file system listing: NULL when the
   location does not exist, 0 when it is an empty directory.
3. Store one snapshot row per table for ``D``, insert-if-absent: a row
   already stored for ``(D, db, table)`` wins, so a rerun adds nothing.
4. Parse one day's audit-log directory once (events plus quarantine).
5. Attribute events to the stored snapshot rows of their own date, by whole
   path segments, and count them per (date, db, table, command).
6. Add this run's size of each location and append the usage rows.

The remote variant sizes each location on a second cluster (the location's
default file system prefix replaced by the remote one), keeps the stored
locations unchanged, and uses its own stores.

Row counts at three stages (events, counts, usage) and the number of lines
dropped per reason are gathered while the job writes, not by extra passes.
Any failure raises.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lakewatch.functions import paths
from lakewatch.functions.audit import log_day
from lakewatch.functions.dates import as_date, snapshot_date
from lakewatch.operators import audit as audit_ops
from lakewatch.operators import catalog as cat
from lakewatch.operators.storage import location_sizes
from lakewatch.operators.attribution import monthly_access_counts, monthly_tables
from lakewatch.operators.usage import size_enrichment, table_access_counts
from lakewatch.plans.ingest import INGESTED, ingest_audit_lines
from lakewatch.schemas import CATALOG_COLUMNS, SNAPSHOT_COLUMNS, USAGE, USAGE_COLUMNS
from lakewatch.session import fresh_dir, observed_count, path_exists
from lakewatch.settings import DEFAULT, Settings
from lakewatch.sources.audit_log import read_audit_text
from lakewatch.sources.store import SnapshotStore, UsageStore


@dataclass
class MetastoreInputs:
    """The four metastore relations."""

    tbls: DataFrame
    dbs: DataFrame
    sds: DataFrame
    serdes: DataFrame

    @classmethod
    def from_tables(cls, tables) -> "MetastoreInputs":
        return cls(tables.meta_tbls, tables.meta_dbs, tables.meta_sds, tables.meta_serdes)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict,
                  num_partitions: int = 8) -> "MetastoreInputs":
        """Read the relations from the metastore database itself."""
        from lakewatch.sources.metastore import read_metastore
        r = read_metastore(spark, url, properties, num_partitions)
        return cls(r["meta_tbls"], r["meta_dbs"], r["meta_sds"], r["meta_serdes"])


@dataclass
class PreparedCatalog:
    """Kept tables, their sizes (one row per distinct location) and rejects."""

    kept: DataFrame
    sizes: DataFrame
    rejected: DataFrame


@dataclass
class DailyResult:
    date: dt.date
    snapshot: DataFrame
    usage: DataFrame | None = None
    inserted: int = 0
    metrics: dict = field(default_factory=dict)
    dropped: dict = field(default_factory=dict)
    rejected: DataFrame | None = None


def snapshot_rows(kept: DataFrame, sizes: DataFrame, date, fs_prefix: str) -> DataFrame:
    """The 12-column snapshot row of every kept table for ``date``."""
    return kept.join(sizes.select("location", "filesize"), "location", "left").select(
        F.lit(as_date(date)).alias("date"), "db", "table_name", "sd_id", "tbl_type",
        "create_time", "location", "slib", "filesize",
        F.lit(0).cast("bigint").alias("write_count"), F.lit(0).cast("bigint").alias("read_count"),
        paths.location_match_key("location", fs_prefix).alias("src"),
    ).select(*SNAPSHOT_COLUMNS)


def sizes_for(kept: DataFrame, files: DataFrame, settings: Settings, remote: bool) -> DataFrame:
    """``location, filesize`` per distinct kept location, sized locally or on the remote cluster."""
    locs = kept.select("location").distinct()
    if not remote:
        return location_sizes(locs, files, settings.broadcast_rows)
    at = locs.withColumn("at", paths.remote_location("location", settings.fs_prefix,
                                                     settings.remote_prefix))
    sized = location_sizes(at.select(F.col("at").alias("location")), files,
                           settings.broadcast_rows).withColumnRenamed("location", "at")
    return at.join(sized, "at", "left").select("location", "filesize")


def prepare_catalog(spark: SparkSession, meta: MetastoreInputs, files: DataFrame, work_dir: str,
                    settings: Settings = DEFAULT, remote: bool = False) -> PreparedCatalog:
    """Steps 1 and 2; sizes and rejects are written below ``work_dir`` and read back."""
    validated = cat.catalog_validation(cat.serde_filter(
        cat.catalog_join(meta.tbls, meta.dbs, meta.sds, meta.serdes), settings.hbase_marker))
    kept, rejected = cat.split_valid(validated)
    out = fresh_dir(work_dir)
    rejected.write.parquet(f"{out}/rejected")
    sizes_for(kept, files, settings, remote).write.parquet(f"{out}/sizes")
    return PreparedCatalog(kept.select(*CATALOG_COLUMNS), spark.read.parquet(f"{out}/sizes"),
                           spark.read.parquet(f"{out}/rejected"))


def store_snapshot(prepared: PreparedCatalog, store: SnapshotStore, date,
                   settings: Settings = DEFAULT) -> int:
    """Step 3: insert-if-absent of the day's rows; returns the rows written."""
    rows = snapshot_rows(prepared.kept, prepared.sizes, date, settings.fs_prefix)
    return store.insert_if_absent(rows, [as_date(date)])


def daily_table_snapshot(spark: SparkSession, meta: MetastoreInputs, files: DataFrame,
                         store: SnapshotStore, run_date, work_dir: str, lag_days: int = 1,
                         settings: Settings = DEFAULT, remote: bool = False) -> DailyResult:
    """Steps 1 to 3.  Returns the stored rows of the day after the run."""
    date = snapshot_date(run_date, lag_days)
    prepared = prepare_catalog(spark, meta, files, work_dir, settings, remote)
    inserted = store_snapshot(prepared, store, date, settings)
    return DailyResult(date, store.read([date]), inserted=inserted, rejected=prepared.rejected)


def count_usage(spark: SparkSession, events: DataFrame, dates: list, store: SnapshotStore,
                sizes: DataFrame, out_path: str, settings: Settings = DEFAULT) -> dict:
    """Steps 5 and 6 up to a written usage table; returns the observed row counts."""
    if not dates:  # no dated events: nothing can match
        spark.createDataFrame([], USAGE).write.parquet(out_path)
        return {"counts": 0, "usage": 0}
    history = store.read(dates)
    counts = table_access_counts(events, history, settings.fs_prefix, settings.broadcast_rows)
    counts_obs, usage_obs = Observation("counts"), Observation("usage")
    observed = counts.observe(counts_obs, F.count(F.lit(1)).alias("n"))
    usage = size_enrichment(observed, sizes).observe(usage_obs, F.count(F.lit(1)).alias("n"))
    usage.select(*USAGE_COLUMNS).write.parquet(out_path)
    return {"counts": observed_count(counts_obs, counts),
            "usage": observed_count(usage_obs, spark.read.schema(USAGE).parquet(out_path))}


def daily_table_usage(spark: SparkSession, meta: MetastoreInputs, files: DataFrame,
                      lines: DataFrame, log_dir: str | None, snapshot_store: SnapshotStore,
                      usage_store: UsageStore, run_date, work_dir: str, lag_days: int = 1,
                      settings: Settings = DEFAULT, remote: bool = False,
                      replace_dates=None) -> DailyResult:
    """The whole daily job for one audit-log directory.

    ``lines`` may hold many directories, of which only ``log_dir`` is read; with None all
    of them count (see :func:`daily_usage_from_files` for a log kept as text files).
    ``replace_dates`` makes a rerun replace the usage rows that earlier runs
    with the same ``run_date`` stored for those dates.
    """
    date = snapshot_date(run_date, lag_days)
    prepared = prepare_catalog(spark, meta, files, work_dir, settings, remote)
    inserted = store_snapshot(prepared, snapshot_store, date, settings)

    attempt = fresh_dir(work_dir)
    day_lines = lines if log_dir is None else audit_ops.lines_in_directory(lines, log_dir)
    ingest = ingest_audit_lines(day_lines, f"{attempt}/audit", settings.commands,
                                quarantine=False)
    events = ingest.events(spark)
    counted = count_usage(spark, events, ingest.dates, snapshot_store, prepared.sizes,
                          f"{attempt}/usage", settings)
    usage = spark.read.schema(USAGE).parquet(f"{attempt}/usage")
    usage_store.append(usage, replace_dates, as_date(run_date).isoformat())

    metrics = {"events": ingest.n_events, **counted}
    dropped = {k: v for k, v in ingest.outcome_counts.items() if k != "parsed"}
    return DailyResult(date, snapshot_store.read([date]), usage, inserted, metrics, dropped,
                       prepared.rejected)


def daily_usage_from_files(spark: SparkSession, meta: MetastoreInputs, files: DataFrame,
                           log_files: str, *args, **kwargs) -> DailyResult:
    """The daily job on a directory of raw log text files, as a scheduler starts it.

    Takes what :func:`daily_table_usage` takes after its ``log_dir``. A missing directory is an
    error, raised before anything is stored; an empty one gives no usage. Only a
    file's own name decides whether it is still being written (``tmp``), not the folders above.
    """
    lines = read_audit_text(spark, log_files)
    return daily_table_usage(spark, meta, files, lines, None, *args, **kwargs)


# Backfill rows: the usage columns tagged with the run that produced them.
BACKFILL = StructType([StructField("run_date", DateType()), *USAGE.fields])


def _chunks(days: list, size: int | None) -> list[list]:
    if not size:
        return [days] if days else []
    return [days[i:i + size] for i in range(0, len(days), size)]


def daily_usage_backfill(spark: SparkSession, meta: MetastoreInputs, files: DataFrame,
                         lines: DataFrame, log_days: list, snapshot_store: SnapshotStore,
                         backfill_store: UsageStore, work_dir: str,
                         settings: Settings = DEFAULT, days_per_job: int | None = 7
                         ) -> DataFrame:
    """The daily job once per log directory day, in date order, in few Spark jobs.

    Run ``D`` (run date ``D + 1``) stores the snapshot of ``D``
    insert-if-absent and counts the events of directory ``D`` against every
    snapshot row present at that point.  The catalog and sizes are computed
    once (every run uses today's), and the log is parsed once.  Days are then
    handled ``days_per_job`` at a time in one attribution pass: a snapshot
    row that run ``X`` of the chunk inserts is visible to the runs of days on
    or after ``X``, rows stored before the chunk to all of them, exactly as
    in one-by-one runs.

    Each chunk goes through two recorded steps (``work_dir/progress``):
    ``counted`` once its usage rows (tagged with ``run_date``) have replaced
    their ``run_date`` partitions of ``backfill_store``, then ``done`` once
    its snapshot rows are stored.  The store is only written after
    ``counted``, so a restarted backfill with the same paths recounts exactly
    the days not yet counted, only stores the snapshots of counted days, and
    skips done days: nothing is counted against snapshots it should not see,
    and nothing is written twice.
    """
    progress = f"{work_dir}/progress"
    phases: dict = {}
    if path_exists(spark, progress):
        for r in spark.read.parquet(progress).collect():
            if phases.get(r["log_day"]) != "done":
                phases[r["log_day"]] = r["phase"]
    days = sorted({as_date(x) for x in log_days})
    counted = [d for d in days if phases.get(d) == "counted"]
    todo = [d for d in days if d not in phases]
    if not counted and not todo:
        return backfill_store.read(BACKFILL)

    attempt = fresh_dir(work_dir)
    prepared = prepare_catalog(spark, meta, files, attempt, settings)
    if counted:
        _store_chunk_snapshots(spark, prepared, counted, snapshot_store, progress, settings)
    if todo:
        open_days = audit_ops.completed_log_files(lines).where(log_day("file_name").isin(todo))
        ingest = ingest_audit_lines(open_days, f"{attempt}/audit", settings.commands,
                                    quarantine=False)
        for chunk in _chunks(todo, days_per_job):
            count_backfill_chunk(spark, prepared, ingest.path, chunk, snapshot_store,
                                 backfill_store, f"{attempt}/usage", settings)
            _mark(spark, progress, chunk, "counted")
            _store_chunk_snapshots(spark, prepared, chunk, snapshot_store, progress, settings)
    return backfill_store.read(BACKFILL)


def _mark(spark: SparkSession, progress: str, days: list, phase: str) -> None:
    spark.createDataFrame([(d, phase) for d in days], "log_day date, phase string").write.mode(
        "append").parquet(progress)


def absent_rows(prepared: PreparedCatalog, days: list, stored: DataFrame, settings: Settings) -> DataFrame:
    """The snapshot rows of every day of a chunk whose keys ``stored`` lacks.

    Tables are joined once with the days they are stored for, and only then repeated for
    each missing day: the shuffle does not grow with the number of days.
    """
    rows = snapshot_rows(prepared.kept, prepared.sizes, days[0], settings.fs_prefix).drop("date")
    has = [f"__has_{i}" for i in range(len(days))]
    known = stored.where(F.col("date").isin(days)).groupBy("db", "table_name").agg(
        *[F.max(F.col("date") == F.lit(d)).alias(h) for d, h in zip(days, has)])
    missing = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(h), F.lit(False)), F.lit(d)) for d, h in zip(days, has)]))
    return (rows.join(known, ["db", "table_name"], "left")
            .select(F.explode(missing).alias("date"), *rows.columns).select(*SNAPSHOT_COLUMNS))


def _store_chunk_snapshots(spark: SparkSession, prepared: PreparedCatalog, days: list,
                           store: SnapshotStore, progress: str, settings: Settings) -> None:
    store.insert_new(absent_rows(prepared, days, store.read(days), settings))
    _mark(spark, progress, days, "done")


def count_backfill_chunk(spark: SparkSession, prepared: PreparedCatalog, audit_path: str,
                         days: list, store: SnapshotStore, backfill_store: UsageStore,
                         usage_dir: str, settings: Settings = DEFAULT) -> None:
    """Count the events of several directory days in one pass and store their usage.

    Reads the snapshot store before any of these days' rows are stored, and
    adds the rows their runs would insert, each visible from its own day on.
    """
    events = (spark.read.schema(INGESTED).parquet(audit_path)
              .where((F.col("outcome") == "parsed") & F.col("log_day").isin(days))
              .select("log_day", "date", "cmd", "path"))
    # Event dates are calendar days: a small, bounded set.
    event_dates = [r["date"] for r in events.select("date").distinct().collect()]
    before = store.read(sorted(set(event_dates) | set(days)))
    inserted = absent_rows(prepared, days, before, settings)
    visible = (before.withColumn("visible_from", F.lit(None).cast("date"))
               .unionByName(inserted.withColumn("visible_from", F.col("date"))))
    # Sizes join the tables, not the many more counts. Written as it is read several times
    # below: to size the join, and for the join itself.
    path = f"{usage_dir}-tables/{days[0].isoformat()}"
    (monthly_tables(visible, settings.fs_prefix, "visible_from")
     .join(prepared.sizes.select("location", "filesize"), "location").write.parquet(path))
    counts = monthly_access_counts(events, spark.read.parquet(path), settings.broadcast_rows,
                                   carry=("log_day",), table_columns=("filesize",))
    run_dates = [d + dt.timedelta(days=1) for d in days]
    backfill_store.append(counts.select(F.date_add("log_day", 1).alias("run_date"), *USAGE_COLUMNS),
                          replace=run_dates)
