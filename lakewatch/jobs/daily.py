"""The daily job and its variants, run over an exported tables folder.

Every run writes into a fresh folder below the session's shared root
(``spark.checkpoint.dir``): its own snapshot and usage stores, reports and
intermediate tables.  The exported text snapshot store is read as the
history the snapshot store starts from; it is never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import audit as fa
from lakewatch.functions.dates import as_date
from lakewatch.jobs.common import (AUDIT_CTES, KEPT_CTES, LOG_DAY_SQL, SETTINGS, SIZES_CTE,
                                   SNAP_CTE, attributed_cte, log_key, snapshot_history, tables, under)
from lakewatch.plans import daily as plan
from lakewatch.plans.ingest import ingest_audit_lines
from lakewatch.plans.inventory import catalog_size_inventory as inventory_plan
from lakewatch.schemas import SNAPSHOT_COLUMNS, USAGE
from lakewatch.session import is_folder, new_run_dir
from lakewatch.sources.listing import list_file_system
from lakewatch.sources.store import SnapshotStore, UsageStore

RUN_DATE = dt.date(2024, 3, 31)
LOG_ROOT = "/apps/hdfs_audit_log"


def log_directory(day: dt.date) -> str:
    return f"{LOG_ROOT}/{day.strftime('%Y%m%d')}/"


def _run_daily(spark, tables_dir, name, lag_days=1, remote=False, with_history=True,
               replace_dates=None, run_date=RUN_DATE):
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, name)
    store = SnapshotStore(spark, f"{work}/snapshots", snapshot_history(t) if with_history else None)
    ustore = UsageStore(spark, f"{work}/usage")
    run_date = as_date(run_date)
    day = run_date - dt.timedelta(days=lag_days)
    res = plan.daily_table_usage(
        spark, plan.MetastoreInputs.from_tables(t), t.fs_files, t.audit_lines,
        log_directory(day), store, ustore, run_date, f"{work}/run", lag_days, SETTINGS,
        remote, replace_dates)
    return res, store, ustore


def daily_table_snapshot(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Store the catalog snapshot of the day before ``run_date`` (by default
    2024-03-30) on top of the exported history; return that day's stored rows."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "daily_table_snapshot")
    store = SnapshotStore(spark, f"{work}/snapshots", snapshot_history(t))
    res = plan.daily_table_snapshot(spark, plan.MetastoreInputs.from_tables(t), t.fs_files,
                                    store, as_date(run_date), f"{work}/run", 1, SETTINGS)
    return res.snapshot.select(*SNAPSHOT_COLUMNS)


def daily_table_usage(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The whole daily job for the log directory of the day before ``run_date``
    (by default the 2024-03-30 directory); returns its usage rows."""
    res, _, _ = _run_daily(spark, tables_dir, "daily_table_usage", run_date=run_date)
    return res.usage


def daily_usage_from_log_files(spark: SparkSession, tables_dir: str, log_files: str, run_date=RUN_DATE) -> DataFrame:
    """The daily job with the day's log read from the text files in ``log_files``."""
    t, work = tables(spark, tables_dir), new_run_dir(spark, "daily_usage_from_log_files")
    res = plan.daily_usage_from_files(
        spark, plan.MetastoreInputs.from_tables(t), t.fs_files, log_files,
        SnapshotStore(spark, f"{work}/snapshots", snapshot_history(t)), UsageStore(spark, f"{work}/usage"),
        as_date(run_date), f"{work}/run")
    return res.usage


def daily_snapshot_from_file_system(spark: SparkSession, tables_dir: str, root: str, run_date=RUN_DATE) -> DataFrame:
    """The daily snapshot with sizes read from the file system at ``root``, which holds what the
    locations call their default file system. A missing root is an error, raised before anything is stored."""
    if not is_folder(spark, root):
        raise FileNotFoundError(f"no such file system root: {root}")
    t, work = tables(spark, tables_dir), new_run_dir(spark, "daily_snapshot_from_file_system")
    top = root.rstrip("/")
    files = list_file_system(spark, [top]).withColumn(
        "path", F.concat(F.lit(SETTINGS.fs_prefix), F.substr(F.col("path"), F.lit(len(top) + 1))))
    res = plan.daily_table_snapshot(spark, plan.MetastoreInputs.from_tables(t), files,
                                    SnapshotStore(spark, f"{work}/snapshots", snapshot_history(t)), as_date(run_date), f"{work}/run", 1, SETTINGS)
    return res.snapshot.select(*SNAPSHOT_COLUMNS)


def usage_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the daily job's usage rows to an empty usage store and read the store back."""
    _, _, ustore = _run_daily(spark, tables_dir, "usage_sink")
    return ustore.read(USAGE)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at three stages of the daily job, observed while it wrote."""
    res, _, _ = _run_daily(spark, tables_dir, "run_metrics")
    rows = [(stage, int(res.metrics[stage])) for stage in ("events", "counts", "usage")]
    return spark.createDataFrame(rows, "stage string, n_rows bigint")


def remote_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The remote cluster's snapshot of 2024-03-29, in its own (empty) store."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "remote_table_snapshot")
    store = SnapshotStore(spark, f"{work}/remote_snapshots")
    res = plan.daily_table_snapshot(spark, plan.MetastoreInputs.from_tables(t), t.fs_files,
                                    store, RUN_DATE, f"{work}/run", 2, SETTINGS, remote=True)
    return res.snapshot.select(*SNAPSHOT_COLUMNS)


def remote_table_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The remote cluster's usage for the 2024-03-29 log directory."""
    res, _, _ = _run_daily(spark, tables_dir, "remote_table_usage", lag_days=2, remote=True,
                           with_history=False)
    return res.usage


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new snapshot rows of 2024-03-30, before any store is consulted."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "snapshot_rows")
    prepared = plan.prepare_catalog(spark, plan.MetastoreInputs.from_tables(t), t.fs_files, work,
                                    SETTINGS)
    return plan.snapshot_rows(prepared.kept, prepared.sizes, RUN_DATE - dt.timedelta(days=1),
                              SETTINGS.fs_prefix)


def snapshot_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the 2024-03-30 rows into the history, twice; the second insert writes nothing."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "snapshot_insert_if_absent")
    store = SnapshotStore(spark, f"{work}/snapshots", snapshot_history(t))
    prepared = plan.prepare_catalog(spark, plan.MetastoreInputs.from_tables(t), t.fs_files,
                                    f"{work}/run", SETTINGS)
    day = RUN_DATE - dt.timedelta(days=1)
    plan.store_snapshot(prepared, store, day, SETTINGS)
    again = plan.store_snapshot(prepared, store, day, SETTINGS)
    if again != 0:
        raise RuntimeError(f"second insert wrote {again} rows")
    return store.read()


BACKFILL_FROM, BACKFILL_TO = dt.date(2024, 3, 1), dt.date(2024, 3, 30)


def daily_usage_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job for every log directory day of March 2024, in order."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "daily_usage_backfill")
    days = [r["log_day"] for r in t.audit_lines
            .select(fa.log_day("file_name").alias("log_day"))
            .where(F.col("log_day").between(BACKFILL_FROM, BACKFILL_TO)).distinct().collect()]
    store = SnapshotStore(spark, f"{work}/snapshots", snapshot_history(t))
    backfill = UsageStore(spark, f"{work}/backfill", partition_by="run_date")
    out = plan.daily_usage_backfill(spark, plan.MetastoreInputs.from_tables(t), t.fs_files,
                                    t.audit_lines, days, store, backfill, f"{work}/run", SETTINGS,
                                    days_per_job=15)
    return out.select("run_date", "date", "db", "table_name", "location", "cmd", "cmdcount",
                      "filesize")


def catalog_size_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every catalog-listed table, located through its exported definition."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "catalog_size_inventory")
    return inventory_plan(spark, t.catalog_listing, t.meta_tbls, t.meta_dbs, t.table_ddl,
                          t.fs_files, f"{work}/inventory", SETTINGS.broadcast_rows)


def audit_events_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the whole log into a date-partitioned events table plus a quarantine."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "audit_events_ingest")
    res = ingest_audit_lines(t.audit_lines, f"{work}/audit", SETTINGS.commands)
    return res.events(spark)


def quarantined_audit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the ingest set aside, with their file, directory day and reason."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "quarantined_audit_lines")
    res = ingest_audit_lines(t.audit_lines, f"{work}/audit", SETTINGS.commands)
    return res.quarantine(spark).select("log_day", "file_name", "reason", "value")


# --- reference SQL -----------------------------------------------------------


def _new_rows_cte(date_sql: str, sizes: str = "sizes", name: str = "new_rows") -> str:
    return f"""{name} AS (
  SELECT {date_sql} AS date, k.db, k.table_name, k.sd_id, k.tbl_type, k.create_time, k.location,
         k.slib, z.filesize, CAST(0 AS BIGINT) AS write_count, CAST(0 AS BIGINT) AS read_count,
         replace(k.location, 'hdfs://nn1', 'src=') AS src
  FROM kept k LEFT JOIN {sizes} z ON k.location = z.location)"""


_REMOTE_SIZES_CTE = """remote_sizes AS (
  SELECT l.location,
         CASE WHEN EXISTS (SELECT 1 FROM fs_files f WHERE f.path = rtrim(l.r, '/'))
              THEN (SELECT CAST(COALESCE(SUM(CASE WHEN f.is_dir THEN 0 ELSE f.length END), 0) AS BIGINT)
                    FROM fs_files f
                    WHERE f.path = rtrim(l.r, '/') OR starts_with(f.path, rtrim(l.r, '/') || '/'))
         END AS filesize
  FROM (SELECT DISTINCT location, replace(location, 'hdfs://nn1', 'hdfs://dmnn') AS r FROM kept) l)"""

_ABSENT = """NOT EXISTS (SELECT 1 FROM snap s WHERE s.date = n.date AND s.db = n.db
                                  AND s.table_name = n.table_name)"""

_SNAPSHOT_BASE = f"""WITH {KEPT_CTES},
{SIZES_CTE},
{SNAP_CTE},
{_new_rows_cte("DATE '2024-03-30'")},
history AS (SELECT * FROM snap UNION ALL SELECT * FROM new_rows n WHERE {_ABSENT})
"""

DAILY_TABLE_SNAPSHOT_SQL = _SNAPSHOT_BASE + "SELECT * FROM history WHERE date = DATE '2024-03-30'"

SNAPSHOT_ROWS_SQL = f"""WITH {KEPT_CTES},
{SIZES_CTE},
{_new_rows_cte("DATE '2024-03-30'")}
SELECT * FROM new_rows"""

SNAPSHOT_INSERT_IF_ABSENT_SQL = _SNAPSHOT_BASE + "SELECT * FROM history"


def _usage_sql(log_dir: str, history_ctes: str, sizes: str, select: str) -> str:
    return f"""WITH {AUDIT_CTES},
{KEPT_CTES},
{SIZES_CTE},
{_REMOTE_SIZES_CTE},
{SNAP_CTE},
{history_ctes},
dir_events AS (SELECT date, cmd, path FROM events WHERE starts_with(file_name, '{log_dir}')),
{attributed_cte('dir_events', 'history')},
counts AS (SELECT date, db, table_name, location, cmd, COUNT(*) AS cmdcount
           FROM attributed GROUP BY date, db, table_name, location, cmd),
usage AS (SELECT c.date, c.db, c.table_name, c.location, c.cmd, c.cmdcount, z.filesize
          FROM counts c JOIN {sizes} z ON c.location = z.location)
{select}"""


_LOCAL_HISTORY = f"""{_new_rows_cte("DATE '2024-03-30'")},
history AS (SELECT * FROM snap UNION ALL SELECT * FROM new_rows n WHERE {_ABSENT})"""

DAILY_TABLE_USAGE_SQL = _usage_sql("/apps/hdfs_audit_log/20240330/", _LOCAL_HISTORY, "sizes",
                                   "SELECT * FROM usage")
USAGE_SINK_SQL = DAILY_TABLE_USAGE_SQL
RUN_METRICS_SQL = _usage_sql(
    "/apps/hdfs_audit_log/20240330/", _LOCAL_HISTORY, "sizes",
    """SELECT 'events' AS stage, (SELECT COUNT(*) FROM dir_events) AS n_rows
UNION ALL SELECT 'counts', (SELECT COUNT(*) FROM counts)
UNION ALL SELECT 'usage', (SELECT COUNT(*) FROM usage)""")

REMOTE_TABLE_SNAPSHOT_SQL = f"""WITH {KEPT_CTES},
{_REMOTE_SIZES_CTE},
{_new_rows_cte("DATE '2024-03-29'", "remote_sizes")}
SELECT * FROM new_rows"""

REMOTE_TABLE_USAGE_SQL = _usage_sql(
    "/apps/hdfs_audit_log/20240329/",
    _new_rows_cte("DATE '2024-03-29'", "remote_sizes", "history"),
    "remote_sizes", "SELECT * FROM usage")

CATALOG_SIZE_INVENTORY_SQL = """WITH listed AS (
  SELECT DISTINCT l.db, l.table_name
  FROM (SELECT db, unnest(tables) AS table_name FROM catalog_listing) l
  WHERE EXISTS (SELECT 1 FROM meta_tbls t JOIN meta_dbs d ON t.db_id = d.db_id
                WHERE d.name = l.db AND t.tbl_name = l.table_name)),
ddl AS (
  SELECT DISTINCT db, table_name,
         CASE WHEN regexp_matches(ddl, '(?m)^[ \\t]*LOCATION\\s*''([^'']*)''')
              THEN regexp_extract(ddl, '(?m)^[ \\t]*LOCATION\\s*''([^'']*)''', 1) END AS location
  FROM table_ddl),
inv AS (SELECT l.db, l.table_name, d.location FROM listed l
        LEFT JOIN ddl d ON l.db = d.db AND l.table_name = d.table_name)
SELECT i.db, i.table_name, i.location,
       CASE WHEN i.location IS NOT NULL
             AND EXISTS (SELECT 1 FROM fs_files f WHERE f.path = rtrim(i.location, '/'))
            THEN (SELECT CAST(COALESCE(SUM(CASE WHEN f.is_dir THEN 0 ELSE f.length END), 0) AS BIGINT)
                  FROM fs_files f
                  WHERE f.path = rtrim(i.location, '/')
                     OR starts_with(f.path, rtrim(i.location, '/') || '/'))
       END AS filesize
FROM inv i"""

AUDIT_EVENTS_INGEST_SQL = f"""WITH {AUDIT_CTES}
SELECT date, cmd, path FROM events WHERE date IS NOT NULL"""

DAILY_USAGE_BACKFILL_SQL = f"""WITH {AUDIT_CTES},
{KEPT_CTES},
{SIZES_CTE},
{SNAP_CTE},
days AS (SELECT DISTINCT {LOG_DAY_SQL} AS day FROM audit_lines),
run_days AS (SELECT day FROM days WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-30'),
new_rows AS (
  SELECT d.day AS date, k.db, k.table_name, k.sd_id, k.tbl_type, k.create_time, k.location,
         k.slib, z.filesize, CAST(0 AS BIGINT) AS write_count, CAST(0 AS BIGINT) AS read_count,
         replace(k.location, 'hdfs://nn1', 'src=') AS src
  FROM kept k CROSS JOIN run_days d LEFT JOIN sizes z ON k.location = z.location),
visible AS (
  SELECT *, CAST(NULL AS DATE) AS visible_from FROM snap
  UNION ALL SELECT *, date AS visible_from FROM new_rows n WHERE {_ABSENT}),
run_events AS (
  SELECT {LOG_DAY_SQL} AS log_day, date, cmd, path FROM events),
attributed AS (
  SELECT e.log_day + 1 AS run_date, e.date, v.db, v.table_name, v.location, e.cmd
  FROM run_events e JOIN visible v ON e.date = v.date
  WHERE e.log_day IN (SELECT day FROM run_days)
    AND (v.visible_from IS NULL OR v.visible_from <= e.log_day)
    AND {under('e.path', log_key('v.location'))}),
counts AS (
  SELECT run_date, date, db, table_name, location, cmd, COUNT(*) AS cmdcount
  FROM attributed GROUP BY ALL)
SELECT c.run_date, c.date, c.db, c.table_name, c.location, c.cmd, c.cmdcount, z.filesize
FROM counts c JOIN sizes z ON c.location = z.location"""


def usage_rerun_sql() -> str:
    """The rows a clean run stores for the replaced dates 2024-03-29 and 2024-03-30."""
    return _usage_sql("/apps/hdfs_audit_log/20240330/", _LOCAL_HISTORY, "sizes",
                      "SELECT * FROM usage WHERE date IN (DATE '2024-03-29', DATE '2024-03-30')")


USAGE_RERUN_REPLACE_DATE_SQL = usage_rerun_sql()


QUARANTINED_AUDIT_LINES_SQL = f"""WITH {AUDIT_CTES}
SELECT {LOG_DAY_SQL} AS log_day, file_name,
       CASE WHEN n_tokens NOT IN (13, 16) THEN 'layout'
            WHEN cmd IS NULL OR cmd NOT IN ('open', 'create', 'append', 'delete', 'mkdirs', 'rename')
            THEN 'command'
            ELSE 'bad_date' END AS reason,
       value
FROM parsed
WHERE NOT ends_with(file_name, 'tmp')
  AND (n_tokens NOT IN (13, 16) OR cmd IS NULL
       OR cmd NOT IN ('open', 'create', 'append', 'delete', 'mkdirs', 'rename') OR date IS NULL)"""
