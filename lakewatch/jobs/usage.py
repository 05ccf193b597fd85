"""Usage reports: events attributed to tables and what they show."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewatch.jobs.common import (AUDIT_CTES, COUNTS_CTE, KEPT_CTES, SETTINGS, SIZES_CTE,
                                   SNAP_CTE, attributed_cte, events, kept, kept_sizes, log_key,
                                   snapshot_history, snapshots, tables, under)
from lakewatch.operators import attribution as attr
from lakewatch.operators.audit import all_calls, events_with_caller
from lakewatch.operators import storage as st
from lakewatch.operators import usage as us
from lakewatch.session import new_run_dir
from lakewatch.sources.store import UsageStore

_ATTRIBUTED = f"WITH {AUDIT_CTES},\n{SNAP_CTE},\n{attributed_cte()}\n"
_COUNTED = f"WITH {AUDIT_CTES},\n{SNAP_CTE},\n{attributed_cte()},\n{COUNTS_CTE}\n"


def attribute_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event matched to each stored snapshot table enclosing its path."""
    t = tables(spark, tables_dir)
    return attr.attribute_segment(events(t), snapshots(t), SETTINGS.fs_prefix,
                                  SETTINGS.broadcast_rows)


ATTRIBUTE_SEGMENT_SQL = _ATTRIBUTED + "SELECT * FROM attributed"

CONTAINS_DATE = dt.date(2024, 3, 29)


def attribute_contains(spark: SparkSession, tables_dir: str, date=CONTAINS_DATE) -> DataFrame:
    """Events of one date matched by the substring rule on the stored ``src``."""
    t = tables(spark, tables_dir)
    ev = events(t).where(F.col("date") == F.lit(date))
    snap = snapshot_history(t)([date])
    return attr.attribute_contains(ev, snap, SETTINGS.fs_prefix, SETTINGS.broadcast_rows)


ATTRIBUTE_CONTAINS_SQL = f"""WITH {AUDIT_CTES},
{SNAP_CTE}
SELECT e.date, s.db, s.table_name, s.location, e.cmd, e.path
FROM events e JOIN snap s ON e.date = s.date
WHERE e.date = DATE '2024-03-29' AND contains('src=' || e.path, s.src)"""


def table_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed events per date, table and command over the whole log."""
    t = tables(spark, tables_dir)
    return us.table_access_counts(events(t), snapshots(t), SETTINGS.fs_prefix,
                                  SETTINGS.broadcast_rows)


TABLE_ACCESS_COUNTS_SQL = _COUNTED + "SELECT * FROM counts"


def salted_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts, computed with ``open`` spread over 200 random sub-keys."""
    return us.salted_access_counts(attribute_segment(spark, tables_dir), ("open",), 200)


SALTED_ACCESS_COUNTS_SQL = TABLE_ACCESS_COUNTS_SQL


def size_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access counts with this run's size of their location."""
    t = tables(spark, tables_dir)
    return us.size_enrichment(table_access_counts(spark, tables_dir), kept_sizes(t))


SIZE_ENRICHMENT_SQL = f"""WITH {AUDIT_CTES},
{SNAP_CTE},
{attributed_cte()},
{COUNTS_CTE},
{KEPT_CTES},
{SIZES_CTE}
SELECT c.date, c.db, c.table_name, c.location, c.cmd, c.cmdcount, s.filesize
FROM counts c JOIN sizes s ON c.location = s.location"""


def idle_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tables no tracked event touched during the whole log."""
    t = tables(spark, tables_dir)
    k = kept(t)
    existence = st.location_existence(k, kept_sizes(t, k))
    return us.idle_tables(existence, events(t), SETTINGS.fs_prefix, SETTINGS.broadcast_rows)


IDLE_TABLES_SQL = f"""WITH {AUDIT_CTES},
{KEPT_CTES},
{SIZES_CTE}
SELECT k.db, k.table_name, k.location, s.filesize
FROM kept k LEFT JOIN sizes s ON k.location = s.location
WHERE {log_key('k.location')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM events e WHERE {under('e.path', log_key('k.location'))})"""


def unattributed_audit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event paths below no kept location, with their event counts."""
    t = tables(spark, tables_dir)
    return us.unattributed_paths(events(t), kept(t), SETTINGS.fs_prefix, SETTINGS.broadcast_rows)


UNATTRIBUTED_AUDIT_PATHS_SQL = f"""WITH {AUDIT_CTES},
{KEPT_CTES},
keys AS (SELECT DISTINCT {log_key('location')} AS key FROM kept WHERE {log_key('location')} IS NOT NULL)
SELECT e.path, COUNT(*) AS n_events FROM events e
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE {under('e.path', 'k.key')})
GROUP BY e.path"""


def top_accessed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty tables most often opened over the whole log."""
    return us.top_accessed_tables(table_access_counts(spark, tables_dir), "open", 20)


TOP_ACCESSED_TABLES_SQL = _COUNTED + """SELECT CAST(row_number() OVER (ORDER BY n_open DESC, db, table_name) AS INTEGER) AS rank,
       db, table_name, n_open
FROM (SELECT db, table_name, CAST(SUM(cmdcount) AS BIGINT) AS n_open FROM counts
      WHERE cmd = 'open' GROUP BY db, table_name)
ORDER BY n_open DESC, db, table_name LIMIT 20"""


def table_first_last_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day each table was touched, on how many days and how often."""
    return us.table_first_last_access(table_access_counts(spark, tables_dir))


TABLE_FIRST_LAST_ACCESS_SQL = _COUNTED + """SELECT db, table_name, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS n_days, CAST(SUM(cmdcount) AS BIGINT) AS n_events
FROM counts GROUP BY db, table_name"""


def database_access_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per database and command."""
    return us.database_access_daily(table_access_counts(spark, tables_dir))


DATABASE_ACCESS_DAILY_SQL = _COUNTED + """SELECT date, db, cmd, CAST(SUM(cmdcount) AS BIGINT) AS cmdcount,
       COUNT(DISTINCT table_name) AS n_tables
FROM counts GROUP BY date, db, cmd"""


def approx_distinct_paths_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paths touched per table and day."""
    return us.approx_distinct_paths(attribute_segment(spark, tables_dir))


def access_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days when a table's access volume is more than three deviations above its mean."""
    return us.access_anomaly_days(table_access_counts(spark, tables_dir), 5, 3.0)


ACCESS_ANOMALY_DAYS_SQL = _COUNTED + """, daily AS (
  SELECT date, db, table_name, CAST(SUM(cmdcount) AS BIGINT) AS n FROM counts
  GROUP BY date, db, table_name),
stats AS (
  SELECT *, AVG(n) OVER w AS m, STDDEV_POP(n) OVER w AS s, COUNT(*) OVER w AS days
  FROM daily WINDOW w AS (PARTITION BY db, table_name))
SELECT date, db, table_name, n, (n - m) / s AS z FROM stats
WHERE days >= 5 AND s > 0 AND n > m + 3 * s"""


def table_access_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables grouped by command mix: read-mostly, write-heavy or churn."""
    return us.table_access_clusters(table_access_counts(spark, tables_dir), SETTINGS.commands)


def user_table_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who touched which table: attributed events per day, user, table and command."""
    t = tables(spark, tables_dir)
    return us.caller_table_access(events_with_caller(t.audit_lines, SETTINGS.commands),
                                  snapshots(t), "user", SETTINGS.fs_prefix,
                                  SETTINGS.broadcast_rows)


USER_TABLE_ACCESS_SQL = f"""WITH {AUDIT_CTES},
{SNAP_CTE},
user_events AS (
  SELECT date, cmd, path, user FROM parsed
  WHERE NOT ends_with(file_name, 'tmp')
    AND cmd IN ('open', 'create', 'append', 'delete', 'mkdirs', 'rename'))
SELECT e.date, e.user, s.db, s.table_name, e.cmd, COUNT(*) AS cmdcount
FROM user_events e JOIN snap s ON e.date = s.date
WHERE {under('e.path', log_key('s.location'))}
GROUP BY e.date, e.user, s.db, s.table_name, e.cmd"""


def cold_storage_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty idle tables holding the most bytes: the first place to reclaim space."""
    return us.cold_storage_candidates(idle_tables(spark, tables_dir), 20)


COLD_STORAGE_CANDIDATES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY filesize DESC, db, table_name) AS INTEGER) AS rank,
       db, table_name, location, filesize
FROM ({IDLE_TABLES_SQL}) WHERE filesize IS NOT NULL
ORDER BY filesize DESC, db, table_name LIMIT 20"""


def table_access_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hosts load which table: attributed events per day, client address, table, command."""
    t = tables(spark, tables_dir)
    return us.caller_table_access(events_with_caller(t.audit_lines, SETTINGS.commands),
                                  snapshots(t), "ip", SETTINGS.fs_prefix,
                                  SETTINGS.broadcast_rows)


TABLE_ACCESS_BY_IP_SQL = f"""WITH {AUDIT_CTES},
{SNAP_CTE},
ip_events AS (
  SELECT date, cmd, path, ip FROM parsed
  WHERE NOT ends_with(file_name, 'tmp')
    AND cmd IN ('open', 'create', 'append', 'delete', 'mkdirs', 'rename'))
SELECT e.date, e.ip, s.db, s.table_name, e.cmd, COUNT(*) AS cmdcount
FROM ip_events e JOIN snap s ON e.date = s.date
WHERE {under('e.path', log_key('s.location'))}
GROUP BY e.date, e.ip, s.db, s.table_name, e.cmd"""


def partition_read_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the ``dt=`` partitions are that readers still open, per table, to set retention periods."""
    return us.partition_read_age(attribute_segment(spark, tables_dir), SETTINGS.fs_prefix)


PARTITION_READ_AGE_SQL = _ATTRIBUTED + f""", ages AS (
  SELECT db, table_name, date - list_filter(list_transform(
           string_split(substr(path, length({log_key('location')}) + 2), '/'),
           lambda n: CASE WHEN regexp_full_match(n, 'dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN CAST(try_strptime(substr(n, 4), '%Y-%m-%d') AS DATE) END),
           lambda d: d IS NOT NULL)[1] AS age
  FROM attributed WHERE cmd = 'open')
SELECT db, table_name, COUNT(*) AS n_opens, CAST(quantile_disc(age, 0.99) AS INTEGER) AS age_99,
       CAST(MAX(age) AS INTEGER) AS max_age
FROM ages WHERE age IS NOT NULL GROUP BY db, table_name"""

REPORT = "month date, db string, table_name string, n_days bigint, byte_days bigint, last_filesize bigint, n_reads bigint, n_writes bigint, n_events bigint, last_read date"


def monthly_table_report(spark: SparkSession, tables_dir: str, store: UsageStore | None = None) -> DataFrame:
    """Size, reads and writes of every stored table per month, kept in a store by month.

    A rerun over the same ``store`` replaces all rows of the months it covers.
    """
    store = store or UsageStore(spark, f"{new_run_dir(spark, 'monthly_table_report')}/report", partition_by="month")
    stored = snapshots(tables(spark, tables_dir))
    report = us.monthly_table_report(stored, table_access_counts(spark, tables_dir))
    months = stored.select(F.trunc("date", "month").alias("month")).where("month IS NOT NULL").distinct()
    store.append(report, replace=[r.month for r in months.collect()], run="monthly")  # a row for each calendar month
    return store.read(StructType.fromDDL(REPORT))


MONTHLY_TABLE_REPORT_SQL = _COUNTED + """, used AS (
  SELECT date_trunc('month', date) AS month, db, table_name,
         SUM(cmdcount) FILTER (cmd = 'open') AS n_reads,
         SUM(cmdcount) FILTER (cmd IN ('create', 'append')) AS n_writes, SUM(cmdcount) AS n_events,
         MAX(date) FILTER (cmd = 'open') AS last_read
  FROM counts GROUP BY ALL),
stored AS (
  SELECT date_trunc('month', date) AS month, db, table_name, COUNT(*) AS n_days, SUM(filesize) AS byte_days,
         arg_max_null(filesize, date) AS last_filesize
  FROM snap WHERE date IS NOT NULL GROUP BY ALL)
SELECT CAST(s.month AS DATE) AS month, s.db, s.table_name, s.n_days, CAST(s.byte_days AS BIGINT) AS byte_days, s.last_filesize,
       CAST(COALESCE(u.n_reads, 0) AS BIGINT) AS n_reads, CAST(COALESCE(u.n_writes, 0) AS BIGINT) AS n_writes,
       CAST(COALESCE(u.n_events, 0) AS BIGINT) AS n_events, u.last_read
FROM stored s LEFT JOIN used u USING (month, db, table_name)"""


def denied_table_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which users were refused access to which tables, how often and when."""
    t = tables(spark, tables_dir)
    return us.denied_table_access(all_calls(t.audit_lines), snapshots(t), SETTINGS.fs_prefix,
                                  SETTINGS.broadcast_rows)


DENIED_TABLE_ACCESS_SQL = f"""WITH {AUDIT_CTES},
{SNAP_CTE},
refused AS (
  SELECT date, path, user FROM parsed
  WHERE NOT ends_with(file_name, 'tmp') AND cmd IS NOT NULL
    AND string_split(replace(value, chr(9), ' '), ' ')[5] = 'allowed=false')
SELECT e.user, s.db, s.table_name, COUNT(*) AS n_denied, MIN(e.date) AS first_date,
       MAX(e.date) AS last_date
FROM refused e JOIN snap s ON e.date = s.date
WHERE {under('e.path', log_key('s.location'))}
GROUP BY e.user, s.db, s.table_name"""


def refreshed_unread_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables that jobs went on writing after anyone last read them."""
    return us.refreshed_unread_tables(table_access_counts(spark, tables_dir),
                                      snapshots(tables(spark, tables_dir)))


REFRESHED_UNREAD_TABLES_SQL = _COUNTED + """, reads AS (
  SELECT db, table_name, MAX(date) AS last_read FROM counts WHERE cmd = 'open' GROUP BY ALL),
latest AS (
  SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY db, table_name ORDER BY date DESC) = 1)
SELECT c.db, c.table_name, l.location, l.filesize, r.last_read,
       CAST(SUM(c.cmdcount) AS BIGINT) AS n_writes, COUNT(DISTINCT c.date) AS n_write_days,
       MAX(c.date) AS last_write
FROM counts c LEFT JOIN reads r USING (db, table_name) JOIN latest l USING (db, table_name)
WHERE c.cmd IN ('create', 'append') AND (r.last_read IS NULL OR c.date > r.last_read)
GROUP BY ALL"""
