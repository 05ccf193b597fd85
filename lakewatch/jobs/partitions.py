"""Reports on table partitions: arrivals, repairs of the metastore, and usage of data stored elsewhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewatch.jobs.common import (AUDIT_CTES, KEPT_CTES, KEPT_ID_CTE, SETTINGS, SNAP_CTE, kept, log_key,
                                   snapshots, tables, under)
from lakewatch.jobs.daily import RUN_DATE, log_directory
from lakewatch.operators import audit as audit_ops
from lakewatch.operators import partitions as parts
from lakewatch.session import new_run_dir
from lakewatch.sources.store import UsageStore

FIRST_DAY, LAST_DAY = dt.date(2024, 3, 1), dt.date(2024, 3, 30)


def partition_arrivals(spark: SparkSession, tables_dir: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """When each table's daily partition was first and last written, and which days never arrived."""
    t = tables(spark, tables_dir)
    return parts.partition_arrivals(parts.written_paths(t.audit_lines), snapshots(t), first, last,
                                    SETTINGS.fs_prefix, SETTINGS.broadcast_rows)


PARTITION_ARRIVALS_SQL = f"""WITH {AUDIT_CTES},
{SNAP_CTE},
tokenized AS (
  SELECT p.*, string_split(rtrim(replace(value, chr(9), ' '), ' '), ' ') AS t FROM parsed p
  WHERE NOT ends_with(file_name, 'tmp') AND date IS NOT NULL AND cmd IN ('create', 'append', 'rename')),
writes AS (
  SELECT date, t[1] || ' ' || t[2] AS at,
         CASE WHEN cmd = 'rename' THEN regexp_replace(t[CASE n_tokens WHEN 13 THEN 11 ELSE 14 END], '^dst=', '') ELSE path END AS path
  FROM tokenized WHERE t[5] = 'allowed=true' AND regexp_full_match(t[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{{3}}')),
dated AS (
  SELECT s.db, s.table_name, w.at, list_filter(list_transform(
           string_split(substr(w.path, length({log_key('s.location')}) + 2), '/'),
           lambda n: CASE WHEN regexp_full_match(n, 'dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN CAST(try_strptime(substr(n, 4), '%Y-%m-%d') AS DATE) END),
           lambda d: d IS NOT NULL)[1] AS day
  FROM writes w JOIN snap s ON w.date = s.date WHERE {under('w.path', log_key('s.location'))}),
own AS (SELECT * FROM dated WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-30'),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT t.db, t.table_name, d.day AS partition_date, COUNT(o.at) AS n_writes, MIN(o.at) AS first_write, MAX(o.at) AS last_write
FROM (SELECT DISTINCT db, table_name FROM own) t CROSS JOIN days d
LEFT JOIN own o ON o.db = t.db AND o.table_name = t.table_name AND o.day = d.day
GROUP BY ALL"""


def partition_repair_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions to register or drop so that the metastore matches the directories that exist."""
    t = tables(spark, tables_dir)
    return parts.partition_repair_list(kept(t, ("tbl_id",)), t.meta_partitions, t.fs_files, SETTINGS.fs_prefix, SETTINGS.broadcast_rows)


PARTITION_REPAIR_LIST_SQL = f"""WITH {KEPT_CTES},
{KEPT_ID_CTE},
registered AS (
  SELECT k.tbl_id, k.db, k.table_name, p.part_name, p.location, rtrim(p.location, '/') AS path,
         regexp_replace(p.part_name, '=[^/]*', '', 'g') AS columns
  FROM kept_id k JOIN meta_partitions p USING (tbl_id)),
found AS (
  SELECT k.tbl_id, k.db, k.table_name, f.path, substr(f.path, length(rtrim(k.location, '/')) + 2) AS part_name
  FROM kept_id k JOIN fs_files f ON f.is_dir AND starts_with(f.path, rtrim(k.location, '/') || '/'))
SELECT DISTINCT db, table_name, 'add' AS action, part_name, path AS location FROM found f
WHERE regexp_full_match(part_name, '[^/=]*=[^/]*(/[^/=]*=[^/]*)*')
  AND EXISTS (SELECT 1 FROM registered r WHERE r.tbl_id = f.tbl_id AND r.columns = regexp_replace(f.part_name, '=[^/]*', '', 'g'))
  AND NOT EXISTS (SELECT 1 FROM registered r WHERE r.tbl_id = f.tbl_id AND (r.part_name = f.part_name OR r.path = f.path))
UNION ALL
SELECT DISTINCT db, table_name, 'drop', part_name, location FROM registered r
WHERE starts_with(location, 'hdfs://nn1/') AND NOT EXISTS (SELECT 1 FROM fs_files f WHERE f.is_dir AND f.path = r.path)"""

PARTITIONED_USAGE = "date date, db string, table_name string, cmd string, cmdcount bigint, filesize bigint, outside_bytes bigint"


def partitioned_table_usage(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, store: UsageStore | None = None) -> DataFrame:
    """The day's usage of every table, with the partitions it keeps outside its own directory.

    A rerun for the same day over the same ``store`` replaces the day's rows.
    """
    t, day = tables(spark, tables_dir), run_date - dt.timedelta(days=1)
    store = store or UsageStore(spark, f"{new_run_dir(spark, 'partitioned_table_usage')}/usage")
    events = audit_ops.command_filter(audit_ops.lines_in_directory(t.audit_lines, log_directory(day)), SETTINGS.commands)
    usage = parts.partitioned_table_usage(events.where(F.col("date") == F.lit(day)), kept(t, ("tbl_id",)), t.meta_partitions,
                                          t.fs_files, SETTINGS.fs_prefix, SETTINGS.broadcast_rows)
    store.append(usage, replace=[day], run="partitioned")
    return store.read(StructType.fromDDL(PARTITIONED_USAGE), [day])


PARTITIONED_TABLE_USAGE_SQL = f"""WITH {AUDIT_CTES},
{KEPT_CTES},
{KEPT_ID_CTE},
places AS (
  SELECT tbl_id, db, table_name, rtrim(location, '/') AS own, rtrim(location, '/') AS place FROM kept_id
  UNION SELECT k.tbl_id, k.db, k.table_name, rtrim(k.location, '/'), rtrim(p.location, '/')
  FROM kept_id k JOIN meta_partitions p USING (tbl_id) WHERE p.location <> ''),
counts AS (
  SELECT e.date, k.db, k.table_name, e.cmd, CAST(SUM(e.n) AS BIGINT) AS cmdcount
  FROM kept_id k JOIN (SELECT date, cmd, path, COUNT(*) AS n FROM events WHERE date = DATE '2024-03-30'
                       AND starts_with(file_name, '/apps/hdfs_audit_log/20240330/') GROUP BY ALL) e
    ON EXISTS (SELECT 1 FROM places p WHERE p.tbl_id = k.tbl_id AND {under("'hdfs://nn1' || e.path", 'p.place')})
  GROUP BY ALL),
held AS (
  SELECT DISTINCT p.db, p.table_name, p.own, f.path, f.length
  FROM places p JOIN fs_files d ON d.path = p.place JOIN fs_files f ON {under('f.path', 'p.place')}),
sizes AS (
  SELECT db, table_name, CAST(SUM(length) AS BIGINT) AS filesize,
         CAST(SUM(CASE WHEN {under('path', 'own')} THEN 0 ELSE length END) AS BIGINT) AS outside_bytes
  FROM held GROUP BY db, table_name)
SELECT c.date, c.db, c.table_name, c.cmd, c.cmdcount, s.filesize, s.outside_bytes
FROM counts c LEFT JOIN sizes s USING (db, table_name)"""
