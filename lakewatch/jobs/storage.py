"""Storage reports from the file system listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.jobs.common import KEPT_CTES, KEPT_ID_CTE, SETTINGS, SIZES_CTE, kept, kept_sizes, tables
from lakewatch.operators import storage as st

_KEPT_SIZES = f"WITH {KEPT_CTES},\n{SIZES_CTE}\n"


def location_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes at or below each distinct kept location (NULL when it does not exist)."""
    return kept_sizes(tables(spark, tables_dir))


LOCATION_SIZES_SQL = _KEPT_SIZES + "SELECT location, filesize FROM sizes"


def location_existence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept table with its size; missing locations keep a NULL size."""
    t = tables(spark, tables_dir)
    k = kept(t)
    return st.location_existence(k, kept_sizes(t, k))


LOCATION_EXISTENCE_SQL = _KEPT_SIZES + """SELECT k.db, k.table_name, k.sd_id, k.tbl_type, k.create_time,
       k.location, k.slib, s.filesize
FROM kept k LEFT JOIN sizes s ON k.location = s.location"""


def missing_table_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tables whose location is not on the file system."""
    t = tables(spark, tables_dir)
    return st.missing_locations(kept(t), t.fs_files)


MISSING_TABLE_LOCATIONS_SQL = f"""WITH {KEPT_CTES}
SELECT db, table_name, location FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM fs_files f WHERE f.path = rtrim(k.location, '/'))"""


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed path at or below each distinct kept location."""
    t = tables(spark, tables_dir)
    return st.file_inventory(kept(t), t.fs_files, SETTINGS.broadcast_rows)


FILE_INVENTORY_SQL = f"""WITH {KEPT_CTES}
SELECT l.location, f.path, f.is_dir, f.length
FROM (SELECT DISTINCT location FROM kept) l JOIN fs_files f
  ON f.path = rtrim(l.location, '/') OR starts_with(f.path, rtrim(l.location, '/') || '/')"""


def orphan_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files on the default file system below no kept location."""
    t = tables(spark, tables_dir)
    return st.orphan_storage(kept(t), t.fs_files, SETTINGS.fs_prefix, SETTINGS.broadcast_rows)


ORPHAN_STORAGE_SQL = f"""WITH {KEPT_CTES}
SELECT f.path, f.length FROM fs_files f
WHERE NOT f.is_dir AND starts_with(f.path, 'hdfs://nn1/')
  AND NOT EXISTS (SELECT 1 FROM kept k
                  WHERE f.path = rtrim(k.location, '/')
                     OR starts_with(f.path, rtrim(k.location, '/') || '/'))"""


def small_files_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, and files under one block, below each kept location holding files."""
    t = tables(spark, tables_dir)
    return st.small_files_per_location(kept(t), t.fs_files, SETTINGS.broadcast_rows)


SMALL_FILES_PER_LOCATION_SQL = f"""WITH {KEPT_CTES}
SELECT l.location, COUNT(*) AS n_files, COUNT(*) FILTER (WHERE f.length < 134217728) AS n_small
FROM (SELECT DISTINCT location FROM kept) l JOIN fs_files f
  ON NOT f.is_dir AND starts_with(f.path, rtrim(l.location, '/') || '/')
GROUP BY l.location"""


def directory_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and files below every listed directory, at every depth."""
    return st.directory_size_rollup(tables(spark, tables_dir).fs_files)


DIRECTORY_SIZE_ROLLUP_SQL = """SELECT d.path,
       CAST(COALESCE(SUM(f.length), 0) AS BIGINT) AS total_bytes, COUNT(f.path) AS n_files
FROM fs_files d LEFT JOIN fs_files f
  ON NOT f.is_dir AND starts_with(f.path, d.path || '/')
WHERE d.is_dir GROUP BY d.path"""


def top_tables_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest kept tables."""
    return st.top_tables_by_size(location_existence(spark, tables_dir), 20)


TOP_TABLES_BY_SIZE_SQL = _KEPT_SIZES + """SELECT CAST(row_number() OVER (ORDER BY s.filesize DESC, k.db, k.table_name) AS INTEGER) AS rank,
       k.db, k.table_name, s.filesize
FROM kept k JOIN sizes s ON k.location = s.location WHERE s.filesize IS NOT NULL
ORDER BY s.filesize DESC, k.db, k.table_name LIMIT 20"""


def approx_table_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile table size per database."""
    return st.size_quantiles(location_existence(spark, tables_dir))


def remote_size_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept table's size on the default and on the remote cluster."""
    t = tables(spark, tables_dir)
    return st.remote_size_drift(kept(t), t.fs_files, SETTINGS.fs_prefix, SETTINGS.remote_prefix, SETTINGS.broadcast_rows)


REMOTE_SIZE_DRIFT_SQL = f"""WITH {KEPT_CTES},
{SIZES_CTE},
remote_sizes AS (
  SELECT l.location,
         CASE WHEN EXISTS (SELECT 1 FROM fs_files f WHERE f.path = rtrim(l.r, '/'))
              THEN (SELECT CAST(COALESCE(SUM(CASE WHEN f.is_dir THEN 0 ELSE f.length END), 0) AS BIGINT)
                    FROM fs_files f
                    WHERE f.path = rtrim(l.r, '/') OR starts_with(f.path, rtrim(l.r, '/') || '/'))
         END AS filesize
  FROM (SELECT DISTINCT location, replace(location, 'hdfs://nn1', 'hdfs://dmnn') AS r FROM kept) l)
SELECT k.db, k.table_name, s.filesize AS local_size, r.filesize AS remote_size,
       r.filesize - s.filesize AS diff
FROM kept k LEFT JOIN sizes s ON k.location = s.location
LEFT JOIN remote_sizes r ON k.location = r.location"""


def partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per key=value partition directory of every kept location."""
    t = tables(spark, tables_dir)
    return st.partition_sizes(kept(t), t.fs_files, SETTINGS.broadcast_rows)


PARTITION_SIZES_SQL = f"""WITH {KEPT_CTES},
l AS (SELECT DISTINCT location, rtrim(location, '/') AS k FROM kept),
f AS (SELECT l.location, f.length, substr(f.path, length(l.k) + 2) AS rest
      FROM l JOIN fs_files f ON NOT f.is_dir AND starts_with(f.path, l.k || '/'))
SELECT location, split_part(rest, '/', 1) AS partition, COUNT(*) AS n_files,
       CAST(SUM(length) AS BIGINT) AS total_bytes
FROM f WHERE contains(rest, '/') AND contains(split_part(rest, '/', 1), '=')
GROUP BY location, split_part(rest, '/', 1)"""


def remote_copy_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files to copy to or remove from the remote cluster so that its mirrored tables match."""
    t = tables(spark, tables_dir)
    return st.remote_copy_list(kept(t), t.fs_files, SETTINGS.fs_prefix, SETTINGS.remote_prefix, SETTINGS.broadcast_rows)


REMOTE_COPY_LIST_SQL = f"""WITH {KEPT_CTES},
mirrored AS (
  SELECT DISTINCT rtrim(substr(location, 11), '/') AS k FROM kept
  WHERE starts_with(location, 'hdfs://nn1/')
    AND EXISTS (SELECT 1 FROM fs_files f WHERE f.path = 'hdfs://dmnn' || rtrim(substr(location, 11), '/'))),
here AS (SELECT substr(path, 11) AS p, length FROM fs_files WHERE NOT is_dir AND starts_with(path, 'hdfs://nn1/')),
there AS (SELECT substr(path, 12) AS p, length FROM fs_files WHERE NOT is_dir AND starts_with(path, 'hdfs://dmnn/'))
SELECT 'hdfs://nn1' || COALESCE(h.p, t.p) AS path,
       CASE WHEN t.p IS NULL THEN 'missing' WHEN h.p IS NULL THEN 'extra' ELSE 'changed' END AS status,
       h.length AS local_length, t.length AS remote_length
FROM here h FULL OUTER JOIN there t ON h.p = t.p
WHERE (h.p IS NULL OR t.p IS NULL OR h.length <> t.length)
  AND EXISTS (SELECT 1 FROM mirrored m WHERE COALESCE(h.p, t.p) = m.k OR starts_with(COALESCE(h.p, t.p), m.k || '/'))"""

RETENTION_RUN_DATE, RETENTION_DAYS = dt.date(2024, 3, 31), 7


def table_retention_candidates(spark: SparkSession, tables_dir: str, run_date: dt.date = RETENTION_RUN_DATE,
                               days: int = RETENTION_DAYS) -> DataFrame:
    """Tables that a retention period of ``days`` would relieve of most of their bytes."""
    t = tables(spark, tables_dir)
    return st.retention_candidates(kept(t), t.fs_files, run_date - dt.timedelta(days), SETTINGS.broadcast_rows)


TABLE_RETENTION_CANDIDATES_SQL = f"""WITH {KEPT_CTES},
l AS (SELECT DISTINCT location, rtrim(location, '/') AS k FROM kept),
f AS (SELECT l.location, f.length,
             list_filter(list_transform(string_split(substr(f.path, length(l.k) + 2), '/')[:-2],
               lambda n: CASE WHEN regexp_full_match(n, 'dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         THEN CAST(try_strptime(substr(n, 4), '%Y-%m-%d') AS DATE) END),
               lambda d: d IS NOT NULL)[1] AS day
      FROM l JOIN fs_files f ON NOT f.is_dir AND starts_with(f.path, l.k || '/')),
sums AS (
  SELECT location, CAST(SUM(length) AS BIGINT) AS total_bytes,
         CAST(SUM(length) FILTER (day < DATE '2024-03-24') AS BIGINT) AS old_bytes,
         MIN(day) FILTER (day < DATE '2024-03-24') AS oldest_date
  FROM f GROUP BY location)
SELECT db, table_name, location, total_bytes, old_bytes, oldest_date
FROM kept JOIN sums USING (location) WHERE 2 * old_bytes > total_bytes"""


def storage_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file on disk, replicas included, charged to exactly one table, so that the charges add up."""
    t = tables(spark, tables_dir)
    return st.storage_charges(kept(t, ("tbl_id",)), t.fs_files, SETTINGS.fs_prefix, SETTINGS.broadcast_rows)


STORAGE_CHARGES_SQL = f"""WITH {KEPT_CTES},
{KEPT_ID_CTE},
charged AS (
  SELECT f.path, f.length, f.replication, k.db, k.table_name
  FROM fs_files f LEFT JOIN kept_id k
    ON f.path = rtrim(k.location, '/') OR starts_with(f.path, rtrim(k.location, '/') || '/')
  WHERE NOT f.is_dir AND starts_with(f.path, 'hdfs://nn1/')
  QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY length(rtrim(k.location, '/')) DESC, k.create_time, k.tbl_id) = 1)
SELECT db, table_name, COUNT(*) AS n_files, CAST(SUM(length) AS BIGINT) AS logical_bytes,
       CAST(SUM(length * replication) AS BIGINT) AS disk_bytes
FROM charged GROUP BY db, table_name"""


def file_compaction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which small files to merge with each other in every table directory."""
    t = tables(spark, tables_dir)
    return st.file_compaction_plan(kept(t), t.fs_files, max_broadcast_rows=SETTINGS.broadcast_rows)


FILE_COMPACTION_PLAN_SQL = f"""WITH RECURSIVE {KEPT_CTES},
light AS (
  SELECT regexp_replace(path, '/[^/]*$', '') AS directory, path, length FROM fs_files f
  WHERE NOT is_dir AND length < 134217728 AND EXISTS (
    SELECT 1 FROM kept k WHERE starts_with(f.path, rtrim(k.location, '/') || '/')
      AND NOT regexp_matches(substr(f.path, length(rtrim(k.location, '/')) + 1), '/[_.]'))),
numbered AS (SELECT *, row_number() OVER (PARTITION BY directory ORDER BY path) AS n FROM light),
filled AS (
  SELECT directory, path, length, n, CAST(1 AS BIGINT) AS group_no, length AS total FROM numbered WHERE n = 1
  UNION ALL
  SELECT r.directory, r.path, r.length, r.n,
         CASE WHEN g.total + r.length <= 134217728 THEN g.group_no ELSE g.group_no + 1 END,
         CASE WHEN g.total + r.length <= 134217728 THEN g.total + r.length ELSE r.length END
  FROM filled g JOIN numbered r ON r.directory = g.directory AND r.n = g.n + 1)
SELECT directory, group_no, path, length FROM filled
QUALIFY COUNT(*) OVER (PARTITION BY directory, group_no) > 1"""
