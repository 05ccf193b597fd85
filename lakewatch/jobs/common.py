"""Inputs shared by the jobs, and the SQL building blocks of their reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import audit as audit_ops
from lakewatch.operators import catalog as cat
from lakewatch.operators.history import text_snapshot_history, typed_snapshot
from lakewatch.operators.storage import location_sizes
from lakewatch.settings import DEFAULT
from lakewatch.sources.tables import WarehouseTables

SETTINGS = DEFAULT


def tables(spark: SparkSession, tables_dir: str) -> WarehouseTables:
    return WarehouseTables(spark, tables_dir)


def catalog(t: WarehouseTables) -> DataFrame:
    return cat.catalog_join(t.meta_tbls, t.meta_dbs, t.meta_sds, t.meta_serdes)


def kept(t: WarehouseTables, carry: tuple[str, ...] = ()) -> DataFrame:
    return cat.kept_catalog(t.meta_tbls, t.meta_dbs, t.meta_sds, t.meta_serdes, SETTINGS, carry)


def kept_sizes(t: WarehouseTables, kept_tables: DataFrame | None = None) -> DataFrame:
    k = kept(t) if kept_tables is None else kept_tables
    return location_sizes(k.select("location").distinct(), t.fs_files, SETTINGS.broadcast_rows)


def events(t: WarehouseTables) -> DataFrame:
    return audit_ops.command_filter(t.audit_lines, SETTINGS.commands)


def snapshots(t: WarehouseTables) -> DataFrame:
    return typed_snapshot(t.snapshot_store)


def snapshot_history(t: WarehouseTables):
    """The exported text snapshots as a store history that prunes by date."""
    return text_snapshot_history(t.snapshot_store)


# --- SQL building blocks (DuckDB) ------------------------------------------
# Each is a WITH-list item; the queries below combine them.  They state the
# rules directly (starts_with tests, correlated sums) rather than the
# prefix-join plans the Spark jobs use.

CATALOG_CTE = """catalog AS (
  SELECT d.name AS db, t.tbl_name AS table_name, t.sd_id, t.tbl_type, t.create_time,
         s.location, r.slib
  FROM meta_tbls t
  JOIN meta_dbs d ON t.db_id = d.db_id
  JOIN meta_sds s ON t.sd_id = s.sd_id
  JOIN meta_serdes r ON s.serde_id = r.serde_id)"""

SERDE_KEPT_CTE = """serde_kept AS (
  SELECT * FROM catalog WHERE slib IS NOT NULL AND NOT contains(slib, 'hbase'))"""

KEPT_CTE = """kept AS (
  SELECT * FROM serde_kept WHERE location IS NOT NULL AND location <> '')"""

# Kept tables with their metastore id.
KEPT_ID_CTE = """kept_id AS (
  SELECT k.*, t.tbl_id FROM kept k JOIN meta_dbs d ON d.name = k.db
  JOIN meta_tbls t ON t.db_id = d.db_id AND t.tbl_name = k.table_name)"""

SIZES_CTE = """sizes AS (
  SELECT l.location,
         CASE WHEN EXISTS (SELECT 1 FROM fs_files f WHERE f.path = rtrim(l.location, '/'))
              THEN (SELECT CAST(COALESCE(SUM(CASE WHEN f.is_dir THEN 0 ELSE f.length END), 0) AS BIGINT)
                    FROM fs_files f
                    WHERE f.path = rtrim(l.location, '/')
                       OR starts_with(f.path, rtrim(l.location, '/') || '/'))
         END AS filesize
  FROM (SELECT DISTINCT location FROM kept) l)"""

TOKENS_CTE = """tokens AS (
  SELECT file_name, value,
         string_split(rtrim(replace(value, chr(9), ' '), ' '), ' ') AS t
  FROM audit_lines)"""

PARSED_CTE = """fields AS (
  SELECT file_name, value, CAST(len(t) AS INTEGER) AS n_tokens,
         CASE len(t) WHEN 13 THEN t[1] WHEN 16 THEN t[1] END AS date_tok,
         CASE len(t) WHEN 13 THEN t[9] WHEN 16 THEN t[12] END AS cmd_tok,
         CASE len(t) WHEN 13 THEN t[10] WHEN 16 THEN t[13] END AS path_tok,
         CASE WHEN len(t) IN (13, 16) THEN t[6] END AS user_tok,
         CASE len(t) WHEN 13 THEN t[8] WHEN 16 THEN t[11] END AS ip_tok
  FROM tokens),
parsed AS (
  SELECT file_name, value, n_tokens,
         CASE WHEN regexp_full_match(date_tok, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_tok, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN starts_with(cmd_tok, 'cmd=') THEN substr(cmd_tok, 5) END AS cmd,
         CASE WHEN starts_with(path_tok, 'src=') THEN substr(path_tok, 5) END AS path,
         CASE WHEN starts_with(user_tok, 'ugi=') THEN substr(user_tok, 5) END AS user,
         regexp_replace(CASE WHEN starts_with(ip_tok, 'ip=') THEN substr(ip_tok, 4) END, '^/', '')
           AS ip
  FROM fields)"""

EVENTS_CTE = """events AS (
  SELECT file_name, date, cmd, path FROM parsed
  WHERE NOT ends_with(file_name, 'tmp')
    AND cmd IN ('open', 'create', 'append', 'delete', 'mkdirs', 'rename'))"""

AUDIT_CTES = ",\n".join([TOKENS_CTE, PARSED_CTE, EVENTS_CTE])
KEPT_CTES = ",\n".join([CATALOG_CTE, SERDE_KEPT_CTE, KEPT_CTE])

LOG_DAY_SQL = "CAST(strptime(regexp_extract(file_name, '/([0-9]{8})/[^/]*$', 1), '%Y%m%d') AS DATE)"


def int_text(c: str) -> str:
    """SQL for a text column parsed as an integer (NULL for other text)."""
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


SNAP_CTE = f"""snap AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         db, table_name, {int_text('sd_id')} AS sd_id, tbl_type,
         {int_text('create_time')} AS create_time, location, slib,
         {int_text('filesize')} AS filesize, {int_text('write_count')} AS write_count,
         {int_text('read_count')} AS read_count, src
  FROM snapshot_store)"""


def under(path: str, key: str) -> str:
    """SQL: ``path`` equals ``key`` or lies below it by whole segments."""
    return f"({path} = {key} OR starts_with({path}, {key} || '/'))"


def log_key(location: str, prefix: str = "hdfs://nn1") -> str:
    """SQL: the audit-log key of a location on the default file system, else NULL."""
    return (f"CASE WHEN starts_with({location}, '{prefix}') "
            f"THEN rtrim(substr({location}, {len(prefix) + 1}), '/') END")


def attributed_cte(events: str = "events", snap: str = "snap", name: str = "attributed") -> str:
    return f"""{name} AS (
  SELECT e.date, s.db, s.table_name, s.location, e.cmd, e.path
  FROM {events} e JOIN {snap} s ON e.date = s.date
  WHERE {under('e.path', log_key('s.location'))})"""


COUNTS_CTE = """counts AS (
  SELECT date, db, table_name, location, cmd, COUNT(*) AS cmdcount
  FROM attributed GROUP BY date, db, table_name, location, cmd)"""
