"""Reports over the stored snapshot history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.jobs.common import (KEPT_CTES, SETTINGS, SNAP_CTE, kept, snapshot_history,
                                   snapshots, tables)
from lakewatch.operators import history as hist
from lakewatch.schemas import SNAPSHOT
from lakewatch.session import new_run_dir
from lakewatch.sources.store import UsageStore

SCAN_FROM, SCAN_TO = dt.date(2024, 3, 25), dt.date(2024, 3, 29)


def snapshot_scan(spark: SparkSession, tables_dir: str, start=SCAN_FROM, end=SCAN_TO
                  ) -> DataFrame:
    """Stored snapshot rows of a date range, typed."""
    stored = tables(spark, tables_dir).snapshot_store
    # A valid date has one spelling, so the range of texts prunes the scan before any row is typed.
    in_range = stored.where(F.col("date").between(start.isoformat(), end.isoformat()))
    return hist.typed_snapshot(in_range).where(F.col("date").isNotNull())


SNAPSHOT_SCAN_SQL = f"""WITH {SNAP_CTE}
SELECT * FROM snap WHERE date BETWEEN DATE '2024-03-25' AND DATE '2024-03-29'"""


def database_storage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables, bytes and unsized tables per database and stored day."""
    return hist.database_storage_daily(snapshots(tables(spark, tables_dir)))


DATABASE_STORAGE_DAILY_SQL = f"""WITH {SNAP_CTE}
SELECT date, db, COUNT(*) AS n_tables, CAST(COALESCE(SUM(filesize), 0) AS BIGINT) AS total_bytes,
       COUNT(*) FILTER (WHERE filesize IS NULL) AS n_unsized
FROM snap GROUP BY date, db"""


def table_size_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day size change of every stored table."""
    return hist.table_size_change(snapshots(tables(spark, tables_dir)))


TABLE_SIZE_CHANGE_SQL = f"""WITH {SNAP_CTE}
SELECT date, db, table_name, filesize,
       lag(date) OVER w AS prev_date, lag(filesize) OVER w AS prev_filesize,
       filesize - lag(filesize) OVER w AS delta
FROM snap WINDOW w AS (PARTITION BY db, table_name ORDER BY date)"""

FORECAST_FROM, FORECAST_TO, FORECAST_AT = dt.date(2024, 3, 1), dt.date(2024, 3, 29), dt.date(2024, 4, 5)


def table_size_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's size a week past the history, from its least-squares daily trend."""
    return hist.table_size_forecast(snapshots(tables(spark, tables_dir)), FORECAST_FROM,
                                    FORECAST_TO, FORECAST_AT, 7)


TABLE_SIZE_FORECAST_SQL = f"""WITH {SNAP_CTE},
pts AS (SELECT db, table_name, CAST(date - DATE '2024-03-01' AS DOUBLE) AS x,
               CAST(filesize AS DOUBLE) AS y
        FROM snap WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-29'
          AND filesize IS NOT NULL)
SELECT db, table_name, COUNT(*) AS n_points, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, regr_intercept(y, x) + regr_slope(y, x) * 35 AS forecast
FROM pts GROUP BY db, table_name HAVING COUNT(*) >= 7"""


def stored_snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshot rows with values that do not parse, and which checks fail."""
    return hist.stored_snapshot_validation(tables(spark, tables_dir).snapshot_store,
                                           SETTINGS.fs_prefix)


def _int_ok(c: str) -> str:
    return f"COALESCE(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL, FALSE)"


STORED_SNAPSHOT_VALIDATION_SQL = f"""SELECT date, db, table_name, problems FROM (
  SELECT date, db, table_name, list_filter([
      CASE WHEN NOT {_int_ok('create_time')} THEN 'create_time' END,
      CASE WHEN NOT COALESCE(regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, FALSE) THEN 'date' END,
      CASE WHEN NOT ({_int_ok('filesize')} OR COALESCE(filesize = 'null', FALSE)) THEN 'filesize' END,
      CASE WHEN NOT {_int_ok('sd_id')} THEN 'sd_id' END,
      CASE WHEN NOT COALESCE(src = replace(location, 'hdfs://nn1', 'src='), FALSE) THEN 'src' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM snapshot_store)
WHERE len(problems) > 0"""

DIFF_DATE = dt.date(2024, 3, 29)


def catalog_snapshot_diff(spark: SparkSession, tables_dir: str, date=DIFF_DATE) -> DataFrame:
    """Tables added, dropped or moved between the last stored snapshot and the catalog."""
    t = tables(spark, tables_dir)
    old = snapshot_history(t)([date])
    return hist.catalog_snapshot_diff(old, kept(t))


CATALOG_SNAPSHOT_DIFF_SQL = f"""WITH {SNAP_CTE},
{KEPT_CTES},
o AS (SELECT db, table_name, location FROM snap WHERE date = DATE '2024-03-29')
SELECT COALESCE(o.db, k.db) AS db, COALESCE(o.table_name, k.table_name) AS table_name,
       CASE WHEN k.db IS NULL THEN 'dropped' WHEN o.db IS NULL THEN 'added' ELSE 'moved' END AS change,
       o.location AS old_location, k.location AS new_location
FROM o FULL OUTER JOIN kept k ON o.db = k.db AND o.table_name = k.table_name
WHERE o.db IS NULL OR k.db IS NULL OR o.location IS DISTINCT FROM k.location"""


def storage_growth_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stored bytes per table owner, to see whose data grows."""
    t = tables(spark, tables_dir)
    return hist.storage_by_owner(snapshots(t), t.meta_tbls, t.meta_dbs, SETTINGS.broadcast_rows)


STORAGE_GROWTH_BY_OWNER_SQL = f"""WITH {SNAP_CTE},
owners AS (SELECT d.name AS db, t.tbl_name AS table_name, t.owner
           FROM meta_tbls t JOIN meta_dbs d ON t.db_id = d.db_id)
SELECT s.date, o.owner, COUNT(*) AS n_tables,
       CAST(COALESCE(SUM(s.filesize), 0) AS BIGINT) AS total_bytes,
       COUNT(*) FILTER (WHERE s.filesize IS NULL) AS n_unsized
FROM snap s LEFT JOIN owners o ON s.db = o.db AND s.table_name = o.table_name
GROUP BY s.date, o.owner"""


def snapshot_history_rebuild(spark: SparkSession, tables_dir: str, store: UsageStore | None = None) -> DataFrame:
    """The daily snapshots of all listed days, with the sizes that tables had then, stored by date.

    A rerun over the same ``store`` replaces the days it covers.
    """
    t = tables(spark, tables_dir)
    store = store or UsageStore(spark, f"{new_run_dir(spark, 'snapshot_history')}/snapshots")
    rows = hist.rebuilt_history(snapshots(t), kept(t), t.fs_listings, SETTINGS.fs_prefix, SETTINGS.broadcast_rows)
    store.append(rows, replace=[r[0] for r in t.fs_listings.select("listing_date").distinct().collect()], run="rebuild")
    return store.read(SNAPSHOT)


SNAPSHOT_HISTORY_REBUILD_SQL = f"""WITH {KEPT_CTES},
{SNAP_CTE},
days AS (SELECT DISTINCT listing_date AS date FROM fs_listings),
all_rows AS (
  SELECT s.* EXCLUDE (filesize) FROM snap s JOIN days USING (date)
  UNION ALL BY NAME
  SELECT d.date, k.*, CAST(0 AS BIGINT) AS write_count, CAST(0 AS BIGINT) AS read_count,
         replace(k.location, 'hdfs://nn1', 'src=') AS src
  FROM kept k JOIN days d ON d.date >= DATE '1970-01-01' + CAST(floor(k.create_time / 86400) AS INTEGER)
  WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.date = d.date AND s.db = k.db AND s.table_name = k.table_name)),
sizes AS (
  SELECT l.location, f.listing_date AS date, CAST(SUM(f.length) AS BIGINT) AS filesize
  FROM (SELECT DISTINCT location FROM all_rows) l
  JOIN fs_listings f ON f.path = rtrim(l.location, '/') OR starts_with(f.path, rtrim(l.location, '/') || '/')
  GROUP BY ALL HAVING bool_or(f.path = rtrim(l.location, '/')))
SELECT r.date, r.db, r.table_name, r.sd_id, r.tbl_type, r.create_time, r.location, r.slib, z.filesize,
       r.write_count, r.read_count, r.src
FROM all_rows r LEFT JOIN sizes z ON z.location = r.location AND z.date = r.date"""


def storage_growth_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files made each table grow or shrink from one listed day to the next."""
    t = tables(spark, tables_dir)
    return hist.storage_growth_causes(snapshots(t), t.fs_listings, SETTINGS.broadcast_rows)


STORAGE_GROWTH_CAUSES_SQL = f"""WITH {SNAP_CTE},
days AS (SELECT listing_date AS date, lag(listing_date) OVER (ORDER BY listing_date) AS before
         FROM (SELECT DISTINCT listing_date FROM fs_listings)),
now AS (SELECT d.date, f.path, f.length FROM days d JOIN fs_listings f ON f.listing_date = d.date WHERE NOT f.is_dir AND d.before IS NOT NULL),
old AS (SELECT d.date, f.path, f.length FROM days d JOIN fs_listings f ON f.listing_date = d.before WHERE NOT f.is_dir),
changes AS (
  SELECT date, path, o.length AS old_length, n.length AS new_length
  FROM now n FULL OUTER JOIN old o USING (date, path) WHERE o.length IS DISTINCT FROM n.length),
places AS (SELECT db, table_name, rtrim(location, '/') AS place FROM snap WHERE date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY db, table_name ORDER BY date DESC) = 1)
SELECT c.date, p.db, p.table_name, COUNT(*) AS n_changed,
       CAST(COALESCE(SUM(new_length) FILTER (old_length IS NULL), 0) AS BIGINT) AS added_bytes,
       CAST(COALESCE(SUM(old_length) FILTER (new_length IS NULL), 0) AS BIGINT) AS removed_bytes,
       CAST(COALESCE(SUM(new_length - old_length), 0) AS BIGINT) AS rewritten_bytes
FROM changes c JOIN places p ON p.place <> '' AND (c.path = p.place OR starts_with(c.path, p.place || '/'))
GROUP BY ALL"""
