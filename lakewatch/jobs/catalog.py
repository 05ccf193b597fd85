"""Catalog reports: the joined metastore, kept and rejected tables, listings, DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import ddl as fddl
from lakewatch.jobs.common import (CATALOG_CTE, KEPT_CTES, SERDE_KEPT_CTE, SETTINGS, catalog,
                                   kept, tables)
from lakewatch.operators import catalog as cat
from lakewatch.session import new_run_dir


def catalog_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metastore table with its database, location and SerDe, unfiltered."""
    return catalog(tables(spark, tables_dir))


CATALOG_JOIN_SQL = f"WITH {CATALOG_CTE}\nSELECT * FROM catalog"


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog the daily job starts from: joined, HBase and SerDe-less tables removed."""
    return cat.serde_filter(catalog(tables(spark, tables_dir)), SETTINGS.hbase_marker)


CATALOG_SCAN_SQL = f"WITH {CATALOG_CTE},\n{SERDE_KEPT_CTE}\nSELECT * FROM serde_kept"

serde_filter = catalog_scan
SERDE_FILTER_SQL = CATALOG_SCAN_SQL


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept-SerDe tables with the reason the daily job would reject them, if any.

    Valid and rejected tables are written to folders of their own and read back.
    """
    out = new_run_dir(spark, "catalog_validation")
    reason = F.when(F.col("reject_reason").isNull(), "valid").otherwise("rejected")
    marked = cat.catalog_validation(catalog_scan(spark, tables_dir))
    marked.withColumn("verdict", reason).write.partitionBy("verdict").parquet(out)
    return spark.read.schema(marked.schema).parquet(f"{out}/verdict=*")


CATALOG_VALIDATION_SQL = f"""WITH {CATALOG_CTE},
{SERDE_KEPT_CTE}
SELECT *, CASE WHEN location IS NULL THEN 'null_location'
               WHEN location = '' THEN 'empty_location' END AS reject_reason
FROM serde_kept"""


def table_database_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables with their database's root URI."""
    t = tables(spark, tables_dir)
    return cat.table_database_join(t.meta_tbls, t.meta_dbs)


TABLE_DATABASE_JOIN_SQL = """SELECT d.name AS db, t.tbl_name AS table_name, t.sd_id, t.tbl_type,
       d.db_location_uri
FROM meta_tbls t JOIN meta_dbs d ON t.db_id = d.db_id"""


def table_name_search(spark: SparkSession, tables_dir: str, pattern: str = "Bdm") -> DataFrame:
    """Tables whose name contains ``pattern``, ignoring case."""
    return cat.table_name_search(table_database_join(spark, tables_dir), pattern)


TABLE_NAME_SEARCH_SQL = f"""SELECT * FROM ({TABLE_DATABASE_JOIN_SQL})
WHERE contains(lower(table_name), lower('Bdm'))"""


def flatten_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per table name of the per-database catalog listings."""
    return cat.flatten_tables(tables(spark, tables_dir).catalog_listing)


FLATTEN_TABLES_SQL = "SELECT db, unnest(tables) AS table_name FROM catalog_listing"


def catalog_table_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed tables the metastore knows (temporary views left out)."""
    t = tables(spark, tables_dir)
    return cat.catalog_table_list(t.catalog_listing, t.meta_tbls, t.meta_dbs)


CATALOG_TABLE_LIST_SQL = f"""SELECT DISTINCT l.db, l.table_name
FROM ({FLATTEN_TABLES_SQL}) l
WHERE EXISTS (SELECT 1 FROM meta_tbls t JOIN meta_dbs d ON t.db_id = d.db_id
              WHERE d.name = l.db AND t.tbl_name = l.table_name)"""


def location_match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's ``src`` key: its location with the default prefix replaced by ``src=``."""
    return cat.location_match_keys(catalog(tables(spark, tables_dir)), SETTINGS.fs_prefix)


LOCATION_MATCH_KEY_SQL = f"""WITH {CATALOG_CTE}
SELECT db, table_name, location, replace(location, 'hdfs://nn1', 'src=') AS src
FROM catalog WHERE location IS NOT NULL"""


def remote_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's location on the remote cluster."""
    return cat.remote_locations(catalog(tables(spark, tables_dir)), SETTINGS.fs_prefix,
                                SETTINGS.remote_prefix)


REMOTE_LOCATION_SQL = f"""WITH {CATALOG_CTE}
SELECT db, table_name, location, replace(location, 'hdfs://nn1', 'hdfs://dmnn') AS remote_location
FROM catalog WHERE location IS NOT NULL"""


def shared_location_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations held by more than one kept table."""
    return cat.shared_locations(kept(tables(spark, tables_dir)))


SHARED_LOCATION_TABLES_SQL = f"""WITH {KEPT_CTES}
SELECT rtrim(location, '/') AS location, COUNT(*) AS n_tables,
       list_sort(list(db || '.' || table_name)) AS tables
FROM kept GROUP BY rtrim(location, '/') HAVING COUNT(*) >= 2"""


def nested_location_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tables stored strictly inside another kept table's location."""
    return cat.nested_location_pairs(kept(tables(spark, tables_dir)), SETTINGS.broadcast_rows)


NESTED_LOCATION_PAIRS_SQL = f"""WITH {KEPT_CTES}
SELECT o.db AS outer_db, o.table_name AS outer_table, i.db AS inner_db, i.table_name AS inner_table
FROM kept o JOIN kept i
  ON starts_with(rtrim(i.location, '/'), rtrim(o.location, '/') || '/')"""


def ddl_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location clause of every exported create statement."""
    d = tables(spark, tables_dir).table_ddl
    return d.select("db", "table_name", fddl.ddl_location("ddl").alias("location"))


_DDL_PATTERN = "(?m)^[ \\t]*LOCATION\\s*'([^']*)'"
DDL_LOCATION_SQL = f"""SELECT db, table_name,
       CASE WHEN regexp_matches(ddl, '{_DDL_PATTERN.replace("'", "''")}')
            THEN regexp_extract(ddl, '{_DDL_PATTERN.replace("'", "''")}', 1) END AS location
FROM table_ddl"""


def table_definition_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind (view, external) and location of every exported table definition."""
    d = tables(spark, tables_dir).table_ddl
    return d.select("db", "table_name", fddl.is_view("ddl").alias("is_view"),
                    fddl.is_external("ddl").alias("is_external"),
                    fddl.ddl_location("ddl").alias("location"))


TABLE_DEFINITION_SCAN_SQL = f"""SELECT db, table_name, starts_with(ddl, 'CREATE VIEW') AS is_view,
       starts_with(ddl, 'CREATE EXTERNAL TABLE') AS is_external,
       CASE WHEN regexp_matches(ddl, '{_DDL_PATTERN.replace("'", "''")}')
            THEN regexp_extract(ddl, '{_DDL_PATTERN.replace("'", "''")}', 1) END AS location
FROM table_ddl"""

