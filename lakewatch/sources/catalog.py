"""Table lists and locations from the session's SQL catalog.

These need no metastore credentials: they go through the catalog API.
Catalog calls run on the driver, one per database, so for catalogs with
very many tables read the metastore relations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def session_catalog_listing(spark: SparkSession) -> DataFrame:
    """``db, tables``: each database with its sorted table names, temporary views left out."""
    rows = []
    for db in spark.catalog.listDatabases():
        names = sorted(t.name for t in spark.catalog.listTables(db.name) if not t.isTemporary)
        rows.append((db.name, names))
    return spark.createDataFrame(rows, "db string, tables array<string>")


def session_table_locations(spark: SparkSession, db: str) -> DataFrame:
    """``db, table_name, location`` of one database's tables, from ``SHOW TABLE EXTENDED``.

    ``SHOW CREATE TABLE`` omits the location of managed tables, so the
    ``Location:`` line of the extended information is read instead.
    """
    info = spark.sql(f"SHOW TABLE EXTENDED IN `{db}` LIKE '*'")
    return (info.where(~F.col("isTemporary"))
            .select(F.col("namespace").alias("db"), F.col("tableName").alias("table_name"),
                    F.nullif(F.regexp_extract("information", r"(?m)^Location: (.*)$", 1),
                             F.lit("")).alias("location")))
