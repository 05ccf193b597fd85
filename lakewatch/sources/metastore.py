"""Read the metastore relations straight from the metastore database over JDBC.

Each relation is read with a fixed schema (``customSchema``) and split into
``num_partitions`` ranges of its numeric key, so a catalog with millions of
tables is read by many tasks rather than through one cursor.  Only the
columns the jobs use are selected, and filters such as the SerDe filter
reach the database as ``WHERE`` clauses through Spark's JDBC pushdown.
Column names follow the Hive metastore's tables (``TBLS``, ``DBS``, ``SDS``,
``SERDES``) and come back in lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Relation -> (metastore table, key column, columns read with their types).
RELATIONS = {
    "meta_tbls": ("TBLS", "TBL_ID", [("TBL_ID", "BIGINT"), ("CREATE_TIME", "BIGINT"),
                                      ("DB_ID", "BIGINT"), ("SD_ID", "BIGINT"),
                                      ("TBL_NAME", "STRING"), ("TBL_TYPE", "STRING")]),
    "meta_dbs": ("DBS", "DB_ID", [("DB_ID", "BIGINT"), ("NAME", "STRING"),
                                   ("DB_LOCATION_URI", "STRING")]),
    "meta_sds": ("SDS", "SD_ID", [("SD_ID", "BIGINT"), ("LOCATION", "STRING"),
                                   ("SERDE_ID", "BIGINT")]),
    "meta_serdes": ("SERDES", "SERDE_ID", [("SERDE_ID", "BIGINT"), ("SLIB", "STRING")]),
}


def _key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict):
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds",
        properties=properties).first()
    return bounds[0], bounds[1]


def read_metastore_relation(spark: SparkSession, url: str, name: str, properties: dict,
                            num_partitions: int = 8) -> DataFrame:
    """One metastore relation with lower-case columns and fixed types."""
    table, key, columns = RELATIONS[name]
    custom = ", ".join(f"{c} {t}" for c, t in columns)
    query = f"(SELECT {', '.join(c for c, _ in columns)} FROM {table}) {table.lower()}"
    props = {**properties, "customSchema": custom}
    lo, hi = _key_bounds(spark, url, table, key, properties)
    if lo is None:
        df = spark.read.jdbc(url, query, properties=props)
    else:
        df = spark.read.jdbc(url, query, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=num_partitions, properties=props)
    return df.toDF(*[c.lower() for c, _ in columns])


def read_metastore(spark: SparkSession, url: str, properties: dict, num_partitions: int = 8
                   ) -> dict[str, DataFrame]:
    """The four relations the catalog is built from, keyed as in an export folder."""
    return {name: read_metastore_relation(spark, url, name, properties, num_partitions)
            for name in RELATIONS}
