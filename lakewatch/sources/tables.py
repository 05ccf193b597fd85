"""Read an exported warehouse tables folder.

An export folder holds one Parquet file or directory per relation, named
``<relation>.parquet``: the four metastore relations, the file system
listing, the audit-log lines, exported DDL, catalog listings and the text
snapshot store.  Each relation is read with its fixed schema, so a changed
export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.schemas import INPUT_SCHEMAS


class WarehouseTables:
    """Lazy accessor for the relations of one export folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
