"""Result stores: daily snapshots and usage counts.

Both stores are Parquet folders partitioned by ``date``, so a read for a
few dates touches only those partitions.  The snapshot store can sit on top
of a read-only history of older snapshots (for example rows exported from a
text result table); it reads as their union and writes only new rows.

Writes go through Spark's file commit protocol: a stopped job leaves no
partial output behind.  One writer per date is assumed: insert-if-absent is
an anti-join followed by an append, which is not atomic against a second
writer of the same date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakewatch.schemas import SNAPSHOT, SNAPSHOT_COLUMNS, SNAPSHOT_KEY
from lakewatch.session import observed_count, path_exists


def _dates_filter(df: DataFrame, dates, column: str = "date") -> DataFrame:
    if dates is None:
        return df
    values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    return df.where(F.col(column).isin(values))


class SnapshotStore:
    """Daily snapshot rows keyed by ``(date, db, table_name)``."""

    def __init__(self, spark: SparkSession, path: str, history=None):
        """``history`` is a typed DataFrame of older rows, or a function of the
        wanted dates (None for all) returning them, so a reader can push the
        date filter into its own scan."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = history

    def _stored(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(SNAPSHOT).parquet(self.path).select(*SNAPSHOT_COLUMNS)

    def _history(self, dates) -> DataFrame | None:
        if self.history is None:
            return None
        if callable(self.history):
            return self.history(dates).select(*SNAPSHOT_COLUMNS)
        return _dates_filter(self.history.select(*SNAPSHOT_COLUMNS), dates)

    def read(self, dates=None) -> DataFrame:
        """All rows (history and stored), optionally only of ``dates``."""
        stored = self._stored()
        parts = [p for p in (self._history(dates),
                             _dates_filter(stored, dates) if stored is not None else None)
                 if p is not None]
        if not parts:
            return self.spark.createDataFrame([], SNAPSHOT)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def insert_if_absent(self, rows: DataFrame, dates) -> int:
        """Append the rows whose key is not stored yet; return how many were written.

        ``dates`` are the dates ``rows`` cover.  They prune the read of the
        existing keys to those partitions.
        """
        existing = self.read(dates).select(*SNAPSHOT_KEY)
        new = _dates_filter(rows.select(*SNAPSHOT_COLUMNS), dates).join(
            existing, SNAPSHOT_KEY, "left_anti")
        return self.insert_new(new)

    def insert_new(self, new: DataFrame) -> int:
        """Append rows whose keys are known not to be stored yet; return how many were written."""
        obs = Observation("snapshot_insert")
        observed = new.observe(obs, F.count(F.lit(1)).alias("n"))
        observed.write.mode("append").partitionBy("date").parquet(self.path)
        return observed_count(obs, new.limit(0))  # no measure: there was nothing to insert


COMMITS = "run_id string, attempt_id string, committed_at timestamp, replaces array<date>"


class UsageStore:
    """Usage rows, appended per run, partitioned by ``partition_by`` (``date``).

    Nothing stored is ever rewritten.  Each append is an attempt of a run: its rows
    carry both ids and count once the attempt is recorded in ``commits``.  A later
    attempt of the same run can replace what earlier ones stored for named dates.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str = "date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def append(self, rows: DataFrame, replace=None, run: str = "") -> None:
        """Append the rows of ``run``.

        With ``replace``, only rows of these dates are stored, and they take the place of
        all that ``run`` stored for them before, also where there are none now.  Other runs'
        rows of the same dates stay.
        """
        values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in replace or []]
        if values:
            rows = rows.where(F.col(self.partition_by).isin(values))
        attempt = uuid.uuid4().hex
        (rows.withColumns({"run_id": F.lit(run), "attempt_id": F.lit(attempt)})
         .write.mode("append").partitionBy(self.partition_by).parquet(f"{self.path}/rows"))
        commit = [(run, attempt, dt.datetime.now(dt.timezone.utc), values)]
        self.spark.createDataFrame(commit, COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.path}/commits")

    def read(self, schema=None, dates=None) -> DataFrame:
        """The stored rows; with ``schema``, an empty store (nothing written yet) reads as
        no rows rather than failing."""
        if schema is not None and not path_exists(self.spark, f"{self.path}/commits"):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields, StructField("run_id", StringType()),
                                               StructField("attempt_id", StringType())]))
        rows = _dates_filter(reader.parquet(f"{self.path}/rows"), dates, self.partition_by)
        commits = self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")
        later = commits.select("run_id", F.col("committed_at").alias("later"),
                               F.explode("replaces").alias(self.partition_by))
        replaced = (commits.join(later, "run_id").where("later > committed_at")
                    .select("attempt_id", self.partition_by))
        out = (rows.join(commits.select("attempt_id"), "attempt_id", "left_semi")
               .join(replaced, ["attempt_id", self.partition_by], "left_anti"))
        names = schema.fieldNames() if schema is not None else [
            c for c in rows.columns if c not in ("run_id", "attempt_id")]
        return out.select(*names)


# --- JDBC forms of the stores -------------------------------------------
#
# A relational result table (as the daily job originally used) is written
# with Spark's JDBC writer.  Each task commits its own transaction, so a
# stopped job can leave part of its rows: rerun with insert-if-absent for
# snapshots and delete-then-append by date (in the database) for usage.


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read a relational table, split into ``num_partitions`` ranges of a numeric column."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties)


def jdbc_insert_if_absent(rows: DataFrame, url: str, table: str, properties: dict,
                          dates) -> None:
    """Insert-if-absent into a relational snapshot table, keyed on (date, db, table_name)."""
    spark = rows.sparkSession
    existing = _dates_filter(
        spark.read.jdbc(url, table, properties=properties)
        .withColumn("date", F.to_date(F.col("date").cast("string"))), dates)
    new = rows.join(existing.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")
    new.write.mode("append").jdbc(url, table, properties=properties)


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict,
                batch_size: int = 10000) -> None:
    """Append rows to a relational table in batches of ``batch_size``."""
    rows.write.mode("append").option("batchsize", batch_size).jdbc(
        url, table, properties=properties)
