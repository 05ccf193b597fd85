"""Ingest of a log that is shipped in pieces and partly again.

A line is known by its file and number, and its latest delivery counts: an earlier one may
have cut it off while it was being written. Versions of lines are only ever appended, so a stopped
ingest leaves nothing half done; readers take each line's latest version. All versions
of a line share their log directory's day, by which the store is partitioned first, so neither an ingest nor a
reader looks at other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.operators.audit import completed_log_files, parse_outcome
from lakewatch.schemas import LINE_VERSIONS as VERSIONS
from lakewatch.session import path_exists
from lakewatch.settings import DEFAULT

LINE = ["file_name", "line_no"]


class DeliveredLog:
    """Events and quarantined lines of a delivered log, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self, log_days: list | None = None) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], VERSIONS)
        stored = self.spark.read.schema(VERSIONS).parquet(self.path)
        if log_days is None:
            return stored
        wanted = F.col("log_day").isin([d for d in log_days if d is not None])
        return stored.where(wanted | F.col("log_day").isNull() if None in log_days else wanted)

    def ingest(self, deliveries: DataFrame, commands=DEFAULT.commands) -> None:
        """Store the lines of ``deliveries`` (``file_name, line_no, delivery_id, value``) that are newer than what is stored.

        Lines are parsed before versions meet, so events cross the shuffle without their text.
        """
        parsed = parse_outcome(completed_log_files(deliveries), commands, carry=("line_no", "delivery_id"))
        event = F.col("outcome") == "parsed"
        version = F.struct("delivery_id", "outcome", "cmd", "path", F.when(~event, F.col("value")).alias("value"), "log_day",
                           F.when(event, F.col("date")).alias("date"))
        latest = parsed.groupBy(*LINE).agg(F.max_by(version, "delivery_id").alias("version")).select(*LINE, "version.*")
        days = [r[0] for r in parsed.select("log_day").distinct().collect()]  # calendar days
        stored = self._versions(days).select(*LINE, F.col("delivery_id").alias("stored_id"))
        new = latest.join(stored, (latest.file_name == stored.file_name) & (latest.line_no == stored.line_no)
                          & (stored.stored_id >= latest.delivery_id), "left_anti")
        (new.select(*VERSIONS.fieldNames()).hint("rebalance", "log_day", "date")
         .write.mode("append").partitionBy("log_day", "date").parquet(self.path))

    def _latest(self, log_days: list | None) -> DataFrame:
        rest = [c for c in VERSIONS.fieldNames() if c not in LINE]
        return (self._versions(log_days).groupBy(*LINE).agg(F.max_by(F.struct(*rest), "delivery_id").alias("version"))
                .select(*LINE, "version.*"))

    def events(self, log_days: list | None = None) -> DataFrame:
        """``file_name, line_no, date, cmd, path`` of every line that is a tracked event by its latest delivery."""
        return self._latest(log_days).where("outcome = 'parsed'").select(*LINE, "date", "cmd", "path")

    def quarantine(self, log_days: list | None = None) -> DataFrame:
        """``file_name, line_no, reason, value`` of the other lines."""
        return self._latest(log_days).where("outcome <> 'parsed'").select(*LINE, F.col("outcome").alias("reason"), "value")
