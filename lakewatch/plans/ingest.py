"""Audit-log ingest: raw lines to a typed events table plus a quarantine.

One pass over the lines writes both outputs: every line of a finished log
file is stored once under ``outcome=<why>/date=<event date>`` partitions.
``outcome=parsed`` rows are the events (date, cmd, path); the other outcomes
(``layout``, ``command``, ``bad_date``) form the quarantine and keep the file
name and raw text.  Readers prune to the partitions they need, so the events
reader never touches quarantined text, and a reader of some dates only opens
those dates' files.  One log directory holds lines of one or two dates, so
each task writes only a few files.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lakewatch.operators.audit import parse_outcome
from lakewatch.settings import DEFAULT

OUTCOMES = ("tmp_file", "layout", "command", "bad_date", "parsed")

# The written layout; ``outcome`` and ``date`` are partition columns.
INGESTED = StructType([
    StructField("file_name", StringType()), StructField("value", StringType()),
    StructField("cmd", StringType()), StructField("path", StringType()),
    StructField("log_day", DateType()), StructField("outcome", StringType()),
    StructField("date", DateType())])


@dataclass
class IngestResult:
    path: str
    outcome_counts: dict
    dates: list

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(INGESTED).parquet(self.path)

    def events(self, spark: SparkSession, log_day=None) -> DataFrame:
        df = self.read(spark).where(F.col("outcome") == "parsed")
        if log_day is not None:
            df = df.where(F.col("log_day") == F.lit(log_day))
        return df.select("date", "cmd", "path")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return (self.read(spark).where(F.col("outcome") != "parsed")
                .select("file_name", "value", F.col("outcome").alias("reason"), "log_day"))

    @property
    def n_events(self) -> int:
        """Tracked-command lines, dated or not (what a command filter keeps)."""
        return self.outcome_counts["parsed"] + self.outcome_counts["bad_date"]


def ingest_audit_lines(lines: DataFrame, out_path: str, commands=DEFAULT.commands,
                       mode: str = "errorifexists", quarantine: bool = True) -> IngestResult:
    """Parse ``lines`` once and write events and quarantine under ``out_path``.

    Lines of unfinished (``tmp``) files are skipped and only counted, as are all
    quarantined ones if ``quarantine`` is false.  Rows are dealt out by outcome and
    date first, so the number of files follows the data and not the tasks.  The
    per-outcome counts and the set of event dates are gathered while writing.
    """
    rows = parse_outcome(lines, commands)
    parsed = F.col("outcome") == "parsed"
    obs = Observation("audit_ingest")
    measures = [*(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES),
                F.array_sort(F.collect_set(F.when(parsed, F.col("date")))).alias("dates")]
    out = rows.observe(obs, *measures).where((F.col("outcome") != "tmp_file") if quarantine else parsed).select(
        F.when(~parsed, F.col("file_name")).alias("file_name"),
        F.when(~parsed, F.col("value")).alias("value"),
        "date", "cmd", "path", "log_day", "outcome")
    (out.hint("rebalance", "outcome", "date")
     .write.mode(mode).partitionBy("outcome", "date").parquet(out_path))
    try:
        got = obs.get
    except Py4JJavaError:  # no row to write: adaptive execution dropped the plan, measures included
        got = rows.agg(*measures).first()
    counts = {o: int(got[o]) for o in OUTCOMES}
    return IngestResult(out_path, counts, list(got["dates"] or []))
