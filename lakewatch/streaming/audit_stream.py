"""Audit lines as a stream: typed events, a quarantine, and running usage counts.

* :func:`start_event_ingest` turns arriving lines into the same events as
  the batch ingest: one query writes each micro-batch's events (partitioned
  by date) and quarantined lines (by reason) into folders named after the
  batch id, overwritten if the batch is replayed, so a restart neither loses
  nor repeats a line.
* :func:`start_access_counts` counts each micro-batch per (date, db, table,
  command) against a static snapshot history, exactly as the batch job does,
  into a folder named after its batch id (overwritten if the batch is
  replayed).  :func:`read_access_counts` sums them, so events count under their
  own date however late or in whatever order they arrive, and no state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewatch.operators.attribution import segment_access_counts
from lakewatch.operators.audit import parse_outcome
from lakewatch.schemas import AUDIT_LINES
from lakewatch.session import fresh_dir, is_folder, path_exists
from lakewatch.settings import DEFAULT, Settings


def audit_line_stream(spark: SparkSession, source: str,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the ``file_name, value`` Parquet files arriving in the folder ``source``.

    ``source`` can also name one Parquet file, which is then all there is to stream.
    """
    reader = spark.readStream.schema(AUDIT_LINES).option("maxFilesPerTrigger",
                                                         max_files_per_trigger)
    if not is_folder(spark, source):
        source, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def _outcomes(lines: DataFrame, settings: Settings) -> DataFrame:
    return parse_outcome(lines, settings.commands).where(F.col("outcome") != "tmp_file")


def start_event_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                       settings: Settings = DEFAULT, available_now: bool = True
                       ) -> StreamingQuery:
    """Start the ingest query: events by date and the quarantine by reason.

    ``foreachBatch`` writes both outputs into folders named after the batch id. Each
    write parses the batch's lines anew: they are never held, so a task's work is one
    split of the files, however many lines a batch has.
    A batch replayed after a failure overwrites its own folders, so nothing
    is lost or written twice.
    """
    rows = _outcomes(lines, settings)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = F.col("outcome") == "parsed"
        (batch.where(parsed).select("date", "cmd", "path").write.mode("overwrite")
         .partitionBy("date").parquet(f"{out_dir}/events/batch_id={batch_id}"))
        (batch.where(~parsed).select("file_name", "value", F.col("outcome").alias("reason"))
         .write.mode("overwrite").partitionBy("reason")
         .parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (rows.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What all batches wrote; batches without rows leave no files, and a log without lines no folder."""
    none = spark.createDataFrame([], schema)
    if not path_exists(spark, folder):
        return none
    return spark.read.schema(schema).parquet(folder).select(*none.columns)


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events of all batches so far; none if no batch had any."""
    return _read_batches(spark, f"{out_dir}/events", "date date, cmd string, path string")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines set aside so far, with the reason."""
    return _read_batches(spark, f"{out_dir}/quarantine", "file_name string, value string, reason string, batch_id long")


def start_access_counts(lines: DataFrame, snapshot: DataFrame, out_dir: str,
                        checkpoint_dir: str, settings: Settings = DEFAULT,
                        available_now: bool = True) -> StreamingQuery:
    """Start counting the tracked events of ``lines`` per table, a micro-batch at a time."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = segment_access_counts(batch, snapshot, settings.fs_prefix, settings.broadcast_rows)
        (counts.select("date", "db", "table_name", "cmd", "cmdcount")
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    events = _outcomes(lines, settings).where(F.col("outcome") == "parsed")
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (events.select("date", "cmd", "path").writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())


COUNTS = "date date, db string, table_name string, cmd string, cmdcount long"
MERGES = "through long, folder string"


def _summed(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("date", "db", "table_name", "cmd")
            .agg(F.sum("cmdcount").cast("bigint").alias("cmdcount")))


def _merged(spark: SparkSession, out_dir: str) -> tuple[int, DataFrame]:
    """The last batch that the latest complete merge holds (-1 without one), and its counts."""
    last = _read_batches(spark, f"{out_dir}-merged/done", MERGES).orderBy(F.desc("through")).first()
    if last is None:
        return -1, spark.createDataFrame([], COUNTS)
    return last.through, spark.read.schema(COUNTS).parquet(last.folder)


def _newer(spark: SparkSession, out_dir: str, through: int) -> DataFrame:
    return _read_batches(spark, out_dir, f"{COUNTS}, batch_id long").where(F.col("batch_id") > through)


def merge_access_counts(spark: SparkSession, out_dir: str) -> int:
    """Add up the counts of all finished batches in one folder; returns the last batch merged, or -1.

    Readers then open that folder and the batches after it, instead of every batch since the
    start. A merge counts once it is complete, so it may run, or stop, beside the stream and its readers. The
    latest batch is left out, as a restart may write it again. Nothing is removed: merged
    batches can be deleted by whoever owns the folder.
    """
    through, before = _merged(spark, out_dir)
    newer = _newer(spark, out_dir, through)
    last = newer.agg(F.max("batch_id")).first()[0]
    finished = newer.where(F.col("batch_id") < last)
    end = finished.agg(F.max("batch_id")).first()[0] if last is not None else None
    if end is None:
        return through
    folder = fresh_dir(f"{out_dir}-merged")
    _summed(before.unionByName(finished.drop("batch_id"))).write.parquet(folder)
    spark.createDataFrame([(end, folder)], MERGES).coalesce(1).write.mode("append").parquet(f"{out_dir}-merged/done")
    return end


def read_access_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count of every (date, db, table_name, cmd) over all batches so far."""
    through, merged = _merged(spark, out_dir)
    return _summed(merged.unionByName(_newer(spark, out_dir, through).drop("batch_id")))
