"""Streaming ingest and counts: the batch result, across micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from lakewatch.jobs import streaming
from lakewatch.jobs.common import snapshots, tables
from lakewatch.operators.audit import command_filter
from lakewatch.operators.usage import table_access_counts
from lakewatch.plans.ingest import ingest_audit_lines
from lakewatch.streaming import audit_stream as stream
from tests.builders import lines
from tests.helpers import spark_rows


def _split_by_day(spark, lines, folder):
    """Write the lines as one Parquet file per log directory day, oldest first."""
    days = sorted(r["d"] for r in lines.select(
        F.regexp_extract("file_name", r"/([0-9]{8})/", 1).alias("d")).distinct().collect())
    files = []
    for i, day in enumerate(days):
        out = os.path.join(folder, f"part-{i:03d}")
        (lines.where(F.col("file_name").contains(f"/{day}/")).coalesce(1)
         .write.mode("overwrite").parquet(out))
        files.append(out)
    return files


def _stage(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(source, os.path.basename(f) + ".parquet"))


def _sorted(df):
    cols, rows = spark_rows(df)
    return cols, sorted(rows, key=repr)


def test_stream_ingest_survives_restart(spark, small, scratch):
    t = tables(spark, small)
    parts = _split_by_day(spark, t.audit_lines, os.path.join(scratch, "parts"))
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    half = len(parts) // 2
    _stage(parts[:half], source)
    stream.start_event_ingest(stream.audit_line_stream(spark, source, 3), out,
                              ckpt).awaitTermination()
    _stage(parts[half:], source)
    stream.start_event_ingest(stream.audit_line_stream(spark, source, 3), out,
                              ckpt).awaitTermination()
    batch = ingest_audit_lines(t.audit_lines, os.path.join(scratch, "batch")).events(spark)
    assert _sorted(stream.read_events(spark, out)) == _sorted(batch)
    assert stream.read_quarantine(spark, out).count() > 0


def test_stream_ingest_holds_no_batch(spark, small, scratch, monkeypatch):
    held, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda self, *a: held.append(1) or persist(self, *a))
    out = os.path.join(scratch, "out")
    stream.start_event_ingest(stream.audit_line_stream(spark, tables(spark, small).path("audit_lines")),
                              out, os.path.join(scratch, "ckpt")).awaitTermination()
    assert stream.read_events(spark, out).count() > 0
    assert not held


def test_stream_counts_survive_restart(spark, small, scratch):
    t = tables(spark, small)
    parts = _split_by_day(spark, t.audit_lines, os.path.join(scratch, "parts"))
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    half = len(parts) // 2
    _stage(parts[:half], source)
    stream.start_access_counts(stream.audit_line_stream(spark, source, 2), snapshots(t), out,
                               ckpt).awaitTermination()
    _stage(parts[half:], source)
    stream.start_access_counts(stream.audit_line_stream(spark, source, 2), snapshots(t), out,
                               ckpt).awaitTermination()
    got = stream.read_access_counts(spark, out)
    want = (table_access_counts(command_filter(t.audit_lines), snapshots(t))
            .select("date", "db", "table_name", "cmd", "cmdcount"))
    assert _sorted(got) == _sorted(want)


def test_stream_counts_any_order(spark, small, scratch):
    t = tables(spark, small)
    parts = _split_by_day(spark, t.audit_lines, os.path.join(scratch, "parts"))
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    newest_first = list(reversed(parts))
    half = len(newest_first) // 2
    _stage(newest_first[:half], source)
    stream.start_access_counts(stream.audit_line_stream(spark, source, 2), snapshots(t), out,
                               ckpt).awaitTermination()
    _stage(newest_first[half:], source)
    stream.start_access_counts(stream.audit_line_stream(spark, source, 2), snapshots(t), out,
                               ckpt).awaitTermination()
    got = stream.read_access_counts(spark, out)
    want = (table_access_counts(command_filter(t.audit_lines), snapshots(t))
            .select("date", "db", "table_name", "cmd", "cmdcount"))
    assert _sorted(got) == _sorted(want)


def test_streamed_reports_read_a_folder_export(spark, small, scratch):
    """The audit lines as part files, several for a day, the newest day first."""
    export = os.path.join(scratch, "export")
    os.makedirs(export)
    for name in os.listdir(small):
        if name != "audit_lines.parquet":
            os.symlink(os.path.join(small, name), os.path.join(export, name))
    lines = tables(spark, small).audit_lines
    (lines.repartitionByRange(40, F.desc("file_name"), "value")
     .write.parquet(os.path.join(export, "audit_lines.parquet")))
    for report in (streaming.streaming_audit_events, streaming.streaming_table_access_counts):
        want = _sorted(report(spark, small))
        assert want[1] and _sorted(report(spark, export)) == want


def test_log_without_events_gives_none(spark, scratch):
    lines(spark, [("/logs/20240101/a.log", "no audit line")]).write.parquet(f"{scratch}/audit_lines.parquet")
    assert streaming.streaming_audit_events(spark, scratch).collect() == []


def test_merged_batches_count_the_same(spark, scratch):
    def batch(number, n):
        rows = [("2024-01-01", "d", "t", "open", n), ("2024-01-02", "d", f"t{number}", "open", 1)]
        spark.createDataFrame(rows, "date string, db string, table_name string, cmd string, cmdcount long").selectExpr(
            "to_date(date) AS date", "db", "table_name", "cmd", "cmdcount").write.mode("overwrite").parquet(f"{scratch}/out/batch_id={number}")

    def counts():
        return sorted((str(r.date), r.table_name, r.cmdcount) for r in stream.read_access_counts(spark, f"{scratch}/out").collect())

    assert counts() == [] and stream.merge_access_counts(spark, f"{scratch}/out") == -1
    for number in range(4):
        batch(number, 10)
    before = counts()
    assert ("2024-01-01", "t", 40) in before
    assert stream.merge_access_counts(spark, f"{scratch}/out") == 2 and counts() == before
    assert stream.merge_access_counts(spark, f"{scratch}/out") == 2 and counts() == before
    batch(3, 10)  # the last batch again, after a restart
    batch(4, 5)
    after = counts()
    assert ("2024-01-01", "t", 45) in after
    # A merge that stopped half-way isn't recorded, so it does not count.
    spark.createDataFrame([("x",)], "db string").write.parquet(f"{scratch}/out-merged/attempt-stopped")
    assert stream.merge_access_counts(spark, f"{scratch}/out") == 3 and counts() == after
