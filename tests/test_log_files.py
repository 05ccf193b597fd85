"""The daily job on text log files, and with nothing to count.  All inputs are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from lakewatch.__main__ import main
from lakewatch.plans import daily as plan
from lakewatch.sources.store import SnapshotStore, UsageStore
from tests.builders import ORC, audit_line, lines, listing, metastore


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


@pytest.fixture()
def warehouse(spark):
    meta = plan.MetastoreInputs(*metastore(spark, [("t", "hdfs://nn1/w/t", ORC, "MANAGED_TABLE")]))
    return meta, listing(spark, [("hdfs://nn1/w/t", True, 0), ("hdfs://nn1/w/t/f", False, 7)])


def run(spark, warehouse, scratch, log, **kwargs):
    stores = SnapshotStore(spark, f"{scratch}/snapshots"), UsageStore(spark, f"{scratch}/usage")
    return plan.daily_usage_from_files(spark, *warehouse, log, *stores, "2024-01-02", f"{scratch}/work", **kwargs)


def test_lines_end_at_any_break_and_tmp_files_wait(spark, warehouse, scratch):
    opened, created = audit_line("open", "/w/t/f"), audit_line("create", "/w/t/f")
    log = f"{scratch}/logs.tmp/day"  # only a file's own name counts
    write(f"{log}/a b.log", f"{opened}\n{opened}\r\n{created}\r{opened}")
    write(f"{log}/sub/ü.log", f"{created}\n\nnonsense\n")
    write(f"{log}/b.log.tmp", opened)
    done = run(spark, warehouse, scratch, log)
    assert {(r.table_name, r.cmd, r.cmdcount, r.filesize) for r in done.usage.collect()} == {("t", "open", 3, 7), ("t", "create", 2, 7)}
    assert done.dropped["tmp_file"] == 1 and done.metrics == {"events": 5, "counts": 2, "usage": 2}


def test_empty_and_missing_directories(spark, warehouse, scratch):
    os.makedirs(f"{scratch}/none")
    done = run(spark, warehouse, scratch, f"{scratch}/none")
    assert done.usage.count() == 0 and done.inserted == 1 and done.metrics["usage"] == 0
    with pytest.raises(AnalysisException):
        run(spark, warehouse, f"{scratch}/other", f"{scratch}/gone")
    assert not os.path.exists(f"{scratch}/other/snapshots")


def test_no_tables_give_no_usage(spark, scratch):
    meta = plan.MetastoreInputs(*(df.limit(0) for df in metastore(spark, [("t", "hdfs://nn1/w/t", ORC, "MANAGED_TABLE")])))
    log = lines(spark, [("/logs/20240101/a.log", audit_line("open", "/w/t/f"))])
    done = plan.daily_table_usage(spark, meta, listing(spark, []), log, "/logs/20240101", SnapshotStore(spark, f"{scratch}/snapshots"),
                                  UsageStore(spark, f"{scratch}/usage"), "2024-01-02", f"{scratch}/work")
    assert (done.inserted, done.usage.count(), done.metrics) == (0, 0, {"events": 1, "counts": 0, "usage": 0})


def test_command_line_reads_log_files(spark, small, scratch, capsys):
    write(f"{scratch}/log/a.log", "no audit line\n")
    assert main(["daily", "--tables", small, "--log-files", f"{scratch}/log", "--run-date", "2024-03-31", "--snapshots", f"{scratch}/s",
                 "--usage", f"{scratch}/u", "--work", f"{scratch}/w"]) == 0
    assert "'layout': 1" in capsys.readouterr().out
