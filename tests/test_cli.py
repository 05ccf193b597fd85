"""The command line runs reports and the daily job."""

from __future__ import annotations

import os

from lakewatch.__main__ import main, reports
from lakewatch.sources.store import UsageStore


def test_every_report_is_listed():
    names = reports()
    assert {"daily_table_usage", "idle_tables", "location_sizes"} <= set(names)
    assert len(names) >= 70


def test_report_and_daily(spark, small, scratch, capsys):
    out = os.path.join(scratch, "sizes")
    assert main(["report", "location_sizes", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    args = ["daily", "--tables", small, "--log-dir", "/apps/hdfs_audit_log/20240330/",
            "--run-date", "2024-03-31", "--snapshots", os.path.join(scratch, "snap"),
            "--usage", os.path.join(scratch, "usage"), "--work", os.path.join(scratch, "work"),
            "--with-history"]
    assert main(args) == 0
    assert "inserted=" in capsys.readouterr().out
    first = UsageStore(spark, os.path.join(scratch, "usage")).read().count()
    assert main(args + ["--replace", "2024-03-29", "2024-03-30"]) == 0
    assert UsageStore(spark, os.path.join(scratch, "usage")).read().count() == first
