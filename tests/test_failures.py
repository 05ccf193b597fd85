"""Failures stop a job with an error; empty inputs give empty, well-formed results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from lakewatch.jobs import daily
from lakewatch.jobs.common import SETTINGS, snapshot_history, tables
from lakewatch.plans import daily as plan
from lakewatch.session import new_run_dir
from lakewatch.sources.store import SnapshotStore, UsageStore


def test_missing_inputs_raise(spark, scratch):
    with pytest.raises(AnalysisException):
        daily.daily_table_usage(spark, os.path.join(scratch, "no-such-export"))


def test_empty_log_directory(spark, small):
    t = tables(spark, small)
    work = new_run_dir(spark, "empty-dir")
    store = SnapshotStore(spark, f"{work}/snapshots", snapshot_history(t))
    ustore = UsageStore(spark, f"{work}/usage")
    res = plan.daily_table_usage(spark, plan.MetastoreInputs.from_tables(t), t.fs_files,
                                 t.audit_lines, "/apps/hdfs_audit_log/19990101/", store, ustore,
                                 dt.date(2024, 3, 31), f"{work}/run", 1, SETTINGS)
    assert res.usage.count() == 0
    assert res.metrics == {"events": 0, "counts": 0, "usage": 0}
    assert res.snapshot.count() > 0
    assert res.usage.columns == ["date", "db", "table_name", "location", "cmd", "cmdcount",
                                 "filesize"]
