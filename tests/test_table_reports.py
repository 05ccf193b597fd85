"""Hand-written results of the reports on months, partition ages and remote copies, and how inputs are read."""

from __future__ import annotations

import datetime as dt

from lakewatch.jobs import history
from lakewatch.jobs import storage as storage_jobs
from lakewatch.jobs import usage as usage_jobs
from lakewatch.operators import storage, usage
from lakewatch.operators.catalog import kept_catalog
from lakewatch.settings import DEFAULT
from lakewatch.sources.store import UsageStore
from tests.builders import ORC, listing, metastore
from tests.test_plans import plan_text


def test_partition_read_age(spark):
    def reads(table, path, n, day=20, location="hdfs://nn1/w/t/"):
        return [(dt.date(2024, 3, day), "d", table, location, "open", path)] * n

    rows = [*reads("t", "/w/t/dt=2024-03-19/f", 98), *reads("t", "/w/t/p=1/dt=2024-03-10", 1), *reads("t", "/w/t/dt=2024-02-30/dt=2024-03-01/f", 1),
            *reads("t", "/w/t/dt=2024-03-1/f", 5), *reads("t", "/w/t", 5), *reads("ahead", "/w/t/dt=2024-03-22", 2),
            # The same read below an outer table counts from there.
            *reads("outer", "/w/t/dt=2024-03-19/f", 3, location="hdfs://nn1/w"), *reads("inner", "/w/t/dt=2024-03-19/f", 3, location="hdfs://nn1/w/t/dt=2024-03-19")]
    rows.append((dt.date(2024, 3, 20), "d", "t", "hdfs://nn1/w/t", "create", "/w/t/dt=2020-01-01/f"))
    df = spark.createDataFrame(rows, "date date, db string, table_name string, location string, cmd string, path string")
    got = {(r.table_name, r.n_opens, r.age_99, r.max_age) for r in usage.partition_read_age(df).collect()}
    assert got == {("t", 100, 10, 19), ("ahead", 2, -2, -2), ("outer", 3, 1, 1)}


def test_monthly_report(spark):
    day = dt.date
    stored = spark.createDataFrame([(day(2024, 1, 30), "d", "t", 5), (day(2024, 1, 31), "d", "t", None), (day(2024, 2, 1), "d", "t", 9), (None, "d", "t", 1), (day(2024, 1, 2), "d", "idle", None)],
                                   "date date, db string, table_name string, filesize long")
    counts = spark.createDataFrame([(day(2024, 1, 30), "d", "t", "open", 4), (day(2024, 1, 31), "d", "t", "append", 2), (day(2024, 1, 31), "d", "t", "delete", 1)],
                                   "date date, db string, table_name string, cmd string, cmdcount long")
    assert {tuple(r) for r in usage.monthly_table_report(stored, counts).collect()} == {
        (day(2024, 1, 1), "d", "t", 2, 5, None, 4, 2, 7, day(2024, 1, 30)), (day(2024, 2, 1), "d", "t", 1, 9, 9, 0, 0, 0, None),
        (day(2024, 1, 1), "d", "idle", 1, None, None, 0, 0, 0, None)}


def test_monthly_rerun_replaces_whole_months(spark, small, scratch):
    store = UsageStore(spark, f"{scratch}/report", partition_by="month")
    stale = spark.createDataFrame([(dt.date(2024, 3, 1), "gone", "t", *[1] * 6, None), (dt.date(2023, 12, 1), "old", "t", *[1] * 6, None)], usage_jobs.REPORT)
    store.append(stale, run="monthly")
    first = usage_jobs.monthly_table_report(spark, small, store)
    rows = sorted(map(str, first.collect()))
    assert first.where("db = 'gone'").count() == 0 and first.where("db = 'old'").count() == 1
    assert sorted(map(str, usage_jobs.monthly_table_report(spark, small, store).collect())) == rows


def test_remote_copy_list(spark):
    tables = [("a", "hdfs://nn1/w/a/", ORC, "T"), ("inner", "hdfs://nn1/w/a/x", ORC, "T"), ("own", "hdfs://nn1/w/own", ORC, "T"), ("far", "hdfs://nn2/w/far", ORC, "T")]
    files = [("a/same", 1, 1), ("a/x/longer", 2, 3), ("a/x/new", 4, None), ("a/_old", None, 0), ("own/f", 5, None), ("a_bak/f", 6, None)]
    rows = [(f"hdfs://nn1/w/{p}", False, n) for p, n, _ in files if n is not None] + [(f"hdfs://dmnn/w/{p}", False, n) for p, _, n in files if n is not None]
    rows += [("hdfs://dmnn/w/a", True, 0), ("hdfs://dmnn/w/a/x", True, 0), ("hdfs://nn1/w/a/dir", True, 0), ("hdfs://nn2/w/far", True, 0)]
    for broadcast_rows in (1000, 0):
        got = storage.remote_copy_list(kept_catalog(*metastore(spark, tables), DEFAULT), listing(spark, rows), "hdfs://nn1", "hdfs://dmnn", broadcast_rows)
        assert {tuple(r) for r in got.collect()} == {("hdfs://nn1/w/a/x/longer", "changed", 2, 3), ("hdfs://nn1/w/a/x/new", "missing", 4, None), ("hdfs://nn1/w/a/_old", "extra", None, 0)}


def test_inputs_are_read_once_and_dates_reach_the_scan(spark, small):
    for job, column in ((usage_jobs.unattributed_audit_paths, "file_name"), (usage_jobs.attribute_contains, "file_name"), (storage_jobs.orphan_storage, "path"), (storage_jobs.remote_size_drift, "path")):
        assert plan_text(job(spark, small)).count(f"FileScan parquet [{column}") == 1, job
    scan = plan_text(history.snapshot_scan(spark, small))
    assert "GreaterThanOrEqual(date,2024-03-25)" in scan
