"""Physical plans: no pairwise joins, no Python on the hot path, one tokenizer, pruned scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakewatch.jobs.common import events, kept, snapshots, tables
from lakewatch.operators import attribution as attr
from lakewatch.operators import storage as stg
from lakewatch.operators.audit import command_filter
from lakewatch.session import new_run_dir
from lakewatch.sources.store import SnapshotStore


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def test_attribution_has_no_pairwise_join(spark, small):
    t = tables(spark, small)
    for max_rows in (0, 1_000_000):
        for df in (attr.segment_access_counts(events(t), snapshots(t), max_broadcast_rows=max_rows),
                   attr.attribute_contains(events(t), snapshots(t).where("date = '2024-03-29'"),
                                           max_broadcast_rows=max_rows)):
            text = plan_text(df)
            for bad in BAD:
                assert bad not in text, bad


def test_sizes_have_no_pairwise_join(spark, small):
    t = tables(spark, small)
    df = stg.location_sizes(kept(t).select("location").distinct(), t.fs_files)
    text = plan_text(df)
    assert not any(b in text for b in BAD)


def test_lines_are_tokenized_once(spark, small):
    text = optimized_text(command_filter(tables(spark, small).audit_lines))
    assert text.count("split(") == 1


def test_listing_scan_reads_only_needed_columns(spark, small):
    t = tables(spark, small)
    df = stg.location_sizes(kept(t).select("location").distinct(), t.fs_files)
    scans = [s for s in df._jdf.queryExecution().executedPlan().toString().split("\n")
             if "fs_files" in s]
    assert scans and all("owner" not in s and "permission" not in s for s in scans)


def test_snapshot_reads_prune_date_partitions(spark, small):
    t = tables(spark, small)
    store = SnapshotStore(spark, f"{new_run_dir(spark, 'plan-check')}/snapshots")
    rows = snapshots(t).where(F.col("date").isNotNull())
    store.insert_if_absent(rows.where("date >= '2024-03-28'"),
                           [dt.date(2024, 3, 28), dt.date(2024, 3, 29), dt.date(2024, 3, 30)])
    df = store.read([dt.date(2024, 3, 29)])
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(date" in text and "2024-03-29" in text
    assert df.count() == rows.where("date = '2024-03-29'").count()


def test_serde_filter_is_pushed_to_the_scan(spark, small):
    text = plan_text(kept(tables(spark, small)))
    assert "StringContains(slib,hbase)" in text
