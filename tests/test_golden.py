"""A hand-checked case: shared, nested, sibling, empty and missing locations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewatch.operators.attribution import attribute_contains
from lakewatch.operators.audit import command_filter, lines_in_directory
from lakewatch.plans import daily as plan
from lakewatch.session import new_run_dir
from lakewatch.sources.store import SnapshotStore, UsageStore
from tests.builders import HBASE, ORC, audit_line, lines, listing, metastore

P = "hdfs://nn1"
LOG = "/logs/20240101/"


@pytest.fixture(scope="module")
def world(spark):
    meta = plan.MetastoreInputs(*metastore(spark, [
        ("orders", f"{P}/w/orders", ORC, "MANAGED_TABLE"),
        ("orders_alias", f"{P}/w/orders", ORC, "EXTERNAL_TABLE"),
        ("orders_p1", f"{P}/w/orders/p=1", ORC, "EXTERNAL_TABLE"),
        ("orders_bak", f"{P}/w/orders_bak", ORC, "MANAGED_TABLE"),
        ("empty", f"{P}/w/empty", ORC, "MANAGED_TABLE"),
        ("gone", f"{P}/w/gone", ORC, "MANAGED_TABLE"),
        ("kv", f"{P}/w/kv", HBASE, "MANAGED_TABLE"),
        ("v", None, None, "VIRTUAL_VIEW"),
    ]))
    files = listing(spark, [
        (f"{P}/w", True, 0), (f"{P}/w/orders", True, 0), (f"{P}/w/orders/p=1", True, 0),
        (f"{P}/w/orders/p=2", True, 0), (f"{P}/w/orders/p=1/a", False, 100),
        (f"{P}/w/orders/p=2/b", False, 200), (f"{P}/w/orders/_meta", False, 5),
        (f"{P}/w/orders_bak", True, 0), (f"{P}/w/orders_bak/c", False, 50),
        (f"{P}/w/empty", True, 0), (f"{P}/w/kv", True, 0),
    ])
    log = lines(spark, [
        (LOG + "a.log", audit_line("open", "/w/orders/p=1/a")),
        (LOG + "a.log", audit_line("open", "/w/orders/p=2/b", proxy=True)),
        (LOG + "a.log", audit_line("create", "/w/orders_bak/c")),
        (LOG + "a.log", audit_line("open", "/w/orders_bak/c", allowed="false", tail=" ")),
        (LOG + "a.log", audit_line("delete", "/w/gone")),
        (LOG + "a.log", audit_line("rename", "/scratch/x", dst="/w/orders/x")),
        (LOG + "a.log", audit_line("open", "/w/orders/p=1/a", date="2024-01-02")),
        (LOG + "a.log", audit_line("getfileinfo", "/w/orders")),
        (LOG + "a.log", audit_line("open", "/w/orders/a b")),
        (LOG + "audit.tmp", audit_line("open", "/w/orders/p=1/a")),
    ])
    return meta, files, log


@pytest.fixture(scope="module")
def run(spark, world):
    meta, files, log = world
    work = new_run_dir(spark, "golden")
    store = SnapshotStore(spark, f"{work}/snapshots")
    ustore = UsageStore(spark, f"{work}/usage")
    res = plan.daily_table_usage(spark, meta, files, log, LOG, store, ustore,
                                 dt.date(2024, 1, 2), f"{work}/run")
    return res, store, ustore


def test_snapshot_sizes(run):
    res, _, _ = run
    got = {r["table_name"]: r["filesize"] for r in res.snapshot.collect()}
    assert got == {"orders": 305, "orders_alias": 305, "orders_p1": 100, "orders_bak": 50,
                   "empty": 0, "gone": None}
    assert {r["date"] for r in res.snapshot.collect()} == {dt.date(2024, 1, 1)}


def test_snapshot_text_columns(run):
    res, _, _ = run
    row = res.snapshot.where(F.col("table_name") == "orders").first()
    assert row["src"] == "src=/w/orders"
    assert (row["write_count"], row["read_count"]) == (0, 0)


def test_usage_by_segments(run):
    res, _, _ = run
    got = {(r["table_name"], r["cmd"]): (r["cmdcount"], r["filesize"])
           for r in res.usage.collect()}
    assert got == {
        ("gone", "delete"): (1, None),
        ("orders", "open"): (2, 305), ("orders_alias", "open"): (2, 305),
        ("orders_bak", "create"): (1, 50), ("orders_bak", "open"): (1, 50),
        ("orders_p1", "open"): (1, 100),
    }
    assert {r["date"] for r in res.usage.collect()} == {dt.date(2024, 1, 1)}


def test_dropped_lines_are_counted(run):
    res, _, _ = run
    assert res.dropped == {"tmp_file": 1, "layout": 1, "command": 1, "bad_date": 0}
    assert res.metrics == {"events": 7, "counts": 6, "usage": 6}


def test_rerun_adds_nothing_to_snapshot(spark, world, run):
    meta, files, _ = world
    _, store, _ = run
    prepared = plan.prepare_catalog(spark, meta, files, new_run_dir(spark, "golden-again"))
    assert plan.store_snapshot(prepared, store, dt.date(2024, 1, 1)) == 0
    assert store.read().count() == 6


def test_rejected_report(run):
    res, _, _ = run
    # The view has no SerDe, so it is dropped before validation; nothing is rejected.
    assert res.rejected.count() == 0


def test_substring_rule(spark, world, run):
    _, _, log = world
    _, store, _ = run
    events = command_filter(lines_in_directory(log, LOG))
    rows = attribute_contains(events, store.read()).groupBy("table_name", "cmd").count().collect()
    got = {(r["table_name"], r["cmd"]): r["count"] for r in rows}
    assert got == {
        ("gone", "delete"): 1,
        ("orders", "create"): 1, ("orders", "open"): 3,
        ("orders_alias", "create"): 1, ("orders_alias", "open"): 3,
        ("orders_bak", "create"): 1, ("orders_bak", "open"): 1,
        ("orders_p1", "open"): 1,
    }
