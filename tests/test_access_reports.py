"""Hand-worked cases of the load, refusal, idle-write and retention reports."""

from __future__ import annotations

import datetime as dt

from lakewatch.operators import audit, storage, usage
from tests.builders import audit_line, lines, listing

P = "hdfs://nn1"
SNAPSHOT = "date date, db string, table_name string, location string, filesize long"


def day(n):
    return dt.date(2024, 1, n)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def log(spark, *values, name="/logs/20240101/a.log"):
    return lines(spark, [(name, v) for v in values])


def test_refused_calls_count_whatever_the_command(spark):
    calls = audit.all_calls(log(
        spark,
        audit_line("listStatus", "/w/a", allowed="false"),
        audit_line("open", "/w/a/f", allowed="false"),
        audit_line("open", "/w/a/f", allowed="true"),
        audit_line("open", "/w/a_bak/f", allowed="false"),
        audit_line("open", "/w/a/f", allowed="false", proxy=True),
        audit_line("delete", "/w/a/f", date="2024-01-02", allowed="false"),
    ))
    snapshot = spark.createDataFrame([(day(d), "s", "a", f"{P}/w/a", 1) for d in (1, 2)], SNAPSHOT)
    expected = [("u1", "s", "a", 3, day(1), day(2)), ("u2", "s", "a", 1, day(1), day(1))]
    for most in (1000, 0):
        assert rows(usage.denied_table_access(calls, snapshot, P, most)) == expected


def test_hourly_load_names_the_busiest_user(spark):
    unknown = audit_line("open", "/w").replace("ugi=u1", "u1")
    tie = [audit_line("listStatus", "/w", proxy=True), audit_line("open", "/w")]
    late = audit_line("open", "/w").replace(" 08:", " 23:").replace("ugi=u1", "u1")
    bad_time = audit_line("open", "/w").replace(" 08:", " 24:")
    calls = audit.all_calls(log(spark, *tie, unknown, unknown, unknown, late, bad_time))
    assert rows(audit.hourly_call_load(calls)) == [(day(1), 23, 1, 0, None, None), (day(1), 8, 5, 2, "u1", 1)]
    unfinished = log(spark, audit_line("open", "/w"), name="/logs/20240101/a.log.tmp")
    assert rows(audit.hourly_call_load(audit.all_calls(unfinished))) == []


def test_writes_after_the_last_read(spark):
    counts = spark.createDataFrame(
        [(day(d), "s", t, cmd, n) for d, t, cmd, n in [
            (1, "read", "create", 5), (2, "read", "open", 1), (2, "read", "append", 9),
            (1, "stale", "open", 1), (2, "stale", "create", 2), (3, "stale", "append", 3), (3, "stale", "create", 1),
            (4, "stale", "delete", 7), (1, "never", "create", 4)]],
        "date date, db string, table_name string, cmd string, cmdcount long")
    snapshot = spark.createDataFrame(
        [(day(d), "s", t, f"/w/{t}{d}", size) for t in ("read", "stale", "never") for d, size in ((1, 10), (5, None))], SNAPSHOT)
    assert rows(usage.refreshed_unread_tables(counts, snapshot)) == [
        ("s", "never", "/w/never5", None, None, 4, 1, day(1)),
        ("s", "stale", "/w/stale5", None, day(1), 6, 2, day(3))]


def test_old_partitions_must_hold_more_than_half(spark):
    kept = spark.createDataFrame([("s", t, f"{P}/w/{t}") for t in ("old", "half", "odd", "deep")] + [("s", "alias", f"{P}/w/old/")],
                                 "db string, table_name string, location string")
    files = listing(spark, [(f"{P}/w/{path}", False, size) for path, size in [
        ("old/dt=2024-01-01/f", 6), ("old/dt=2023-12-01/empty", 0), ("old/f", 5),
        ("half/dt=2024-01-01/f", 5), ("half/dt=2024-01-10/f", 5),
        ("odd/DT=2024-01-01/f", 5), ("odd/dt=2024-02-30/f", 5), ("odd/dt=2024-01-01", 5),
        ("deep/r=1/dt=2024-02-30/dt=2024-01-02/dt=2024-01-20/f", 5)]])
    old = (11, 6, dt.date(2023, 12, 1))
    expected = [("s", "alias", f"{P}/w/old/", *old), ("s", "deep", f"{P}/w/deep", 5, 5, day(2)), ("s", "old", f"{P}/w/old", *old)]
    for most in (1000, 0):
        assert rows(storage.retention_candidates(kept, files, day(10), most)) == expected
