"""Stores: append, replace by date, insert-if-absent, resumable backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakewatch.functions import audit as fa
from lakewatch.jobs.common import SETTINGS, snapshots, tables
from lakewatch.operators.attribution import monthly_access_counts, monthly_tables, segment_access_counts
from lakewatch.plans import daily as plan
from lakewatch.schemas import USAGE
from lakewatch.session import new_run_dir
from lakewatch.sources.store import SnapshotStore, UsageStore
from tests.helpers import spark_rows

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def _usage(spark, rows):
    return spark.createDataFrame(rows, USAGE)


def test_append_then_replace_named_dates(spark):
    store = UsageStore(spark, f"{new_run_dir(spark, 'usage-store')}/usage")
    first = _usage(spark, [(D1, "d", "t", "l", "open", 1, 10), (D2, "d", "t", "l", "open", 2, 10)])
    store.append(first)
    store.append(_usage(spark, [(D1, "d", "t", "l", "open", 1, 10)]))
    assert store.read(USAGE).count() == 3
    store.append(_usage(spark, [(D1, "d", "t", "l", "open", 5, 10)]), replace=[D1])
    got = sorted((r["date"], r["cmdcount"]) for r in store.read(USAGE).collect())
    assert got == [(D1, 5), (D2, 2)]
    assert store.read(USAGE).columns == USAGE.fieldNames()


def test_rerun_replaces_only_its_own_rows(spark):
    """Two daily runs that share a date, then the second one again for both its dates."""
    row = lambda day, n: (day, "d", "t", "l", "open", n, 10)
    store = UsageStore(spark, f"{new_run_dir(spark, 'usage-store')}/usage")
    store.append(_usage(spark, [row(D1, 100)]), run="first")
    store.append(_usage(spark, [row(D1, 2), row(D2, 50)]), run="second")
    store.append(_usage(spark, [row(D2, 51), row(dt.date(2024, 3, 3), 7)]), [D1, D2], "second")
    got = sorted((r["date"], r["cmdcount"]) for r in store.read(USAGE).collect())
    assert got == [(D1, 100), (D2, 51)]


def test_an_attempt_that_stopped_does_not_count(spark):
    path = f"{new_run_dir(spark, 'usage-store')}/usage"
    store = UsageStore(spark, path)
    store.append(_usage(spark, [(D1, "d", "t", "l", "open", 1, 10)]), run="a")
    rows = _usage(spark, [(D1, "d", "t", "l", "open", 9, 10)])
    (rows.withColumns({"run_id": F.lit("a"), "attempt_id": F.lit("stopped")})
     .write.mode("append").partitionBy("date").parquet(f"{path}/rows"))
    assert [r["cmdcount"] for r in store.read(USAGE).collect()] == [1]


def test_history_row_wins_over_new_row(spark, small):
    t = tables(spark, small)
    hist = snapshots(t).where(F.col("date") == "2024-03-29")
    store = SnapshotStore(spark, f"{new_run_dir(spark, 'snap-store')}/snapshots", hist)
    new = hist.withColumn("filesize", F.lit(-1).cast("bigint"))
    assert store.insert_if_absent(new, [dt.date(2024, 3, 29)]) == 0
    assert store.read().where("filesize = -1").count() == 0


def test_backfill_restart_skips_finished_days(spark, small):
    t = tables(spark, small)
    days = sorted(r["d"] for r in t.audit_lines.select(fa.log_day("file_name").alias("d"))
                  .distinct().collect() if r["d"] is not None)
    meta = plan.MetastoreInputs.from_tables(t)

    def run(work, which, chunk):
        store = SnapshotStore(spark, f"{work}/snapshots", snapshots(t))
        back = UsageStore(spark, f"{work}/backfill", partition_by="run_date")
        out = plan.daily_usage_backfill(spark, meta, t.fs_files, t.audit_lines, which, store,
                                        back, f"{work}/run", SETTINGS, days_per_job=chunk)
        return out, store

    once, store_once = run(new_run_dir(spark, "backfill-once"), days, None)
    work = new_run_dir(spark, "backfill-twice")
    run(work, days[:10], 4)          # stopped after ten days
    twice, store_twice = run(work, days, 7)   # restarted for all of them
    again, _ = run(work, days, 7)    # nothing left to do
    cols = ["run_date", "date", "db", "table_name", "location", "cmd", "cmdcount", "filesize"]
    a, b, c = (sorted(spark_rows(x.select(*cols))[1], key=repr) for x in (once, twice, again))
    assert a == b == c
    assert store_once.read().count() == store_twice.read().count()


def test_backfill_restart_after_counting_before_storing(spark, small):
    """A stop between a chunk's usage write and its snapshot insert."""
    t = tables(spark, small)
    days = sorted(r["d"] for r in t.audit_lines.select(fa.log_day("file_name").alias("d"))
                  .distinct().collect() if r["d"] is not None)
    meta = plan.MetastoreInputs.from_tables(t)

    def stores(work):
        return (SnapshotStore(spark, f"{work}/snapshots", snapshots(t)),
                UsageStore(spark, f"{work}/backfill", partition_by="run_date"))

    once_work = new_run_dir(spark, "backfill-clean")
    once = plan.daily_usage_backfill(spark, meta, t.fs_files, t.audit_lines, days,
                                     *stores(once_work), f"{once_work}/run", SETTINGS, None)
    work = new_run_dir(spark, "backfill-stopped")
    store, back = stores(work)
    prepared = plan.prepare_catalog(spark, meta, t.fs_files, f"{work}/first", SETTINGS)
    from lakewatch.operators.audit import completed_log_files
    from lakewatch.plans.ingest import ingest_audit_lines
    ingest = ingest_audit_lines(completed_log_files(t.audit_lines), f"{work}/first/audit")
    first = days[:8]
    plan.count_backfill_chunk(spark, prepared, ingest.path, first, store, back,
                              f"{work}/first/usage", SETTINGS)
    plan._mark(spark, f"{work}/run/progress", first, "counted")
    # Stopped here: usage of the first days is stored, their snapshots are not.
    again = plan.daily_usage_backfill(spark, meta, t.fs_files, t.audit_lines, days, store, back,
                                      f"{work}/run", SETTINGS, 5)
    cols = ["run_date", "date", "db", "table_name", "location", "cmd", "cmdcount", "filesize"]
    a, b = (sorted(spark_rows(x.select(*cols))[1], key=repr) for x in (once, again))
    assert a == b
    assert store.read().count() == stores(once_work)[0].read().count()


def test_missing_days_are_found_with_one_row_per_table(spark):
    kept = spark.createDataFrame([("d", t, 1, "T", 1, f"hdfs://nn1/w/{t}", "orc") for t in ("a", "b")],
                                 "db string, table_name string, sd_id long, tbl_type string, create_time long, location string, slib string")
    sizes = spark.createDataFrame([("hdfs://nn1/w/a", 5)], "location string, filesize long")
    days = [dt.date(2024, 3, d) for d in (1, 2, 4)]
    stored = spark.createDataFrame([(days[1], "d", "a"), (dt.date(2024, 3, 3), "d", "b")], "date date, db string, table_name string")
    new = plan.absent_rows(plan.PreparedCatalog(kept, sizes, kept), days, stored, SETTINGS)
    assert sorted((r.table_name, r.date.day, r.filesize) for r in new.collect()) == [
        ("a", 1, 5), ("a", 4, 5), ("b", 1, None), ("b", 2, None), ("b", 4, None)]
    text = new._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Generate explode") < text.index("Join LeftOuter")  # days multiply above the joins


def test_counts_by_shuffle_join_move_no_paths(spark):
    events = spark.createDataFrame([(D1, "open", f"/w/a/f{i % 7}") for i in range(20)] + [(D1, "open", "/w/a"), (D2, "open", "/w/a/b/x")],
                                   "date date, cmd string, path string")
    history = spark.createDataFrame([(d, "d", n, f"hdfs://nn1/w/{n}") for d in (D1, D2) for n in ("a", "a/b")],
                                    "date date, db string, table_name string, location string")
    counts = segment_access_counts(events, history, max_broadcast_rows=0)
    assert {(r.date, r.table_name, r.cmdcount) for r in counts.collect()} == {(D1, "a", 21), (D2, "a", 1), (D2, "a/b", 1)}
    plan_text = counts._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan_text.splitlines() if "Aggregate" in x and "path#" in x.split("], [")[0]]


def test_counts_by_shuffle_join_deal_out_names_once(spark):
    """Names cross a shuffle with the tables' rows, one for each month, and not with every count."""
    events = spark.createDataFrame([(D1, "open", "/w/a/f"), (D2, "open", "/w/a/f")], "date date, cmd string, path string")
    history = spark.createDataFrame([(d, "d", "a", "hdfs://nn1/w/a/") for d in (D1, D2, D2)],
                                    "date date, db string, table_name string, location string")
    counts = segment_access_counts(events, history, max_broadcast_rows=0)
    assert {(r.date, r.location, r.cmdcount) for r in counts.collect()} == {(D1, "hdfs://nn1/w/a/", 1), (D2, "hdfs://nn1/w/a/", 2)}
    plan_text = segment_access_counts(events, history, max_broadcast_rows=0)._jdf.queryExecution().executedPlan().toString()
    dealt = [x for x in plan_text.splitlines() if "Exchange hashpartitioning" in x and "table_name#" in x]
    assert dealt and not [x for x in dealt if "cmd#" in x]


def test_rows_of_a_month_keep_their_days_copies_and_first_run(spark):
    d3, april = dt.date(2024, 3, 31), dt.date(2024, 4, 1)
    rows = [(D1, None), (D1, None), (D2, D2), (d3, april), (april, None)]
    history = spark.createDataFrame([(d, "d", "a", "hdfs://nn1/w/a", v) for d, v in rows],
                                    "date date, db string, table_name string, location string, visible_from date")
    months = monthly_tables(history, visible_from="visible_from")
    assert sorted((r.month.month, -1 if r.wait is None else r.wait, sum(r.days)) for r in months.collect()) == [
        (3, -1, 2), (3, 0, 1), (3, 1, 1), (4, -1, 1)]
    events = spark.createDataFrame([(run, day, "open", "/w/a/f") for run in (D1, D2, d3, april) for day in (D1, D2, d3, april)],
                                   "log_day date, date date, cmd string, path string")
    want = {(run, D1): 2 for run in (D1, D2, d3, april)} | {(run, april): 1 for run in (D1, D2, d3, april)}
    want |= {(run, D2): 1 for run in (D2, d3, april)} | {(april, d3): 1}
    for most in (0, 1000):
        counts = monthly_access_counts(events, months, most, carry=("log_day",))
        assert {(r.log_day, r.date): r.cmdcount for r in counts.collect()} == want
