"""Hand-written results of the reports on partitions, merged files, charges, file changes and re-delivered lines."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from lakewatch.jobs.daily import daily_snapshot_from_file_system
from lakewatch.operators import history, partitions, storage
from lakewatch.operators.catalog import kept_catalog
from lakewatch.plans.deliveries import DeliveredLog
from lakewatch.settings import DEFAULT
from tests.builders import ORC, audit_line, lines, listing, metastore

PARTITIONS = "part_id bigint, tbl_id bigint, part_name string, create_time bigint, location string"
DAY = dt.date(2024, 3, 20)


def rows(df):
    return {tuple(r) for r in df.collect()}


def catalog(spark, *named):
    return kept_catalog(*metastore(spark, [(n, f"hdfs://nn1/w/{at}", ORC, "T") for n, at in named]), DEFAULT, ("tbl_id",))


def registered(spark, *parts):
    return spark.createDataFrame([(i, t, name, 0, at) for i, (t, name, at) in enumerate(parts)], PARTITIONS)


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_small_files_fill_groups_in_order_whatever_the_batches(size):
    files = [("a", 1, 6), ("a", 2, 4), ("a", 3, 1), ("a", 4, 10), ("a", 5, 0), ("a", 6, 5), ("a", 7, 5), ("b", 1, 1), ("c", 1, 2), ("c", 2, 0)]
    df = pd.DataFrame(files, columns=["directory", "path", "length"])
    got = pd.concat(storage._fill_groups((df[i:i + size] for i in range(0, len(df), size)), 10))
    # 3 is alone, as 4 would not fit; 4 and the empty 5 fill a block.
    assert [tuple(r) for r in got.to_numpy()] == [
        ("a", 1, 1, 6), ("a", 1, 2, 4), ("a", 3, 4, 10), ("a", 3, 5, 0), ("a", 4, 6, 5), ("a", 4, 7, 5), ("c", 1, 1, 2), ("c", 1, 2, 0)]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_compaction_and_charges_of_nested_tables(spark, broadcast_rows):
    kept = catalog(spark, ("outer", "a/"), ("inner", "a/x"), ("twin", "a/x"), ("file", "a/one"))
    files = listing(spark, [("hdfs://nn1/w/a", True, 0), *((f"hdfs://nn1/w/{p}", False, n) for p, n in [
        ("a/f1", 1), ("a/f2", 2), ("a/_SUCCESS", 0), ("a/x/f", 4), ("a/x/g", 8), ("a/.tmp/f", 16), ("a/.tmp/g", 16), ("a/one", 32), ("a_bak/f", 64), ("a_bak/g", 64)])])
    plan = rows(storage.file_compaction_plan(kept, files, 100, broadcast_rows).select("group_no", "path"))
    assert plan == {(1, f"hdfs://nn1/w/a/{f}") for f in ("f1", "f2", "one", "x/f", "x/g")}
    charges = rows(storage.storage_charges(kept, files, "hdfs://nn1", broadcast_rows))
    assert charges == {("sales", "outer", 5, 35, 105), ("sales", "inner", 2, 12, 36), ("sales", "file", 1, 32, 96), (None, None, 2, 128, 384)}


def test_partition_repairs(spark):
    kept = catalog(spark, ("t", "t/"), ("plain", "p"))
    known = registered(spark, (1, "dt=1/h=1", "hdfs://nn1/w/t/dt=1/h=1"), (1, "dt=2/h=1", "hdfs://nn1/w/gone/"), (1, "dt=3/h=1", "hdfs://nn1/w/t/dt=9/h=9/"),
                       (1, "dt=4/h=1", "hdfs://nn2/w/far"), (1, "dt=5/h=1", None))
    dirs = ["t", "t/dt=1", "t/dt=1/h=1", "t/dt=1/h=2", "t/h=1/dt=1", "t/dt=9/h=9", "t/dt=2/h=1", "t/dt=1/h=1/x", "p", "p/dt=1"]
    files = listing(spark, [(f"hdfs://nn1/w/{d}", True, 0) for d in dirs] + [("hdfs://nn1/w/t/dt=7/h=7", False, 5)])
    for broadcast_rows in (1000, 0):
        assert rows(partitions.partition_repair_list(kept, known, files, max_broadcast_rows=broadcast_rows)) == {
            ("sales", "t", "add", "dt=1/h=2", "hdfs://nn1/w/t/dt=1/h=2"), ("sales", "t", "drop", "dt=2/h=1", "hdfs://nn1/w/gone/")}


def test_usage_of_partitions_outside_the_table(spark):
    kept = catalog(spark, ("t", "t"), ("missing", "m"))
    known = registered(spark, (1, "dt=1", "hdfs://nn1/w/t/dt=1"), (1, "dt=2", "hdfs://nn1/else/2/"), (1, "dt=3", "hdfs://nn1/else/2/3"), (1, "dt=4", ""))
    files = listing(spark, [("hdfs://nn1/w/t", True, 0), ("hdfs://nn1/else/2", True, 0), ("hdfs://nn1/else/2/3", True, 0),
                            *((f"hdfs://nn1/{p}", False, n) for p, n in [("w/t/f", 1), ("w/t/dt=1/f", 2), ("else/2/f", 4), ("else/2/3/f", 8), ("else/20/f", 16), ("w/m/f", 32)])])
    paths = ["/w/t/dt=1/f", "/else/2/3/f", "/else/2/3/f", "/else/2", "/else/20/f", "/w/m/f"]
    events = spark.createDataFrame([(DAY, "open", p) for p in paths], "date date, cmd string, path string")
    for broadcast_rows in (1000, 0):
        assert rows(partitions.partitioned_table_usage(events, kept, known, files, max_broadcast_rows=broadcast_rows)) == {
            (DAY, "sales", "t", "open", 4, 15, 12), (DAY, "sales", "missing", "open", 1, None, None)}


def test_arrivals_show_missing_days(spark):
    log = lines(spark, [("x.log", audit_line("create", "/w/t/dt=2024-03-19/f", "2024-03-20")), ("x.log", audit_line("rename", "/tmp/f", "2024-03-20", proxy=True, dst="/w/t/dt=2024-03-21/f")),
                        ("x.log", audit_line("create", "/w/t/dt=2024-03-20/f", "2024-03-20", allowed="false")), ("x.log", audit_line("open", "/w/t/dt=2024-03-20/f", "2024-03-20")),
                        ("x.tmp", audit_line("create", "/w/t/dt=2024-03-20/f", "2024-03-20"))])
    snapshot = spark.createDataFrame([(DAY, "d", "t", "hdfs://nn1/w/t"), (DAY, "d", "unwritten", "hdfs://nn1/w/u")], "date date, db string, table_name string, location string")
    at = "2024-03-20 08:00:00,000"
    got = partitions.partition_arrivals(partitions.written_paths(log), snapshot, DAY - dt.timedelta(1), DAY + dt.timedelta(1))
    assert rows(got) == {("d", "t", dt.date(2024, 3, 19), 1, at, at), ("d", "t", DAY, 0, None, None), ("d", "t", dt.date(2024, 3, 21), 1, at, at)}


def test_changed_files_between_listed_days(spark):
    days = [dt.date(2024, 3, d) for d in (1, 2, 5)]
    seen = {"same": (1, 1, 1), "grown": (1, 3, 3), "new": (None, None, 5), "gone": (7, None, None), "back": (9, None, 9), "empty": (None, 0, None)}
    listings = spark.createDataFrame([(day, path, False, n) for path, sizes in seen.items() for day, n in zip(days, sizes) if n is not None]
                                     + [(days[1], "dir", True, 0)], "listing_date date, path string, is_dir boolean, length bigint")
    assert rows(history.changed_files(listings)) == {
        (days[1], "grown", 1, 3), (days[2], "new", None, 5), (days[1], "gone", 7, None), (days[1], "back", 9, None), (days[2], "back", None, 9),
        (days[1], "empty", None, 0), (days[2], "empty", 0, None)}
    assert rows(history.changed_files(listings.where("listing_date = '2024-03-01'"))) == set()


def test_later_deliveries_correct_stored_lines(spark, scratch):
    def delivery(number, *numbered, file="/log/20240320/a.log"):
        return spark.createDataFrame([(file, n, number, value) for n, value in numbered], "file_name string, line_no bigint, delivery_id bigint, value string")

    log, whole = DeliveredLog(spark, f"{scratch}/log"), audit_line("open", "/w/t/f", "2024-03-20")
    log.ingest(delivery(1, (1, whole), (2, whole), (3, whole[:60])))
    assert (log.events().count(), [r.reason for r in log.quarantine().collect()]) == (2, ["layout"])
    second = delivery(2, (3, audit_line("create", "/w/t/g", "2024-03-19")), (2, "cut"), (4, whole))
    for again in (second, second, delivery(1, (3, whole[:60])), delivery(3, (1, whole), file="/log/20240320/b.tmp")):
        log.ingest(again)
        assert rows(log.events().select("line_no", "date", "path")) == {(1, DAY, "/w/t/f"), (3, dt.date(2024, 3, 19), "/w/t/g"), (4, DAY, "/w/t/f")}
        assert rows(log.quarantine([DAY]).select("line_no", "value")) == {(2, "cut")}
    assert spark.read.parquet(log.path).count() == 6  # nothing is stored twice


def test_snapshot_of_a_missing_file_system_fails(spark, small, scratch):
    with pytest.raises(FileNotFoundError):
        daily_snapshot_from_file_system(spark, small, f"{scratch}/nowhere")
