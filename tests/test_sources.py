"""Sources over real files: audit text, a live listing, the session catalog."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakewatch.operators.audit import command_filter, completed_log_files
from lakewatch.operators.storage import location_sizes
from lakewatch.sources.audit_log import read_audit_text
from lakewatch.sources.catalog import session_catalog_listing, session_table_locations
from lakewatch.sources import listing
from lakewatch.sources.listing import list_file_system
from tests.builders import audit_line


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_read_audit_text(spark, scratch):
    root = os.path.join(scratch, "apps", "logs")
    _write(f"{root}/20240101/a.log", audit_line("open", "/w/t/x") + "\n" + audit_line("open", "/w/t/y") + "\n")
    _write(f"{root}/20240101/b.log.tmp", audit_line("open", "/w/t/z") + "\n")
    _write(f"{root}/20240102/a.log", "\n" + audit_line("delete", "/w/t/x", date="2024-01-02") + "\n")
    lines = read_audit_text(spark, root)
    assert lines.count() == 5
    names = {r["file_name"] for r in lines.collect()}
    assert f"{root}/20240101/a.log" in names and all(n.startswith("/") for n in names)
    assert completed_log_files(lines).count() == 4
    got = sorted((r["cmd"], r["path"]) for r in command_filter(lines).collect())
    assert got == [("delete", "/w/t/x"), ("open", "/w/t/x"), ("open", "/w/t/y")]


def test_live_listing_sees_hidden_and_empty_files(spark, scratch):
    w = os.path.join(scratch, "w")
    _write(f"{w}/t/p=1/part-0", "x" * 100)
    _write(f"{w}/t/p=1/_SUCCESS", "")
    _write(f"{w}/t/.part-0.crc", "y" * 12)
    _write(f"{w}/t_bak/c", "z" * 50)
    os.makedirs(f"{w}/empty")
    files = list_file_system(spark, [w, f"{w}/t", f"{scratch}/missing"], tasks=4)
    got = {r["path"]: (r["is_dir"], r["length"]) for r in files.collect()}
    want = {w: (True, 0)}
    for dirpath, dirs, names in os.walk(w):
        for d in dirs:
            want[os.path.join(dirpath, d)] = (True, 0)
        for n in names:
            p = os.path.join(dirpath, n)
            want[p] = (False, os.path.getsize(p))
    assert got == want
    locs = spark.createDataFrame([(f"{w}/t",), (f"{w}/t/",), (f"{w}/t_bak",), (f"{w}/empty",),
                                  (f"{w}/gone",)], "location string")
    sizes = {r["location"]: r["filesize"] for r in location_sizes(locs, files).collect()}
    assert sizes == {f"{w}/t": 112, f"{w}/t/": 112, f"{w}/t_bak": 50, f"{w}/empty": 0,
                     f"{w}/gone": None}


def test_a_directory_larger_than_a_piece_is_listed_completely(spark, scratch, monkeypatch):
    monkeypatch.setattr(listing, "PIECE", 7)
    deep = os.path.join(scratch, "w", *"abcdef")
    for i in range(100):
        _write(f"{deep}/{i}", "x")
    files = list_file_system(spark, [f"{scratch}/w/", deep, f"{scratch}/w/a/b"], tasks=3)
    assert files.count() == files.distinct().count() == 107 and files.where("length = 1").count() == 100


def test_session_catalog(spark, scratch):
    loc = os.path.join(scratch, "lw_orders")
    spark.range(3).write.parquet(loc)
    spark.sql(f"CREATE TABLE lw_orders USING parquet LOCATION '{loc}'")
    spark.range(1).createOrReplaceTempView("lw_tmp_view")
    try:
        listing = {r["db"]: r["tables"] for r in session_catalog_listing(spark).collect()}
        assert "lw_orders" in listing["default"] and "lw_tmp_view" not in listing["default"]
        locs = session_table_locations(spark, "default").where(F.col("table_name") == "lw_orders")
        assert locs.first()["location"].endswith(loc)
    finally:
        spark.sql("DROP TABLE IF EXISTS lw_orders")
        spark.catalog.dropTempView("lw_tmp_view")


def test_session_size_inventory(spark, scratch):
    from lakewatch.plans.inventory import session_size_inventory
    loc = os.path.join(scratch, "lw_sized")
    _write(f"{loc}/p=1/part-0", "x" * 40)
    _write(f"{loc}/p=2/part-0", "y" * 60)
    spark.sql(f"CREATE TABLE lw_sized (v string) USING text LOCATION '{loc}'")
    try:
        inv = session_size_inventory(spark, os.path.join(scratch, "inventory"), ["default"])
        row = inv.where(F.col("table_name") == "lw_sized").first()
        assert row["location"].endswith(loc) and row["filesize"] == 100
    finally:
        spark.sql("DROP TABLE IF EXISTS lw_sized")
