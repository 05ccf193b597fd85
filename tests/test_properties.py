"""Properties that must hold whatever the data or the physical plan."""

from __future__ import annotations

import os

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from lakewatch.functions import paths
from lakewatch.jobs import usage as usage_jobs
from lakewatch.jobs.common import events, kept, snapshots, tables
from lakewatch.operators import attribution as attr
from lakewatch.operators import storage as stg
from lakewatch.operators import usage as us
from tests.helpers import spark_rows


def _same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b)
    assert ca == cb
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


def test_salted_counts_equal_plain_counts(spark, small):
    plain = usage_jobs.table_access_counts(spark, small)
    for seed in (1, 2):
        salted = us.salted_access_counts(usage_jobs.attribute_segment(spark, small),
                                         seed=seed).select(*plain.columns)
        _same(plain, salted)
    assert salted.where(F.col("cmd").startswith("open_")).count() == 0


def test_shuffle_plans_equal_broadcast_plans(spark, odd):
    t = tables(spark, odd)
    ev, snap = events(t), snapshots(t)
    _same(attr.segment_access_counts(ev, snap, max_broadcast_rows=0),
          attr.segment_access_counts(ev, snap))
    _same(attr.attribute_segment(ev, snap, max_broadcast_rows=0),
          attr.attribute_segment(ev, snap))
    day = snap.where(F.col("date") == "2024-03-29")
    _same(attr.attribute_contains(ev, day, max_broadcast_rows=0),
          attr.attribute_contains(ev, day))
    k = kept(t)
    from lakewatch.operators import catalog as cat
    _same(cat.nested_location_pairs(k, 0), cat.nested_location_pairs(k))
    existence = stg.location_existence(k, stg.location_sizes(k.select("location").distinct(),
                                                             t.fs_files))
    _same(us.idle_tables(existence, ev, max_broadcast_rows=0), us.idle_tables(existence, ev))
    _same(us.unattributed_paths(ev, k, max_broadcast_rows=0), us.unattributed_paths(ev, k))
    locs = k.select("location").distinct()
    _same(stg.location_sizes(locs, t.fs_files, 0), stg.location_sizes(locs, t.fs_files))
    _same(stg.file_inventory(k, t.fs_files, 0), stg.file_inventory(k, t.fs_files))
    _same(stg.partition_sizes(k, t.fs_files, 0), stg.partition_sizes(k, t.fs_files))
    _same(stg.orphan_storage(k, t.fs_files, "hdfs://nn1", 0),
          stg.orphan_storage(k, t.fs_files, "hdfs://nn1"))


def test_counts_do_not_depend_on_file_split(spark, small):
    t = tables(spark, small)
    lines = t.audit_lines
    # Move every finished line into one file of its directory.
    merged = lines.withColumn("file_name", F.when(
        F.col("file_name").endswith("tmp"), F.col("file_name")).otherwise(
        F.regexp_replace("file_name", r"/[^/]*$", "/merged.log")))
    from lakewatch.operators.audit import command_filter
    a = us.table_access_counts(command_filter(lines), snapshots(t))
    b = us.table_access_counts(command_filter(merged), snapshots(t))
    _same(a, b)


def test_usage_is_unique_on_its_key(spark, small):
    counts = usage_jobs.table_access_counts(spark, small)
    assert counts.groupBy("date", "db", "table_name", "cmd").count().where("count > 1").count() == 0


segment = st.text(alphabet="ab_=.", min_size=0, max_size=3)
path = st.lists(segment, min_size=1, max_size=5).map("/".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(path, min_size=1, max_size=6), st.lists(path, min_size=1, max_size=6))
def test_prefix_join_equals_startswith(spark, event_paths, keys):
    ev = spark.createDataFrame([(p,) for p in event_paths], "path string")
    ks = spark.createDataFrame([(k,) for k in set(keys)], "key string")
    joined = paths.explode_prefixes(ev, "path", "key").join(ks, "key").select("path", "key")
    got = sorted((r["path"], r["key"]) for r in joined.collect())
    want = sorted((p, k) for p in event_paths for k in set(keys)
                  if p == k or p.startswith(k + "/"))
    assert got == want


def test_prefixes_of_an_absolute_path(spark):
    df = spark.createDataFrame([("/w/a/b",), ("x",), ("",)], "path string")
    got = sorted(r["prefix"] for r in paths.explode_prefixes(df, "path").collect())
    assert got == sorted(["", "/w", "/w/a", "/w/a/b", "x", ""])


def test_environment_names_data_folder():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


piece = st.sampled_from(["a", "a_b", "src=", "/", "x", "=", ""])
text = st.lists(piece, min_size=0, max_size=6).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(text, min_size=1, max_size=5), st.lists(text, min_size=1, max_size=5),
       st.booleans())
def test_substring_rule_equals_brute_force(spark, event_paths, keys, prefixed):
    import datetime as dt
    day = dt.date(2024, 1, 1)
    srcs = sorted({("src=" + k) if prefixed else k for k in keys})
    ev = spark.createDataFrame([(day, "open", p) for p in event_paths],
                               "date date, cmd string, path string")
    snap = spark.createDataFrame([(day, "d", f"t{i}", f"loc{i}", s) for i, s in enumerate(srcs)],
                                 "date date, db string, table_name string, location string, src string")
    got = sorted((r["path"], r["table_name"]) for r in attr.attribute_contains(ev, snap).collect())
    want = sorted((p, f"t{i}") for p in event_paths for i, s in enumerate(srcs)
                  if s in "src=" + p)
    assert got == want
