"""Approximate and statistical reports, checked against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lakewatch.jobs import audit as audit_jobs
from lakewatch.jobs import storage as storage_jobs
from lakewatch.jobs import usage as usage_jobs
from lakewatch.jobs.common import events, tables

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_paths_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    approx = usage_jobs.approx_distinct_paths_per_table(spark, d)
    exact = (usage_jobs.attribute_segment(spark, d).groupBy("date", "db", "table_name")
             .agg(F.count_distinct("path").alias("exact")))
    rows = approx.join(exact, ["date", "db", "table_name"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["approx_paths"] is not None and r["exact"] is not None
        if r["exact"] <= 10:
            assert r["approx_paths"] == r["exact"]
        else:
            assert abs(r["approx_paths"] - r["exact"]) <= 0.05 * r["exact"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_size_quantiles_rank_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    q = {r["db"]: r for r in storage_jobs.approx_table_size_quantiles(spark, d).collect()}
    sizes = {}
    for r in storage_jobs.location_existence(spark, d).where("filesize IS NOT NULL").collect():
        sizes.setdefault(r["db"], []).append(r["filesize"])
    assert set(q) == set(sizes)
    for db, values in sizes.items():
        values.sort()
        n = len(values)
        assert q[db]["n_tables"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q[db][col]]
            assert ranks, (db, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    opens = events(tables(spark, d)).where(F.col("cmd") == "open")
    n = opens.count()
    exact = {r["path"]: r["count"] for r in opens.groupBy("path").count().collect()}
    got = {r["path"]: r["est_count"] for r in audit_jobs.approx_heavy_hitter_paths(spark, d).collect()}
    for path, c in exact.items():
        if c >= 0.01 * n:
            assert path in got
        if c < 0.005 * n:
            assert path not in got
    for path, est in got.items():
        assert abs(est - exact[path]) <= 0.001 * n


def test_sampled_command_mix(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    mix = {r["cmd"]: r for r in audit_jobs.sampled_command_mix(spark, d).collect()}
    assert math.isclose(sum(r["share"] for r in mix.values()), 1.0, rel_tol=1e-9)
    actual = {r["cmd"]: r["count"] for r in events(tables(spark, d)).groupBy("cmd").count().collect()}
    total = sum(actual.values())
    for cmd, r in mix.items():
        true_share = actual[cmd] / total
        assert abs(r["share"] - true_share) <= 5 * r["share_stderr"] + 1e-3


def test_access_clusters_cover_every_counted_table(spark, small):
    clusters = usage_jobs.table_access_clusters(spark, small)
    counted = usage_jobs.table_access_counts(spark, small).select("db", "table_name").distinct()
    assert clusters.count() == counted.count()
    assert {r["profile"] for r in clusters.collect()} <= {"read-mostly", "write-heavy", "churn"}
    row = clusters.first()
    assert math.isclose(row["read_share"] + row["write_share"] + row["churn_share"], 1.0)
