"""The audit-line parser on lines that bend the format.  All lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from lakewatch.operators.audit import audit_parse, audit_token_layouts, duplicate_log_lines
from tests.builders import audit_line, lines

F_ = "/logs/20240301/x.log"


def parse(spark, values):
    rows = audit_parse(lines(spark, [(F_, v) for v in values])).collect()
    return [(r["n_tokens"], r["date"], r["cmd"], r["path"]) for r in rows]


def test_layouts(spark):
    got = parse(spark, [audit_line("open", "/a/b"), audit_line("mkdirs", "/a", proxy=True)])
    assert got == [(13, dt.date(2024, 1, 1), "open", "/a/b"),
                   (16, dt.date(2024, 1, 1), "mkdirs", "/a")]


def test_trailing_blank_and_tab_are_dropped(spark):
    assert parse(spark, [audit_line("open", "/a", tail=" \t")])[0][0] == 13


def test_extra_field_is_another_layout(spark):
    got = parse(spark, [audit_line("open", "/a", tail="\tcallerContext=job_1")])
    assert got == [(14, None, None, None)]


def test_space_in_path_is_another_layout(spark):
    assert parse(spark, [audit_line("open", "/a b/c")])[0] == (14, None, None, None)


def test_other_date_format_gives_null_date(spark):
    got = parse(spark, [audit_line("open", "/a", date="2024/03/01")])
    assert got == [(13, None, "open", "/a")]


def test_impossible_date_gives_null(spark):
    assert parse(spark, [audit_line("open", "/a", date="2024-02-30")])[0][1] is None


def test_empty_and_blank_lines(spark):
    got = parse(spark, ["", "   ", "\tat org.example.Foo.bar(Foo.java:1)"])
    # A stack-trace line starts with a tab, which becomes an empty first token.
    assert [g[0] for g in got] == [1, 1, 3]
    assert all(g[1:] == (None, None, None) for g in got)


def test_missing_prefixes_give_null(spark):
    line = audit_line("open", "/a").replace("cmd=open", "command=open").replace("src=/a", "/a")
    assert parse(spark, [line]) == [(13, dt.date(2024, 1, 1), None, None)]


def test_inner_empty_tokens_count(spark):
    line = audit_line("open", "/a").replace("INFO", "INFO ")
    assert parse(spark, [line])[0][0] == 14


def test_token_layouts(spark):
    df = lines(spark, [(F_, audit_line("open", "/a")), (F_, audit_line("open", "/a")), (F_, "")])
    got = {r["n_tokens"]: r["n_lines"] for r in audit_token_layouts(df).collect()}
    assert got == {13: 2, 1: 1}


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_repeated_lines_are_found_without_grouping_all_text(spark, broadcast_rows):
    once = [("a.log", f"line {i}") for i in range(20)]
    log = lines(spark, [*once, ("a.log", ""), ("a.log", ""), ("a.log", "line 3"), ("b.log", "line 4"), ("b.log", "line 5")])
    found = duplicate_log_lines(log, broadcast_rows)
    assert {tuple(r) for r in found.collect()} == {("a.log", "", 2), ("a.log", "line 3", 2)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
