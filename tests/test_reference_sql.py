"""Every job with a reference query gives the same rows as its DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from lakewatch.jobs import audit, catalog, daily, history, partitions, storage, streaming, usage
from tests.helpers import compare, duck

MODULES = [catalog, audit, storage, usage, history, daily, partitions, streaming]


def _cases():
    for mod in MODULES:
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=f"{mod.__name__.split('.')[-1]}.{name}")


CASES = list(_cases())


def test_cases_found():
    assert len(CASES) >= 60


@pytest.mark.parametrize("fn,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, fn, sql):
    tables_dir = os.path.join(data_root, folder)
    problems = compare(fn(spark, tables_dir), duck(tables_dir), sql)
    assert not problems, problems
