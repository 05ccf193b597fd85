"""What the ingest writes, and reports over several or no log directories."""

from __future__ import annotations

import glob

from lakewatch.jobs import audit, catalog
from lakewatch.jobs.common import tables
from lakewatch.plans.ingest import ingest_audit_lines
from lakewatch.session import new_run_dir


def test_files_follow_the_data_and_not_the_tasks(spark, small):
    lines = tables(spark, small).audit_lines.repartition(60)
    path = new_run_dir(spark, "ingest")
    result = ingest_audit_lines(lines, path, quarantine=False)
    files = glob.glob(f"{path.removeprefix('file:')}/**/part-*", recursive=True)
    assert len(files) <= 2 * len(result.dates)
    assert result.quarantine(spark).count() == 0
    assert result.outcome_counts["layout"] > 0


def test_no_directory_gives_no_rows(spark, small):
    nothing = audit.log_union(spark, small, directories=())
    assert nothing.count() == 0 and nothing.columns == audit.log_union(spark, small).columns


def test_valid_and_rejected_tables_are_both_read_back(spark, small):
    rows = catalog.catalog_validation(spark, small)
    assert rows.count() == catalog.catalog_scan(spark, small).count()
    assert 0 < rows.where("reject_reason is not null").count() < rows.count()
