"""Streaming jobs run to completion over an exported tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.jobs.common import AUDIT_CTES, SETTINGS, SNAP_CTE, log_key, snapshots, tables, under
from lakewatch.session import new_run_dir
from lakewatch.streaming import audit_stream as stream


def streaming_audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the audit lines into typed events; the same rows as the batch ingest."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "streaming_audit_events")
    lines = stream.audit_line_stream(spark, t.path("audit_lines"))
    stream.start_event_ingest(lines, f"{work}/out", f"{work}/checkpoint",
                              SETTINGS).awaitTermination()
    return stream.read_events(spark, f"{work}/out")


STREAMING_AUDIT_EVENTS_SQL = f"""WITH {AUDIT_CTES}
SELECT date, cmd, path FROM events WHERE date IS NOT NULL"""


def streaming_table_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-table access counts as audit lines stream in."""
    t = tables(spark, tables_dir)
    work = new_run_dir(spark, "streaming_table_access_counts")
    lines = stream.audit_line_stream(spark, t.path("audit_lines"))
    q = stream.start_access_counts(lines, snapshots(t), f"{work}/out", f"{work}/checkpoint",
                                   SETTINGS)
    q.awaitTermination()
    return stream.read_access_counts(spark, f"{work}/out")


STREAMING_TABLE_ACCESS_COUNTS_SQL = f"""WITH {AUDIT_CTES},
{SNAP_CTE}
SELECT e.date, s.db, s.table_name, e.cmd, COUNT(*) AS cmdcount
FROM events e JOIN snap s ON e.date = s.date
WHERE {under('e.path', log_key('s.location'))}
GROUP BY e.date, s.db, s.table_name, e.cmd"""
