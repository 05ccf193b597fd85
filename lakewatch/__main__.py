"""Command line: run a report or the daily job.

    spark-submit --py-files lakewatch.zip -m lakewatch report idle_tables \\
        hdfs:///exports/warehouse --out hdfs:///reports/idle_tables

    spark-submit ... -m lakewatch daily --tables hdfs:///exports/warehouse \\
        --log-files hdfs:///apps/hdfs_audit_log/20240330 --run-date 2024-03-31 \\
        --snapshots hdfs:///lakewatch/snapshots --usage hdfs:///lakewatch/usage \\
        --work hdfs:///lakewatch/runs

``report`` runs one of the ready-made reports of :mod:`lakewatch.jobs` over
an export folder and writes its rows as Parquet.  ``daily`` runs the daily
snapshot and usage job against persistent stores, with the log read from text files
(``--log-files``) or from the export's ``audit_lines`` (``--log-dir``); ``--remote`` sizes on the
remote cluster instead, and ``--replace`` names dates whose stored usage a
rerun replaces.  Both exit non-zero on any failure.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from lakewatch.jobs import audit, catalog, daily, history, storage, streaming, usage

MODULES = (catalog, audit, storage, usage, history, daily, streaming)


def reports() -> dict:
    """Every ``(spark, tables_dir)`` report function, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if not inspect.isfunction(fn) or fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakewatch", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="run one report over an export folder")
    r.add_argument("name", help="report name; 'list' prints them")
    r.add_argument("tables", nargs="?", help="export folder with <relation>.parquet files")
    r.add_argument("--out", help="write the rows here as Parquet (else print 20 rows)")
    d = sub.add_parser("daily", help="run the daily snapshot and usage job")
    d.add_argument("--tables", required=True, help="export folder with the input relations")
    log = d.add_mutually_exclusive_group(required=True)
    log.add_argument("--log-files", help="directory with the day's audit log as text files")
    log.add_argument("--log-dir", help="the day's directory among the export's audit_lines")
    d.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    d.add_argument("--lag-days", type=int,
                   help="days from the snapshot to the run date (default: 1, with --remote 2)")
    d.add_argument("--snapshots", required=True, help="snapshot store folder")
    d.add_argument("--usage", required=True, help="usage store folder")
    d.add_argument("--work", required=True, help="folder for this run's intermediate tables")
    d.add_argument("--remote", action="store_true", help="size on the remote cluster")
    d.add_argument("--replace", nargs="*", type=dt.date.fromisoformat, default=None,
                   help="dates whose stored usage this run replaces")
    d.add_argument("--with-history", action="store_true",
                   help="read the export's text snapshot_store as older history")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "report" and args.name == "list":
        print("\n".join(sorted(reports())))
        return 0

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"lakewatch-{args.command}").getOrCreate()

    if args.command == "report":
        fn = reports().get(args.name)
        if fn is None or not args.tables:
            print(f"unknown report or missing tables folder: {args.name}", file=sys.stderr)
            return 2
        df = fn(spark, args.tables)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0

    from lakewatch.jobs.common import SETTINGS, snapshot_history
    from lakewatch.plans import daily as plan
    from lakewatch.sources.audit_log import read_audit_text
    from lakewatch.sources.store import SnapshotStore, UsageStore
    from lakewatch.sources.tables import WarehouseTables

    t = WarehouseTables(spark, args.tables)
    history = snapshot_history(t) if args.with_history else None
    lines = read_audit_text(spark, args.log_files) if args.log_files else t.audit_lines
    result = plan.daily_table_usage(
        spark, plan.MetastoreInputs.from_tables(t), t.fs_files, lines, args.log_dir,
        SnapshotStore(spark, args.snapshots, history), UsageStore(spark, args.usage),
        args.run_date, args.work, args.lag_days or (2 if args.remote else 1), SETTINGS, args.remote, args.replace)
    print(f"date={result.date} inserted={result.inserted} metrics={result.metrics} "
          f"dropped={result.dropped}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
