"""lakewatch: warehouse storage and usage analytics on Spark.

For every table of a Hive-style warehouse and every day, lakewatch reports how
many bytes the table holds and how often its files were opened, created,
appended to, deleted, renamed or had directories made.  It joins the metastore
catalog, a listing of the distributed file system and the file system audit
log, and stores daily snapshots and usage counts.

Layout:

* ``sources``   -- readers and writers: metastore relations, audit-log text,
  file listings, catalog listings, the snapshot and usage stores.
* ``functions`` -- column expressions: audit-line tokens, path keys and
  ancestors, DDL locations, snapshot dates.
* ``operators`` -- DataFrame -> DataFrame steps: catalog, storage sizes,
  audit parsing, attribution of events to tables, counts and reports.
* ``plans``     -- end-to-end batch jobs: the daily snapshot and usage job,
  its remote-cluster variant, reruns, backfills, ingest and inventory.
* ``streaming`` -- Structured Streaming versions of ingest and counting.
* ``jobs``      -- ready-made reports over an exported tables folder, each a
  function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
