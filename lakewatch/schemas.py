"""Fixed schemas of the inputs, intermediate tables and outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, D = StringType(), LongType(), BooleanType(), DateType()

# Metastore relations (the DBS, TBLS, SDS and SERDES tables of a Hive metastore).
META_DBS = _schema(("db_id", L), ("name", S), ("db_location_uri", S), ("owner_name", S),
                   ("owner_type", S), ("description", S))
META_TBLS = _schema(("tbl_id", L), ("create_time", L), ("db_id", L), ("last_access_time", L),
                    ("owner", S), ("retention", IntegerType()), ("sd_id", L), ("tbl_name", S),
                    ("tbl_type", S), ("view_original_text", S))
META_SDS = _schema(("sd_id", L), ("cd_id", L), ("input_format", S), ("output_format", S),
                   ("is_compressed", B), ("location", S), ("num_buckets", IntegerType()),
                   ("serde_id", L))
META_SERDES = _schema(("serde_id", L), ("name", S), ("slib", S))

# A listing of the distributed file system, one row per file or directory.
FS_FILES = _schema(("path", S), ("is_dir", B), ("length", L), ("replication", ShortType()),
                   ("modification_time", TimestampType()), ("owner", S), ("permission", S))

# The same for past days: one row per path and day on which it existed.
FS_LISTINGS = _schema(("listing_date", D), ("path", S), ("is_dir", B), ("length", L))

# Registered partitions (PARTITIONS joined to their storage descriptors).
META_PARTITIONS = _schema(("part_id", L), ("tbl_id", L), ("part_name", S), ("create_time", L), ("location", S))

# Raw audit-log text, one row per line with the full path of its log file.
AUDIT_LINES = _schema(("file_name", S), ("value", S))

# The same as shipped in pieces: a line can come again under a higher delivery_id.
LOG_DELIVERIES = _schema(("file_name", S), ("line_no", L), ("delivery_id", L), ("value", S))

# Exported create statements and per-database table lists of the SQL catalog.
TABLE_DDL = _schema(("db", S), ("table_name", S), ("ddl", S))
CATALOG_LISTING = _schema(("db", S), ("tables", ArrayType(StringType())))

# Snapshot rows as a text result store keeps them: every column is a string.
SNAPSHOT_TEXT = _schema(*[(c, S) for c in (
    "date", "db", "table_name", "sd_id", "tbl_type", "create_time", "location", "slib",
    "filesize", "write_count", "read_count", "src")])

# Typed forms used inside lakewatch.
CATALOG_COLUMNS = ["db", "table_name", "sd_id", "tbl_type", "create_time", "location", "slib"]
SNAPSHOT = _schema(("date", D), ("db", S), ("table_name", S), ("sd_id", L), ("tbl_type", S),
                   ("create_time", L), ("location", S), ("slib", S), ("filesize", L),
                   ("write_count", L), ("read_count", L), ("src", S))
SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()
SNAPSHOT_KEY = ["date", "db", "table_name"]
EVENTS = _schema(("date", D), ("cmd", S), ("path", S))
USAGE = _schema(("date", D), ("db", S), ("table_name", S), ("location", S), ("cmd", S),
                ("cmdcount", L), ("filesize", L))
USAGE_COLUMNS = USAGE.fieldNames()
USAGE_KEY = ["date", "db", "table_name", "cmd"]

# Stored lines of a delivered log; ``value`` is kept for lines that are no events.
LINE_VERSIONS = _schema(("file_name", S), ("line_no", L), ("delivery_id", L), ("outcome", S), ("cmd", S),
                        ("path", S), ("value", S), ("log_day", D), ("date", D))

INPUT_SCHEMAS = {
    "meta_dbs": META_DBS,
    "meta_tbls": META_TBLS,
    "meta_sds": META_SDS,
    "meta_serdes": META_SERDES,
    "fs_files": FS_FILES,
    "fs_listings": FS_LISTINGS,
    "meta_partitions": META_PARTITIONS,
    "audit_lines": AUDIT_LINES,
    "log_deliveries": LOG_DELIVERIES,
    "table_ddl": TABLE_DDL,
    "catalog_listing": CATALOG_LISTING,
    "snapshot_store": SNAPSHOT_TEXT,
}
