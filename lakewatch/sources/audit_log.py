"""Read raw audit-log files as text, one row per line with its file's path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A URI scheme and authority ("hdfs://nn1", "file:") in front of a path.
SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_audit_text(spark: SparkSession, paths, keep_scheme: bool = False) -> DataFrame:
    """``file_name, value`` for every line of the files under ``paths``.

    Folders are read recursively; ``file_name`` is the file's path without
    its scheme and authority (``/apps/hdfs_audit_log/20240301/x.log``) unless
    ``keep_scheme``.  Spark skips files whose name starts with ``_`` or ``.``.
    Filters on ``file_name`` (such as skipping unfinished ``tmp`` files) act
    on file metadata, so skipped files are never opened.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.option("recursiveFileLookup", "true").text(paths)
    path = F.col("_metadata.file_path")
    name = path if keep_scheme else F.regexp_replace(path, SCHEME_AUTHORITY, "")
    return df.select(name.alias("file_name"), "value")
