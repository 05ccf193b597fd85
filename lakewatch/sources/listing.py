"""List a live file system into the listing table the sizing operators read.

Directories are listed level by level: each round spreads the directories found by
the last one over Spark tasks, so one huge root never lands in a single task, and
writes what it finds in pieces of bounded size. A lost task only lists
its own directories again. Tasks use ``pyarrow.fs`` (local files, HDFS through
libhdfs, object stores), so hidden files and empty files are seen: Spark's own
``binaryFile`` source skips names starting with ``_`` or ``.``.

A missing root yields no rows (its size is then NULL); any other listing
error fails the job rather than giving a partial sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions import paths
from lakewatch.operators.storage import outside_of
from lakewatch.session import new_run_dir

LISTING_SCHEMA = "path string, is_dir boolean, length bigint"
#: Entries that a task hands over at once.
PIECE = 10_000


_URI = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):(//[^/]*)?(/.*)?$")


def _split_uri(uri: str) -> tuple[str, str]:
    """``(prefix, path)``: ``hdfs://nn1/w`` gives ``("hdfs://nn1", "/w")``,
    ``file:/w`` gives ``("file:", "/w")`` and a plain ``/w`` gives ``("", "/w")``."""
    m = _URI.match(uri)
    if not m:
        return "", uri
    scheme, authority, path = m.group(1), m.group(2) or "", m.group(3) or "/"
    return f"{scheme}:{authority}", path


def _fs_for(uri: str):
    from pyarrow import fs as pafs
    m = _URI.match(uri)
    if m and m.group(1).lower() != "file":
        filesystem, _ = pafs.FileSystem.from_uri(uri)
        return filesystem
    return pafs.LocalFileSystem()


def _rows(prefix: str, infos: list) -> pd.DataFrame:
    from pyarrow import fs as pafs
    dirs = [i.type == pafs.FileType.Directory for i in infos]
    return pd.DataFrame({"path": [prefix + i.path for i in infos], "is_dir": dirs,
                         "length": [0 if d else int(i.size or 0) for i, d in zip(infos, dirs)]})


def _existing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The given paths themselves, without missing ones."""
    from pyarrow import fs as pafs
    for batch in batches:
        for uri in batch["path"]:
            prefix, path = _split_uri(uri)
            info = _fs_for(uri).get_file_info(path)
            if info.type != pafs.FileType.NotFound:
                yield _rows(prefix, [info])


def _children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies directly in the given directories; one that went away meanwhile is empty."""
    from pyarrow import fs as pafs
    for batch in batches:
        for uri in batch["path"]:
            prefix, path = _split_uri(uri)
            infos = _fs_for(uri).get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True))
            for start in range(0, len(infos), PIECE):
                yield _rows(prefix, infos[start:start + PIECE])


def list_file_system(spark: SparkSession, roots: DataFrame | list[str],
                     tasks: int | None = None) -> DataFrame:
    """``path, is_dir, length`` of every entry at or below the ``roots``.

    ``roots`` is a list of URIs or paths, or a DataFrame with a ``root``
    column (for example the distinct locations of the catalog).  Paths keep
    the scheme and authority of their root.  Entries reached from two nested
    roots appear once: only the outermost roots are listed.
    """
    if isinstance(roots, list):
        roots = spark.createDataFrame([(r,) for r in roots], "root string")
    n = tasks or spark.sparkContext.defaultParallelism
    work = new_run_dir(spark, "listing")
    named = roots.where("root IS NOT NULL").select(F.when(F.col("root").rlike("^/+$"), "/").otherwise(
        paths.strip_trailing_slashes("root")).alias("root")).distinct()
    parents = named.select("root", F.regexp_replace("root", "/[^/]*$", "").alias("path"))
    outermost = outside_of(parents, named.select(F.col("root").alias("key"))).select(F.col("root").alias("path"))
    level, found = 0, outermost.repartition(n).mapInPandas(_existing, LISTING_SCHEMA)
    while True:
        found.write.parquet(f"{work}/level={level}")
        folders = spark.read.schema(LISTING_SCHEMA).parquet(f"{work}/level={level}").where("is_dir").select("path")
        if folders.isEmpty():
            return spark.read.schema(LISTING_SCHEMA).parquet(work).select("path", "is_dir", "length")
        level, found = level + 1, folders.repartition(n).mapInPandas(_children, LISTING_SCHEMA)
