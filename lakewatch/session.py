"""Session-level helpers: shared work folders and checked broadcasts."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakewatch.functions.paths import segment_count


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the
    SparkContext's checkpoint directory.

    Every store or intermediate table a job writes without an explicit path
    goes below this folder, so that it survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach, for example an HDFS or object-store path")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` in the shared root."""
    return f"{shared_root(spark)}/lakewatch/{name}-{uuid.uuid4().hex[:12]}"


def fresh_dir(base: str) -> str:
    """A new, unique folder below ``base`` for one attempt of a job.

    Jobs write their intermediate tables into a fresh folder and never with
    ``overwrite``, so they cannot remove anything they did not create.
    """
    return f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, its lineage cut.

    For small tables that an iterative step (such as model training) reads
    many times: without it every pass would recompute the whole plan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/lakewatch/checkpoints")
    return df.checkpoint(eager=True)


#: Largest size of a join side that may be broadcast, as held in memory.
BROADCAST_BYTES = 256 << 20


def _held_bytes(df: DataFrame) -> F.Column:
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema
             if isinstance(f.dataType, StringType)]
    return F.coalesce(F.sum(sum(texts, F.lit(16 * len(df.columns)).cast("bigint"))), F.lit(0))


def at_most(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    One plain aggregate: every task counts its own rows.  Used before every
    broadcast whose size is not fixed by design.
    """
    rows, held = df.agg(F.count(F.lit(1)), _held_bytes(df)).first()
    return rows <= max_rows and held <= max_bytes


def key_side(df: DataFrame, key: str, max_rows: int, max_bytes: int = BROADCAST_BYTES
             ) -> tuple[bool, int, int]:
    """Whether ``df`` may be broadcast (as :func:`at_most`), and the fewest and most
    ``/``-separated segments of its ``key`` column (1 for no rows), in one aggregate."""
    depth = segment_count(key)
    rows, held, lo, hi = df.agg(F.count(F.lit(1)), _held_bytes(df), F.min(depth), F.max(depth)).first()
    return rows <= max_rows and held <= max_bytes, lo or 1, hi or 1


def observed_count(observation: Observation, rows: DataFrame) -> int:
    """The row count ``n`` that ``observation`` took while ``rows`` were written.

    With an empty input, adaptive execution can drop the plan that holds the
    observation; then ``rows`` are counted by themselves.
    """
    try:
        return int(observation.get["n"])
    except Py4JJavaError:
        return rows.count()


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (Hadoop) file system."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
