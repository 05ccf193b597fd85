"""A Merkle manifest of a dataset: digests that prove each row's place in it.

Every row is a leaf. The leaves of a group form one tree, ``FANOUT`` nodes to a parent,
and the groups' roots form the tree above, whose root stands for the whole dataset.
A row's proof lists, level by level, the digests beside its own, so anyone can fold
a row up to the root and see whether it was changed.

Blocks of ``BLOCK`` neighbouring leaves are the units that work together. Each
builds its own subtree. Then blocks exchange roots in rounds, as in a butterfly
network: in a round, blocks whose numbers differ in one base-``FANOUT`` digit
swap what they hold, and each hashes the parent for itself. After
log(blocks) rounds every block knows all digests beside its ancestors, so
nothing has to travel back down. No step brings more than ``BLOCK`` rows of a group together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.session import at_most, new_run_dir

FANOUT = 16
#: Levels that a block builds by itself, and its leaves.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
#: One level of a proof: the digests before and after the row's own ancestor, as hex text.
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(columns: list[str | Column]) -> Column:
    """The SHA-256 of a row's values as hex text: each as its UTF-8 length, ``:`` and text, ``-`` for null."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def siblings_digest(proof: str | Column) -> Column:
    """The SHA-256 of all digests in a proof, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest and its proof lead to; another root than the dataset's means a changed row."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _numbered(spark: SparkSession, nodes: DataFrame, order: list[str], work: str) -> DataFrame:
    """``nodes`` with ``place`` in their ``tree`` (from 0, by ``order``) and the ``size`` of that tree.

    Rows are sorted across tasks and written; only counts per written part and tree
    are then summed up, so a tree may hold any share of the rows.
    """
    row = F.monotonically_increasing_id()  # ascends within a part
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select("*", F.spark_partition_id().alias("part"), row.alias("row")).write.parquet(work)
    written = spark.read.parquet(work)
    parts = written.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    if at_most(parts, 1_000_000):
        parts = F.broadcast(parts)
    return written.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _step(run: Column, own: Column) -> Column:
    """What stands before and after position ``own`` (from 0) in an array of digests."""
    left, right = F.slice(run, 1, own), F.slice(run, own + 2, FANOUT)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _digits() -> list[Column]:
    """A leaf's place within its block as base-FANOUT digits, the highest first."""
    return [(F.floor(F.col("place") / FANOUT**k) % FANOUT).cast("int") for k in reversed(range(BLOCK_LEVELS))]


def _block_roots(nodes: DataFrame) -> DataFrame:
    """``node``, the root of each block's own subtree, with ``tree``, ``block`` and the tree's number of ``blocks``."""
    keys = [f"digit{k}" for k in reversed(range(BLOCK_LEVELS))]
    own = nodes.select("tree", "block", "size", "node", *(d.alias(k) for d, k in zip(_digits(), keys))).repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        last = keys.pop()
        run = F.sort_array(F.collect_list(F.struct(last, "node")))
        own = own.groupBy("tree", "block", "size", *keys).agg(run.alias("run"))
        parent = F.sha2(F.array_join("run.node", ""), 256)
        own = own.withColumn("node", F.when(F.col("size") > FANOUT**level, parent).otherwise(F.col("run")[0]["node"])).drop("run")
    return own.select("tree", "block", F.ceil(F.col("size") / BLOCK).alias("blocks"), "node")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """``top``, the root of each block's tree, and ``above``, the proof from the block's root up to it."""
    held = 1  # blocks below a node of the present level
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    blocks = blocks.withColumn("above", F.array().cast(PROOF))
    while held < most:
        number, slot = F.floor(F.col("block") / held), F.col("block") % held
        # The last node may have fewer blocks than the others; they also answer for the missing ones.
        present = F.least(F.lit(held), F.col("blocks") - number * held)
        sent = blocks.withColumns({"number": number, "own": slot, "slot": F.explode(F.sequence(slot, F.lit(held - 1).cast("long"), present))})
        group = Window.partitionBy("tree", F.floor(F.col("number") / FANOUT), "slot")
        met = sent.withColumn("run", F.sort_array(F.collect_list(F.struct("number", "node")).over(group))["node"]).where("slot = own")
        goes_on = F.col("blocks") > held
        blocks = met.select(
            "tree", "block", "blocks",
            F.when(goes_on, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("node")).alias("node"),
            F.when(goes_on, F.concat("above", F.array(_step(F.col("run"), (F.col("number") % FANOUT).cast("int"))))).otherwise(F.col("above")).alias("above"))
        held *= FANOUT
    return blocks.select("tree", "block", F.col("node").alias("top"), "above")


def _climb(nodes: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Two tables: the blocks of numbered ``nodes`` with ``top`` and ``above``, and the
    nodes with their ``block`` and ``proof``, which ends at the block's root."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    _exchanged(_block_roots(nodes)).write.parquet(work)
    blocks = nodes.sparkSession.read.parquet(work)
    keys = [f"digit{k}" for k in reversed(range(BLOCK_LEVELS))]
    below = nodes.withColumns(dict(zip(keys, _digits()))).repartition("tree", "block").withColumn("proof", F.array().cast(PROOF)).withColumn("up", F.col("node"))
    for level in range(BLOCK_LEVELS):
        last, outer = keys[-1 - level], keys[: BLOCK_LEVELS - 1 - level]
        # One row of each child carries its digest to the others; all rows below then hash the parent.
        first = F.lit(True)
        for inner in keys[BLOCK_LEVELS - level :]:
            first &= F.col(inner) == 0
        run = F.collect_list(F.when(first, F.col("up"))).over(
            Window.partitionBy("tree", "block", *outer).orderBy(*keys[len(outer) :]).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        goes_on = F.col("size") > FANOUT**level
        below = below.withColumn("run", run).withColumns({
            "up": F.when(goes_on, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("up")),
            "proof": F.when(goes_on, F.concat("proof", F.array(_step(F.col("run"), F.col(last))))).otherwise(F.col("proof"))})
    return blocks, below.drop("run", "up", "size", "place", *keys)


def with_proofs(leaves: DataFrame, leaf: str, group: str, key: str) -> DataFrame:
    """``leaves`` with ``subroot`` (its group's root), ``root`` and ``proof`` (see ``PROOF``).

    ``leaf`` names the column of digests. In a group, leaves ascend by ``key``
    (nulls first), equal keys by digest; groups ascend by the UTF-8 bytes of their
    text, the null group first. A lone leaf is its group's root, and a lone group's root the
    dataset's. Repeated rows are leaves of their own, an empty table gives no rows,
    and columns with the names of new ones are replaced.
    """
    spark = leaves.sparkSession
    work = new_run_dir(spark, "merkle")
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*kept).alias("leaf_row"))
    blocks, below = _climb(_numbered(spark, rows, ["key", "node"], f"{work}/leaves"), f"{work}/blocks")
    groups = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node"))
    group_blocks, group_below = _climb(_numbered(spark, groups, ["group"], f"{work}/groups"), f"{work}/group-blocks")
    tops = group_below.join(group_blocks, ["tree", "block"]).select(F.col("group").alias("tree"), F.concat("proof", "above").alias("over"), F.col("top").alias("root"))
    upper = blocks.join(tops, "tree").select("tree", "block", F.col("top").alias("subroot"), "root", F.concat("above", "over").alias("upper"))
    return below.join(upper, ["tree", "block"]).select("leaf_row.*", "subroot", "root", F.concat("proof", "upper").alias("proof"))
