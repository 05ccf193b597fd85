"""Connected components of a graph given as links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.session import checkpointed


def _min_of_neighbours(links: DataFrame) -> DataFrame:
    """Links (node, other) with the smallest of the node and its neighbours as ``least``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links``.

    ``links`` has two integer columns, in either order; repeated links and links to
    itself do no harm, null ends are ignored. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest (the "large star" and "small
    star" steps), until all that is left is a star for each component; that takes
    about log(nodes) squared rounds. Every round is checkpointed.
    """
    a, b = links.columns
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _min_of_neighbours(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.where("node != other").distinct()
        small = _min_of_neighbours(large)
        hung = small.select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = small.select("node", F.col("least").alias("other"))
        links = checkpointed(hung.unionByName(own).where("node != other").distinct())
        now = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "other")).alias("digest")).first()
        if now == state:
            break
        state = now
    return links.select("node", F.col("other").alias("component")).unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
