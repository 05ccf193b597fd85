"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.components import connected_components
from lakewatch.llm.texts import map_texts, raw_bytes, words
from lakewatch.session import checkpointed

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Fingerprints of a block that one task compares with each other.
COMPARED = 2048


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the 64-bit SimHash of each whole text.

    Features are runs of ``shingle`` consecutive words (A-Z in lower case, joined by one
    blank), each as often as it occurs, hashed with XXH64 (seed 42). A text with fewer
    words is one feature; one without words, or null, has fingerprint 0.
    """

    def make():
        from xxhash import xxh64_digest

        def compute(texts: pa.Array) -> list:
            data, offsets = raw_bytes(texts)
            starts, ends, counts = words(data, offsets)
            # The same text with one blank after each word.
            sizes = ends - starts + 1
            at = np.cumsum(sizes) - sizes
            plain = np.full(int(sizes.sum()), 32, np.uint8)
            inside = np.ones(len(plain), bool)
            inside[at + sizes - 1] = False
            mask = np.zeros(len(data) + 1, np.int8)
            mask[starts] += 1
            np.subtract.at(mask, ends, 1)
            plain[inside] = LOWER[data[np.cumsum(mask[:-1], dtype=np.int8) > 0]]
            plain = plain.tobytes()
            features = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
            before = np.cumsum(features) - features
            first = np.arange(int(features.sum())) + np.repeat(np.cumsum(counts) - counts - before, features)
            last = first + np.repeat(np.minimum(counts, shingle), features) - 1
            spans = zip(at[first].tolist(), (at[last] + sizes[last] - 1).tolist())
            hashes = b"".join([xxh64_digest(plain[a:b], 42) for a, b in spans])
            result = np.zeros((len(counts), 64), bool)
            if hashes:
                bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
                some = features > 0
                result[some] = 2 * np.add.reduceat(bits, before[some], axis=0, dtype=np.int32) > features[some, None]
            return [np.packbits(result, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)]

        return compute

    return map_texts(docs, T.StructType().add("fingerprint", "long"), make, text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split(bits: list[int], parts: int) -> list[int]:
    """``bits`` (places) in ``parts`` masks of nearly equal size."""
    return [sum(1 << b for b in bits[len(bits) * i // parts : len(bits) * (i + 1) // parts]) for i in range(parts)]


def _masks(n: int, max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints with at most ``max_bits`` differing bits agree on one of them.

    The more fingerprints there are, the more bits a mask has, so that chance agreements stay few.
    """
    for parts in range(max_bits + 1, 65):
        chosen = parts - max_bits
        if n * comb(parts, chosen) <= 1 << (64 * chosen // parts):
            break
    return [sum(c) for c in combinations(_split(list(range(64)), parts), chosen)]


def _linked(max_bits: int):
    """For each list of fingerprints, links that join those within ``max_bits`` of each other, directly or by steps."""

    def run(batches):
        for batch in batches:
            a, b = [], []
            for values in batch.column("members"):
                x = np.sort(np.array(values.as_py(), np.int64))
                bits = x.view(np.uint64)  # of signed numbers numpy counts the bits of the absolute value
                near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
                label, before = np.arange(len(x)), None
                while before is None or (label != before).any():
                    before, label = label, np.where(near, label[None, :], len(x)).min(axis=1)
                own = label != np.arange(len(x))
                a.append(x[own])
                b.append(x[label[own]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (a, b)], ["a", "b"])

    return run


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links between the distinct values of ``fingerprint`` that join all those within ``max_bits`` bits.

    Pigeonhole blocks: fingerprints that agree on one of several masks meet in a
    block and are compared there. A block with over 2048 members is split by
    masks with more bits, as often as needed; at the end 2048 values or fewer are
    possible in a block. Dense groups are joined by a star, not by all their pairs.
    """
    spark = prints.sparkSession
    prints = prints.select("fingerprint").distinct()
    level = {0: _masks(prints.count(), max_bits)}
    rows = prints.withColumn("mask", F.lit(0).cast("long"))
    found = None
    while level:
        finer = spark.createDataFrame([(_signed(m), _signed(f)) for m, fs in level.items() for f in fs], "mask long, finer long")
        rows = rows.join(F.broadcast(finer), "mask").select("fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("value"))
        sizes = rows.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
        rows = checkpointed(rows.join(sizes, ["mask", "value"]))
        blocks = rows.where(F.col("size") <= COMPARED).groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("members"))
        new = blocks.select("members").mapInArrow(_linked(max_bits), "a long, b long")
        found = new if found is None else found.unionByName(new)
        rows = rows.where(F.col("size") > COMPARED).select("fingerprint", "mask")
        large = [r.mask % (1 << 64) for r in rows.select("mask").distinct().collect()]
        level = {m: [m | part for part in _split([b for b in range(64) if not m >> b & 1], max_bits + 1)] for m in large}
    return found.distinct()


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of their group of near-duplicates.

    Rows that share a key are one document and stay or go together. Of a group whose rows all lack a
    key, one row stays. All columns stay as they are.
    """
    groups = near_duplicates(docs, shingle, max_bits, key, text)
    kept = docs.join(groups.where(F.col(key) == F.col("component_id")).select(key).distinct(), key, "left_semi").select(*docs.columns)
    lost = docs.where(F.col(key).isNull())
    if lost.isEmpty():
        return kept
    alone = groups.where(F.col("component_id").isNull()).select("fingerprint", "group").distinct()
    lost = fingerprints(lost.select(F.struct(*docs.columns).alias("row"), text), shingle, text).join(alone, "fingerprint")
    return kept.unionByName(lost.dropDuplicates(["group"]).select("row.*"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key``, ``fingerprint``, ``component_id`` and ``group`` (a fingerprint that all its members name).

    Fingerprints that differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest key reachable over links, the document's own included. Equal
    fingerprints (texts without words have 0) are one node however many rows have
    them. Rows with null or repeated keys are documents like any other; null is
    never the smallest key unless a group has no other.
    """
    prints = checkpointed(fingerprints(docs.select(key, text), shingle, text).select(key, "fingerprint"))
    joined = connected_components(links(prints, max_bits))
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    nodes = nodes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(nodes.join(least, "component").select("fingerprint", "component_id", F.col("component").alias("group")), "fingerprint").select(key, "fingerprint", "component_id", "group")
