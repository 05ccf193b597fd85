"""Phrases whose words belong together, by counts from a weighted de Bruijn graph.

Texts are cut at punctuation into pieces and these into words. Each word opens one
gram: the ``LONGEST`` words from it on, or what is left of its piece. Whole grams are
the edges of the graph, between nodes that overlap in all but one word; the
shorter ones correct for the ends of pieces. A shorter phrase
occurs as often as grams flow out of it, plus the pieces that end with it.

Most neighbouring words of a corpus meet a few times only, so no frequent phrase
holds them both. Such pairs end a piece as well, which leaves few distinct grams to
shuffle. Frequent pairs are marked in a table of fixed size; pairs that share a mark
cost work, never counts.

Among frequent edges, chains without a branch are compacted into paths: fixed
wordings longer than any counted phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.pieces import span_hashes
from lakewatch.llm.texts import raw_bytes, release_memory, slices
from lakewatch.session import checkpointed, new_run_dir

#: Words of an edge, and so of the longest phrase.
LONGEST = 4
#: Where pieces end.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
#: The table of frequent pairs has two to this power bits (16 MB).
PAIR_BITS = 27
#: Bytes of text whose grams are counted together before they are shuffled.
SLICE_BYTES = 1 << 21
#: Words whose grams are copied at a time; the places of all their bytes are held meanwhile, eight times the text.
COPIED_WORDS = 1 << 14


def words_from(gram: str | Column, first: int | Column, last: int | Column) -> Column:
    """The words of a gram from the ``first`` to the ``last`` one, counted from 1."""
    return F.array_join(F.slice(F.split(gram, " "), first, last - first + 1), " ")


class Words:
    """The words of some texts in a row, in lower case (A to Z), each followed by one blank in ``data``."""

    def __init__(self, part: pa.RecordBatch):
        text = pc.binary_join_element_wise(pc.fill_null(part.column("text"), ""), "", "\n")
        data, offsets = raw_bytes(text)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        ends_piece = np.isin(data, np.frombuffer(PIECE_ENDS.encode(), np.uint8))
        inside = ~(ends_piece | (data == 32) | (data == 9))
        before = np.concatenate([[False], inside[:-1]])
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
        piece = np.cumsum(ends_piece)[starts]
        #: Whether the next word stands in the same piece.
        self.neighbours = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        self.row = np.searchsorted(offsets, starts, side="right") - 1
        hashes = span_hashes(data, starts, ends)
        seeds = part.column("seed").to_numpy().view(np.uint64)[self.row]
        pairs = (hashes ^ seeds) * np.uint64(0x9E3779B97F4A7C15) + np.append(hashes[1:], [np.uint64(0)])[: len(hashes)]
        pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        #: A 64-bit hash of each word, its successor and its group.
        self.pairs = pairs ^ (pairs >> np.uint64(32))
        data[ends], inside[ends] = 32, True
        self.data, place = data[inside], np.cumsum(inside) - 1
        self.starts, self.ends = place[starts], place[ends]

    def grams(self, frequent: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The gram that each word opens, cut where a pair has no mark in ``frequent``, and its number of words."""
        bit = self.pairs >> np.uint64(64 - PAIR_BITS)
        goes_on = self.neighbours & ((frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        size, on = np.ones(len(bit), np.int64), goes_on
        for k in range(1, LONGEST):
            size += on
            on = on & np.append(goes_on[k:], np.zeros(min(k, len(bit)), bool))
        lengths = self.ends[np.arange(len(bit)) + size - 1] - self.starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = np.empty(offsets[-1], np.uint8)
        for i in range(0, len(bit), COPIED_WORDS):
            own = slice(i, min(i + COPIED_WORDS, len(bit)))
            first, last = offsets[own.start], offsets[own.stop]
            data[first:last] = self.data[np.repeat(self.starts[own] - offsets[own], lengths[own]) + np.arange(first, last)]
        return pa.LargeStringArray.from_buffers(len(bit), pa.py_buffer(offsets), pa.py_buffer(data)), size


def _grouped(docs: DataFrame, group: str, text: str) -> DataFrame:
    named = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    return named.withColumn("seed", F.xxhash64("group"))


def frequent_pairs(docs: DataFrame, group: str, text: str, least: int) -> np.ndarray:
    """A table of bits in which all pairs of neighbouring words that occur ``least`` times in a group are marked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = Words(part)
                pairs, n = np.unique(words.pairs[words.neighbours], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])
        batch = part = words = pairs = n = None
        release_memory()

    counted = _grouped(docs, group, text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.shiftrightunsigned("pair", 64 - PAIR_BITS)
    marks = counted.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(pair, {64 - PAIR_BITS}) & 7 AS int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (PAIR_BITS - 3), np.uint8)
    table[marks["byte"].to_numpy()] = marks["bits"].to_numpy()
    return table


def edges(docs: DataFrame, group: str, text: str = "text", least: int = 1) -> DataFrame:
    """How often each gram is opened: ``group``, ``gram``, ``size`` (its words) and ``n``.

    Grams are cut where no phrase that occurs ``least`` times can go on. A to Z count as
    lower case; a null text has no words and a null group is ``und``.
    """
    frequent = frequent_pairs(docs, group, text, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = Words(part)
                grams, size = words.grams(frequent)
                coded, groups = grams.dictionary_encode(), part.column("group").dictionary_encode()
                both = coded.indices.to_numpy().astype(np.int64) * len(groups.dictionary) + groups.indices.to_numpy()[words.row]
                _, at, n = np.unique(both, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([part.column("group").take(pa.array(words.row[at])), grams.take(pa.array(at)).cast(pa.string()), pa.array(size[at].astype(np.int32)), pa.array(n)], ["group", "gram", "size", "n"])
        batch = part = words = grams = size = coded = groups = both = at = n = None
        release_memory()

    counted = _grouped(docs, group, text).mapInArrow(count, "group string, gram string, size int, n long")
    return counted.groupBy("group", "gram", "size").agg(F.sum("n").alias("n"))


def phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """Phrases of 1 to ``LONGEST`` words that occur ``least`` times or more; the empty phrase counts all words of its group.

    Every length takes its counts from the next longer one: what leaves a
    node by any edge, and the pieces that end there.
    """
    found, level = None, edges
    for size in range(LONGEST, -1, -1):
        if size < LONGEST:
            prefix = F.substring_index("gram", " ", size)
            level = level.groupBy("group", prefix.alias("gram"), F.least("size", F.lit(size)).alias("size")).agg(F.sum("n").alias("n"))
        # One condition on both: a filter on the size alone would move below the aggregate, and each length count anew.
        own = level.where(F.when(F.col("size") == size, F.col("n")).otherwise(0) >= (least if size else 1))
        found = own if found is None else found.unionByName(own)
    return found


def paths(counts: DataFrame) -> DataFrame:
    """The path that each frequent edge lies on: ``group``, ``gram``, ``path`` (its first edge) and ``place`` (edges before this one).

    Two edges join where all that enters their common node comes by the one and leaves by the other.
    Texts end, so no path closes on itself. Edges look up their path's start in
    jumps that double, each round written to the checkpoint folder.
    """
    links = counts.where(F.col("size") == LONGEST)
    node = counts.where(F.col("size") == LONGEST - 1).select("group", F.col("gram").alias("node"), "n")
    into = links.select("group", "n", words_from("gram", 2, LONGEST).alias("node"), F.col("gram").alias("before"))
    out = links.select("group", "n", words_from("gram", 1, LONGEST - 1).alias("node"), "gram")
    joined = into.join(node, ["group", "node", "n"]).join(out, ["group", "node", "n"]).select("group", "gram", "before")
    jumps = links.select("group", "gram").join(joined, ["group", "gram"], "left")
    jumps = checkpointed(jumps.select("group", "gram", F.coalesce("before", "gram").alias("path"), F.col("before").isNotNull().cast("long").alias("place")))
    done = -1
    while (total := jumps.agg(F.sum("place")).first()[0] or 0) != done:
        done = total
        there = jumps.select("group", F.col("gram").alias("path"), F.col("path").alias("start"), F.col("place").alias("more"))
        jumps = checkpointed(jumps.join(there, ["group", "path"]).select("group", "gram", F.col("start").alias("path"), (F.col("place") + F.col("more")).alias("place")))
    return jumps


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with ``l`` and ``r``, the counts of the two parts that hold together least, and their ``score``."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": words_from("gram", F.lit(1), F.col("k")), "rest": words_from("gram", F.col("k") + 1, F.col("size"))})
    cuts = cuts.join(counts.select("group", F.col("gram").alias("first"), F.col("n").alias("l")), ["group", "first"])
    cuts = cuts.join(counts.select("group", F.col("gram").alias("rest"), F.col("n").alias("r")), ["group", "rest"])
    score = F.expr("(cast(n AS decimal(20, 0)) * 2000000BD) div cast(l + r AS decimal(20, 0))")  # the product may pass 64 bits
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("group", "gram", "size", "n").agg(weakest).select("group", "gram", "size", "n", "cut.l", "cut.r", "cut.score")


def _held_by_longer(phrases: DataFrame) -> DataFrame:
    """The largest count ``longer`` among phrases that contain a phrase."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(
        F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: words_from("gram", i, i + s - 1))))
    return phrases.where("size > 2").select("group", F.explode(inner).alias("gram"), "n").groupBy("group", "gram").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group by how firmly their words hold together.

    A phrase has 2 to ``LONGEST`` words and occurs ``a`` times, at least ``least``. Its
    score is 2,000,000 * a / (l + r), rounded down, for the cut into parts with ``l`` and ``r`` occurrences that
    scores lowest (of equal ones the first). Phrases that stand in one longer phrase in ``share``
    percent of cases are left out. ``n`` counts the words of the group. Phrases of
    ``LONGEST`` words also name the ``path`` they lie on by its first edge, and its length ``path_words``.

    Repeated rows count each time; texts without words and empty tables add nothing.
    """
    spark, work = docs.sparkSession, new_run_dir(docs.sparkSession, "collocations")
    phrase_counts(edges(docs, group, text, least), least).write.parquet(work)
    counts = spark.read.parquet(work)
    phrases = counts.where("size >= 2")
    kept = phrases.join(_held_by_longer(phrases), ["group", "gram"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True))).drop("longer")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("n"), "gram")
    best = _weakest_cuts(kept, counts).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    on = paths(counts)
    lengths = on.groupBy("group", "path").agg((F.max("place") + LONGEST).alias("path_words"))
    best = best.join(on.join(lengths, ["group", "path"]).drop("place"), ["group", "gram"], "left")
    words = counts.where("size = 0").select("group", F.col("n").alias("words"))
    return best.join(words, "group").select(
        F.col("group").alias("lang"), "rank", F.col("gram").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score", "path", "path_words")
