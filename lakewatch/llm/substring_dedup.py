"""Removing passages that an earlier document already has, by partitioned suffix trees.

The suffixes of all documents, taken word by word, form one tree in thought.
A node ``min_words`` deep with leaves from several documents is a repeated
passage; longer (maximal) repeats are runs of such nodes at neighbouring words,
so the tree is cut at that depth. It is built in parts:

1. Documents go to blocks by ranges of their key, so blocks are in key order.
   The ranges hold about equally many bytes of text.
2. A suffix belongs to the subtree of its prefix, which ends with the first word
   that is not common, or is the whole path. A word is common if its suffixes
   alone would fill a good part of a subtree, so no subtree outgrows the others,
   whatever words are frequent. Each block sends a
   subtree every distinct path once, as sorted 64-bit leaves, however often and
   in however many of its documents the path occurs.
3. A subtree orders its leaves; where leaves of several blocks meet in one node,
   all but the first block's are repeats. Blocks get one bit back for each leaf.
4. A block joins these bits with the repeats inside itself and cuts the words.

Only sorted leaves and bits are exchanged besides the texts. Two different
passages share a leaf with a chance of about the number of distinct passages
over 2**64, for each passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.pieces import span_hashes
from lakewatch.llm.texts import SLICE_BYTES, other_columns, raw_bytes, release_memory, slices, words

#: A word is common if it makes up more than this part of a subtree's even share of all words.
COMMON = 0.25
#: Bytes that a row counts for besides its text.
ROW_BYTES = 64
#: Bytes of text that a block holds on average, at most. A task takes about ten times as much memory.
BLOCK_BYTES = 8 << 20


def key_blocks(docs: DataFrame, key: str, blocks: int, size: F.Column, total: int) -> F.Column:
    """The number of the key range that a row lies in, of about ``blocks`` ranges with equal sums of ``size``, ``total`` in all."""
    shares = [i / blocks for i in range(1, blocks)]
    # A key counts once for each thousandth of a block that its row fills; the rest counts by chance, drawn from the key.
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    times = F.floor(size * F.lit(1000.0 * blocks / max(1, total)) + chance).cast("int")
    drawn = docs.where(F.col(key).isNotNull()).select(F.explode(F.array_repeat(F.col(key), times)).alias("key"))
    row = drawn.agg(F.percentile_approx("key", shares, max(10_000, 20 * blocks)).alias("bounds")).first() if shares else None
    bounds = sorted({int(b) for b in row.bounds}) if row and row.bounds else []
    if not bounds:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    held = F.lit(bounds)
    fits = lambda at, step: F.coalesce(F.get(held, at + step - 1) < F.col(key), F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(fits(at, step), at + step).otherwise(at))


def _slots(names: np.ndarray, slots: int) -> np.ndarray:
    """The slot of each word, by its hash; words are counted by slots."""
    return (names & np.uint64(slots - 1)).astype(np.int64)


def common_words(docs: DataFrame, text: str, bits: int) -> np.ndarray:
    """For each slot, whether its words are common among ``2**bits`` subtrees. A rare word may share a common one's slot: its prefixes are longer then.

    A task reports only slots with over half the share that makes a word common. What it leaves
    out is less than that half of all words, so the other half is asked of the reported counts.
    """
    slots, half = 1 << min(bits + 6, 22), COMMON / 2 / (1 << bits)

    def count(batches):
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                data, offsets = raw_bytes(part.column(0))
                first, last, _ = words(data, offsets)
                total += np.bincount(_slots(span_hashes(data, first, last), slots), minlength=slots)
        often = np.flatnonzero(total > half * total.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.append(often, -1)), pa.array(np.append(total[often], total.sum()))], ["slot", "n"])

    # Slot -1 has the number of all words.
    counts = docs.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = {r.slot: r.n for r in counts.collect()}
    common = np.zeros(slots, bool)
    common[[slot for slot, n in found.items() if slot >= 0 and n > half * found[-1]]] = True
    return common


def _leaves(texts: pa.Array, min_words: int, bits: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words (first bytes, count by text) and, for each word that ``min_words`` words of its text
    start with, the leaf: its top ``bits`` bits name the subtree, the others the path."""
    starts, counts, leaves, at = [], [], [], []
    base = done = 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES):
        data, offsets = raw_bytes(part.column(0))
        first, last, n = words(data, offsets)
        names = span_hashes(data, first, last)
        until = np.repeat(np.cumsum(n), n)
        here = np.flatnonzero(np.arange(len(first)) + min_words <= until)
        rare = np.where(common[_slots(names, len(common))], len(first), np.arange(len(first)))
        rare = np.minimum.accumulate(rare[::-1])[::-1]
        prefix = span_hashes(names, here, np.minimum(rare[here] + 1, here + min_words))
        path = span_hashes(names, here, here + min_words)
        leaves.append(prefix >> np.uint64(64 - bits) << np.uint64(64 - bits) | path >> np.uint64(bits))
        starts.append((first + base).astype(np.int32))
        counts.append(n)
        at.append((here + done).astype(np.int32))
        base, done = base + len(data), done + len(first)
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return join(starts, np.int32), join(counts, np.int64), join(at, np.int32), join(leaves, np.uint64)


def _in_key_order(block: pa.Table, key: str, text: str) -> tuple[pa.Table, pa.Array]:
    block = block.take(pc.sort_indices(block.column(key))).combine_chunks()
    column = block.column(text)
    texts = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    return block, texts


def _repeats(leaves: np.ndarray, owner: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which leaves a smaller owner has too, or are marked in ``earlier`` (a flag for each distinct leaf, in order)."""
    order = np.argsort(leaves, kind="stable")
    ordered = leaves[order]
    opens = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    node = np.cumsum(opens) - 1
    found = np.zeros(len(leaves), bool)
    found[order] = earlier[node] | (owner[order] > owner[order[np.flatnonzero(opens)]][node])
    return found


def remove_repeats(docs: DataFrame, min_words: int = 13, key: str = "doc_id", text: str = "text", blocks: int | None = None) -> DataFrame:
    """``docs`` without the words that repeat a passage of a document with a smaller key.

    Words are runs of bytes other than blanks, tabs and line ends. A word goes
    if any ``min_words`` consecutive words around it also stand in a document with a
    smaller key (an integer), judged on the texts as they come in; the white space after it
    goes too. Adds ``n_words`` (before) and ``n_removed``; columns of these names are replaced.

    Null and empty texts have no words and stay. Documents without a key, and rows with
    equal keys, are not compared with each other. ``blocks`` sets how many parts texts and
    subtrees are dealt into; a part is held in memory, and the result doesn't depend on it. By
    default there is one for each 8 MiB of text, and no fewer than the session's shuffle partitions.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    total = docs.agg(F.sum(size).alias("bytes")).first().bytes or 0
    if blocks is None:
        blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_BYTES))
    bits = max(1, (blocks - 1).bit_length())
    common = common_words(docs, text, bits)
    kept = other_columns(docs, ["n_words", "n_removed", "block__"])
    ranges = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(text), F.lit(blocks)).cast("int")).otherwise(key_blocks(docs, key, blocks, size, total))
    dealt = docs.select(*kept, ranges.alias("block__")).repartition(blocks, "block__")

    def with_key(texts: pa.Table, counts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each leaf's document key, and whether there is one."""
        owner = np.repeat(np.arange(len(counts)), counts)[at]
        keys = texts.column(key)
        return pc.fill_null(keys, 0).to_numpy()[owner], pc.is_valid(keys).to_numpy()[owner]

    def to_subtrees(block: pa.Table) -> pa.Table:
        block, texts = _in_key_order(block, key, text)
        _, counts, at, leaves = _leaves(texts, min_words, bits, common)
        leaves = np.unique(leaves[with_key(block, counts, at)[1]])
        bounds = np.searchsorted(leaves >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        full = np.flatnonzero(np.diff(bounds))
        number = block.column("block__")[0].as_py()
        return pa.table({"subtree": pa.array(full, pa.int32()), "block__": pa.array([number] * len(full), pa.int32()), "leaves": pa.array([leaves[bounds[i] : bounds[i + 1]].tobytes() for i in full], pa.binary())})

    def meet(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("block__")
        parts = [np.frombuffer(x, np.uint64) for x in subtree.column("leaves").to_pylist()]
        sizes = [len(p) for p in parts]
        leaves = np.concatenate(parts)
        owner = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
        found = np.split(_repeats(leaves, owner, np.zeros(len(leaves), bool)), np.cumsum(sizes)[:-1])
        return subtree.select(["subtree", "block__"]).append_column("seen", pa.array([np.packbits(f).tobytes() for f in found], pa.binary())).append_column("n", pa.array(sizes, pa.int32()))

    schema = T.StructType([*(docs.schema[c] for c in kept)]).add("n_words", "long").add("n_removed", "long")

    def cut(block: pa.Table, seen: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({c: [] for c in schema.names})
        block, texts = _in_key_order(block, key, text)
        starts, counts, at, leaves = _leaves(texts, min_words, bits, common)
        keys, known = with_key(block, counts, at)
        at, leaves, keys = at[known], leaves[known], keys[known]
        seen = seen.sort_by("subtree")
        earlier = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(seen.column("seen").to_pylist(), seen.column("n").to_pylist())]
        found = at[_repeats(leaves, keys, np.concatenate([np.zeros(0, np.uint8), *earlier]).astype(bool))]
        deep = np.zeros(len(starts) + 1, np.int32)
        np.add.at(deep, found, 1)
        np.add.at(deep, found + min_words, -1)
        gone = np.cumsum(deep[:-1]) > 0
        data, offsets = raw_bytes(texts)
        ends = np.append(starts[1:], len(data))  # with the white space after the word, but not past its text
        ends = np.minimum(ends, np.repeat(offsets[1:], counts))
        edges = np.zeros(len(data) + 1, np.int8)
        np.add.at(edges, starts[gone], 1)
        np.add.at(edges, ends[gone], -1)
        keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
        kept_before = np.zeros(len(data) + 1, np.int32)
        np.cumsum(keep, out=kept_before[1:])
        sizes = np.diff(kept_before[offsets])
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(data[keep])])
        left = pc.if_else(pc.is_valid(texts), left.cast(pa.large_string()), None).cast(texts.type)
        total = np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], np.cumsum(counts)])]
        columns = {c: left if c == text else block.column(c) for c in kept}
        return pa.table(columns | {"n_words": pa.array(counts), "n_removed": pa.array(np.diff(total))})

    def released(result: pa.Table) -> pa.Table:
        release_memory()
        return result

    leaves = dealt.groupBy("block__").applyInArrow(lambda block: released(to_subtrees(block)), "subtree int, block__ int, leaves binary")
    seen = leaves.groupBy("subtree").applyInArrow(lambda subtree: released(meet(subtree)), "subtree int, block__ int, seen binary, n int")
    return dealt.groupBy("block__").cogroup(seen.groupBy("block__")).applyInArrow(lambda block, seen: released(cut(block, seen)), schema)
