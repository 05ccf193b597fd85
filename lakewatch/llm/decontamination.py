"""Finding benchmark passages in documents, edits included.

By the q-gram lemma, a place that holds a passage of m characters with at most k
edits shares at least m - q + 1 - k * q of its q-grams, and all of them shift by
at most k against each other. So shared q-grams are counted in overlapping
bands of shifts (diagonals); bands that reach the bound are verified by an
alignment confined to the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.simhash import LOWER
from lakewatch.llm.texts import BETWEEN_WORDS, raw_bytes, release_memory, slices

#: Bytes in a q-gram: one 64-bit number.
Q = 8
#: Bytes of benchmark passages that one pass over the documents looks for.
BLOCK_BYTES = 4_000_000
#: Pairs of places with the same q-gram that are counted at once.
PAIRS = 1 << 20


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with A-Z in lower case and every run of white space as one blank, Q zero bytes after each."""
    white = BETWEEN_WORDS[data]
    keep = np.append(True, ~(white[1:] & white[:-1]))[: len(data)]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    out = np.zeros(int(ends[-1]) + Q * (len(offsets) - 1), np.uint8)
    out[np.arange(int(ends[-1])) + Q * owner] = np.where(white, 32, LOWER[data])[keep]
    return out, ends + Q * np.arange(len(ends))


def _qgrams(data: np.ndarray) -> np.ndarray:
    """The Q bytes from each position on, as a number; for the last Q - 1 positions 0."""
    out = np.zeros(len(data), np.uint64)
    for shift in range(min(Q, max(0, len(data) - Q + 1))):
        part = data[shift : shift + (len(data) - shift) // Q * Q]
        out[shift : shift + len(part) : Q] = np.ascontiguousarray(part).view(np.uint64)
    return out


@dataclass
class Passages:
    """Benchmark passages laid end to end, with an index of their q-grams."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    edits: np.ndarray

    @classmethod
    def of(cls, texts: list[str], share: float, whole: int) -> Passages:
        data, bounds = plain(*raw_bytes(pa.array(texts, pa.string())))
        sizes = np.diff(bounds) - Q
        # As many edits as the share allows, but so few that a shared q-gram is left to find; none under ``whole`` bytes.
        edits = np.where(sizes < whole, 0, np.minimum((share * sizes).astype(np.int64), (sizes - Q) // Q))
        return cls(data, bounds[:-1], sizes, edits)

    def index(self) -> tuple[np.ndarray, ...]:
        """Distinct q-grams in order, the bounds of each one's places, the passage and offset of each place, and a filter."""
        item = np.repeat(np.arange(len(self.sizes)), self.sizes - Q + 1)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(self.sizes - Q + 1) - (self.sizes - Q + 1), self.sizes - Q + 1)
        grams = _qgrams(self.data)[self.starts[item] + offset]
        order = np.argsort(grams, kind="stable")
        distinct, first = np.unique(grams[order], return_index=True)
        filled = np.zeros(1 << 20, bool)
        filled[_slot(distinct)] = True
        return distinct, np.append(first, len(grams)), item[order], offset[order], filled


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def _distances(region: np.ndarray, passage: np.ndarray, edits: int) -> np.ndarray:
    """Least edits between the passage and any part of each region (a row each), starts within 3 * (edits + 1) of the row's."""
    width = region.shape[1] - len(passage) + 1  # shifts in the band
    place = np.arange(width)
    row = np.zeros((len(region), width), np.int32)
    for i, letter in enumerate(passage):
        new = row + (region[:, i : i + width] != letter)
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - place, axis=1) + place
    return row.min(axis=1)


def _counted(pair: np.ndarray, band: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The distinct (pair, band) in order, with the sum of ``n``."""
    order = np.lexsort((band, pair))
    pair, band = pair[order], band[order]
    opens = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (band[1:] != band[:-1]))[: len(pair)])
    return np.stack([pair[opens], band[opens], np.add.reduceat(n[order], opens) if len(opens) else n])


def _find(passages: Passages, index: tuple[np.ndarray, ...], data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, passage and edits of every passage found in texts laid out by ``plain``."""
    distinct, first, items, offsets, filled = index
    grams = _qgrams(data)
    at = np.flatnonzero(filled[_slot(grams)])
    found = np.minimum(np.searchsorted(distinct, grams[at]), len(distinct) - 1)
    same = distinct[found] == grams[at]
    at, found = at[same], found[same]
    owner = np.searchsorted(bounds, at, side="right") - 1
    counts = first[found + 1] - first[found]
    # Where a passage and a text both repeat a q-gram, all their places pair up; so pairs are counted some at a time.
    total = np.cumsum(counts)
    cuts = np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS))
    kept = [np.zeros((3, 0), np.int64)]
    for own in np.split(np.arange(len(at)), np.unique(cuts)):
        n = counts[own]
        place = np.arange(int(n.sum())) + np.repeat(first[found[own]] - np.cumsum(n) + n, n)
        item = items[place]
        start = np.repeat(at[own], n) - offsets[place] + (1 << 32)  # where the passage would begin
        # A band holds 2 * (edits + 1) shifts and overlaps the next by half. Each text has its own:
        # where a text begins or ends within a passage, the band reaches into the text next to it.
        band = start // (passages.edits[item] + 1)
        pair = np.repeat(owner[own], n) * len(passages.sizes) + item
        kept.append(_counted(np.concatenate([pair, pair]), np.concatenate([band, band - 1]), np.ones(2 * len(pair), np.int64)))
        if len(kept) > 16:
            kept = [_counted(*np.concatenate(kept, axis=1))]
    pair, band, shared = _counted(*np.concatenate(kept, axis=1))
    text, item = np.divmod(pair, len(passages.sizes))
    needed = passages.sizes - Q + 1 - Q * passages.edits
    good = shared >= needed[item]
    text, item, start = text[good], item[good], (band * (passages.edits[item] + 1))[good] - (1 << 32)
    edits = np.zeros(len(item), np.int64)
    for i in np.unique(item):
        own = np.flatnonzero(item == i)
        k, m = int(passages.edits[i]), int(passages.sizes[i])
        passage = passages.data[passages.starts[i] : passages.starts[i] + m]
        for some in np.array_split(own, -(-len(own) * (m + 4 * k) // 4_000_000)):
            begin = start[some] - k
            places = begin[:, None] + np.arange(m + 4 * k + 2)
            inside = (places >= bounds[text[some]][:, None]) & (places < bounds[text[some] + 1][:, None])
            edits[some] = _distances(np.where(inside, data[np.clip(places, 0, len(data) - 1)], 0), passage, k)
    fits = edits <= passages.edits[item]
    return text[fits], item[fits], edits[fits]


def _blocks(rows: Iterator[Row], text: str) -> Iterator[list[Row]]:
    held, size = [], 0
    for row in rows:
        if held and size + len(row[text]) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row[text])
    if held:
        yield held


def _searches(benchmark: DataFrame, item: str, text: str, share: float, whole: int) -> Iterator[tuple[pa.Array, Callable]]:
    """For each block of the benchmark: its items, and what makes a search for them in a task.

    The search takes an Arrow array of texts and gives text, passage and edits of all that is found.
    """
    long = benchmark.select(item, F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")).alias(text)).where(F.octet_length(text) >= Q)
    for rows in _blocks(long.toLocalIterator(), text):

        def make(texts=[r[text] for r in rows]) -> Callable:
            passages = Passages.of(texts, share, whole)
            index = passages.index()
            return lambda column: _find(passages, index, *plain(*raw_bytes(column)))

        yield pa.array([r[item] for r in rows]), make


def find_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.1, whole: int = 50, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """The documents that hold a benchmark passage: ``key``, ``item`` and ``edits``, the fewest of any place.

    Case (A-Z) and white space don't count. A passage may differ in up to ``share`` of
    its bytes; one under ``whole`` bytes must stand there as it is. Passages under 8 bytes (a word
    or two, found anywhere), null texts and empty ones find nothing.
    Repeated rows and keys give one row for each pair of keys. The benchmark is
    looked for in blocks of 4 MB, each in a pass over all documents.
    """
    schema = T.StructType([docs.schema[key], T.StructField(item, benchmark.schema[item].dataType), T.StructField("edits", T.LongType())])
    docs = docs.select(key, text)

    def search(names: pa.Array, make: Callable) -> DataFrame:
        def run(batches):
            find = make()
            for batch in batches:
                for part in slices(batch, text):
                    owner, found, edits = find(part.column(text))
                    yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(owner)), names.take(pa.array(found)), pa.array(edits)], schema.names)
            find = None
            release_memory()

        return docs.mapInArrow(run, schema)

    parts = [search(*block) for block in _searches(benchmark, item, text, share, whole)]
    found = reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return found.groupBy(key, item).agg(F.min("edits").alias("edits"))


def without_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.1, whole: int = 50, item: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, by the rules of :func:`find_passages`.

    Every row is judged by itself in one pass, so rows need no key. All columns stay as they are.
    """

    def clean(docs: DataFrame, make: Callable) -> DataFrame:
        def run(batches):
            find = make()
            for batch in batches:
                for part in slices(batch, text):
                    keep = np.ones(part.num_rows, bool)
                    keep[find(part.column(text))[0]] = False
                    yield part.filter(pa.array(keep))
            find = None
            release_memory()

        return docs.mapInArrow(run, docs.schema)

    for _, make in _searches(benchmark, item, text, share, whole):
        docs = clean(docs, make)
    return docs
