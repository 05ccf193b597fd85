"""Quality rules on text statistics, with an isolation forest for what fixed limits miss.

Random splits isolate an unusual document after few steps. The forest is grown on
documents labelled good; the path length under which a document is rejected is
set where it parts labelled good and bad documents best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.pieces import span_hashes
from lakewatch.llm.texts import map_texts, other_columns, raw_bytes, words
from lakewatch.session import at_most

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
DIGITS = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits"]
#: Trees, documents that each is grown on, and its depth.
TREES, GROWN_ON, DEPTH = 100, 256, 8
#: Path lengths are told apart by this part of a step, so there are some ten thousand at most.
STEPS = 1000
#: Most labels that are sent to the texts.
LABELS = 1_000_000


def _repeated(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of groups: whether an equal item occurs earlier in the group, and whether one occurs at all."""
    keys = hashes ^ (groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, back, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[back] != np.arange(len(keys)), counts[back] > 1


def statistics(docs: DataFrame, text: str = "text", forest: IsolationForest | None = None) -> DataFrame:
    """``docs`` with counts over each whole text, all 0 for null; with a forest also ``path_length``.

    ``n_words`` (runs of bytes other than blanks, tabs and line ends), ``word_chars`` (their code points),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in runs of three that occur twice or more in the text, the first
    included), ``n_capitals`` (A-Z), ``n_marks`` (``!?.,;:``) and ``n_digits``. Columns of these names are replaced.
    """

    def compute(texts: pa.Array) -> list:
        data, offsets = raw_bytes(texts)
        starts, ends, n_words = words(data, offsets)
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        np.subtract.at(inside, ends, 1)
        letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)
        owner = np.repeat(np.arange(len(n_words)), n_words)
        # Lines: the text's bounds and every line feed.
        feeds = np.flatnonzero(data == 10)
        line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], feeds + 1)
        line_starts = line_starts[line_starts < len(data)]
        line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
        line_ends = line_ends - (data[line_ends - 1] == 10)
        full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
        line_starts, line_ends = line_starts[full], line_ends[full]
        line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
        again, _ = _repeated(line_owner, span_hashes(data, line_starts, line_ends))
        dup_lines = np.bincount(line_owner[again], minlength=len(n_words))
        # Runs of three words.
        runs = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
        _, twice = _repeated(owner[runs], span_hashes(span_hashes(data, starts, ends), runs, runs + 3))
        covered = np.zeros(len(owner), bool)
        for k in range(3):
            covered[runs[twice] + k] = True
        repeat_words = np.bincount(owner[covered], minlength=len(n_words))
        counts = [n_words, total(letters), total(SYMBOLS[data]), dup_lines, repeat_words, total(CAPITALS[data]), total(MARKS[data]), total(DIGITS[data])]
        return counts if forest is None else [*counts, forest.path_lengths(features(np.column_stack(counts)))]

    columns = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    return map_texts(docs, columns if forest is None else columns.add("path_length", "double"), lambda: compute, text)


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: mean word length and shares, from the counts in COUNTS order (a row for each document).

    Square roots spread small shares, where good and odd documents part.
    """
    n_words, chars, symbols, dup_lines, repeats, capitals, marks, digits = counts.astype(np.float64).T
    n, c = np.maximum(n_words, 1), np.maximum(chars, 1)
    return np.sqrt(np.column_stack([c / n, symbols / n, dup_lines / n, repeats / n, capitals / c, marks / n, digits / c]))


@dataclass
class IsolationForest:
    """Trees as full binary arrays (``columns`` -1: the path ends here) and the least path length of a document that stays."""

    columns: np.ndarray
    splits: np.ndarray
    lengths: np.ndarray
    least: float

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Each row's mean path length over all trees."""
        total = np.zeros(len(x))
        for columns, splits, lengths in zip(self.columns, self.splits, self.lengths):
            at = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                column = columns[at]
                right = x[np.arange(len(x)), np.maximum(column, 0)] >= splits[at]
                at = np.where(column < 0, at, 2 * at + 1 + right)
            total += lengths[at]
        return total / len(self.columns)


def _unbuilt(n: int) -> float:
    """The mean path length that ``n`` documents would still need."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow(labelled: np.ndarray, is_good: np.ndarray, seed: int = 7) -> IsolationForest:
    """A forest on the features of good documents, which rejects none yet.

    A node splits anywhere in its part of the range that all labelled documents span, not
    only between good ones: what no good document has, such as any number of symbols, parts early.
    """
    rng = np.random.default_rng(seed)
    size = 2 ** (DEPTH + 1) - 1
    columns, splits, lengths = np.full((TREES, size), -1), np.zeros((TREES, size)), np.zeros((TREES, size))
    good = labelled[is_good]
    for t in range(TREES if len(good) else 0):
        sample = good[rng.choice(len(good), min(GROWN_ON, len(good)), replace=False)]
        nodes = {0: (sample, *np.quantile(labelled, [0.01, 0.99], axis=0))}
        for at in range(size):
            if at not in nodes:
                continue
            rows, low, high = nodes.pop(at)
            depth = (at + 1).bit_length() - 1
            lengths[t, at] = depth + _unbuilt(len(rows))
            wide = np.flatnonzero(high > low)
            if depth == DEPTH or len(rows) < 2 or not len(wide):
                continue
            c = rng.choice(wide)
            columns[t, at], splits[t, at] = c, rng.uniform(low[c], high[c])
            right, edge = rows[:, c] >= splits[t, at], np.arange(len(low)) == c
            nodes[2 * at + 1] = (rows[~right], low, np.where(edge, splits[t, at], high))
            nodes[2 * at + 2] = (rows[right], np.where(edge, splits[t, at], low), high)
    return IsolationForest(columns, splits, lengths, -1.0)


def base_failed() -> F.Column:
    """The fixed limits: under 50 words, or over half of the words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def least_path_length(counts: list[tuple[int, bool, int]], price: float) -> float:
    """Where the share of bad documents rejected exceeds ``price`` times the share of good ones lost by most.

    ``counts`` are (path length in steps of ``1 / STEPS``, rounded down; whether good; documents).
    Without good or without bad documents none is rejected.
    """
    steps, good, n = (np.array(c) for c in zip(*sorted(counts))) if counts else (np.zeros(0),) * 3
    good = good.astype(bool)
    if good.all() or not good.any():
        return -1.0
    below = lambda own: (np.cumsum(n * own) - n * own) / (n * own).sum()
    first = np.append(True, steps[1:] != steps[:-1])  # at the first row of a length, all others before it are shorter
    gain = np.where(first, below(~good) - price * below(good), 0.0)
    return float(steps[gain.argmax()] / STEPS) if gain.max() > 0 else -1.0


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 5000, price: float = 50.0) -> IsolationForest:
    """A forest grown on documents labelled 1, out of at most ``sample`` labelled ones, picked by a hash of their key.

    The path length under which a document is rejected is set on all labelled documents.
    Documents that fail the fixed limits are left out. Without any good document no text is rejected.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("good"))
    picked = known.orderBy(F.xxhash64(key), key).limit(sample)
    texts = docs.select(key, text)
    rows = statistics(texts.join(F.broadcast(picked), key), text).where(~base_failed())
    rows = rows.select(F.xxhash64(key).alias("at"), "good", *COUNTS).toArrow().sort_by("at")
    forest = grow(features(np.column_stack([rows.column(c).to_numpy() for c in COUNTS])), rows.column("good").to_numpy() == 1)
    # Texts are never shuffled: few labels go to them, many meet their path lengths.
    few = at_most(known, LABELS)
    judged = statistics(texts.join(F.broadcast(known), key) if few else texts, text, forest).where(~base_failed())
    judged = judged if few else judged.select(key, "path_length").join(known, key)
    counts = judged.groupBy(F.floor(F.col("path_length") * STEPS).alias("steps"), (F.col("good") == 1).alias("good")).count()
    forest.least = least_path_length([tuple(r) for r in counts.collect()], price)
    return forest


def judge(docs: DataFrame, forest: IsolationForest, text: str = "text") -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``path_length`` and ``kept``.

    A document is kept if it passes the fixed limits and its mean path is as long as the
    forest asks. Null and empty texts fail. Every row is judged by itself.
    """
    rest = other_columns(docs, ["base_failed", "kept"])
    judged = statistics(docs.select(*rest), text, forest).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= forest.least))
