"""Toxic passages as maximum-scoring segments of a text's words.

A word scores by how much more often toxic documents have it than clean ones
(log-odds under Dirichlet priors), less a constant drift, so that ordinary text
scores below zero. Every segment that no extension or cut improves is found in
one scan. Extreme-value theory then says how often clean text of that length
would have such segments by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.pieces import LETTER, code_point_classes, span_hashes
from lakewatch.llm.texts import map_texts, slices

#: First letters that can be a word's stem. The longest with a score speaks for a word that has none ...
STEMS = (4, 5, 6, 7, 8)
#: ... and has one if its log-odds surely exceed this: toxic documents have it some ten times as often.
STEM_ODDS = 2.3
#: What every word costs a segment.
DRIFT = 1.0
#: Standard deviations by which the log-odds of a word, and of a stem, must exceed their least value.
CERTAIN, STEM_CERTAIN = 4.0, 2.5


@dataclass
class ToxicityModel:
    """Scores of words and stems, and how chance segments thin out: clean text has at most
    ``density * exp(-rate * score)`` segments of that score for each of its words."""

    words: dict[str, float]
    stems: dict[str, float]
    rate: float
    density: float


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' code points in lower case, laid end to end, with the starts and ends of words and how many each text has."""
    lower = [t.lower() + "\n" for t in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32)
    inside = np.concatenate([[False], code_point_classes()[points] == LETTER]).astype(np.int8)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.cumsum([0, *map(len, lower)])
    return points, starts, ends, np.diff(np.searchsorted(starts, bounds))


def _odds(totals: tuple[int, int]) -> tuple[F.Column, F.Column]:
    """Log-odds of the counts ``toxic`` and ``clean``, and their standard deviation. The prior is one count, shared as the totals are."""
    toxic, clean = (F.col(c) + F.lit(n / sum(totals)) for c, n in zip(("toxic", "clean"), totals))
    return F.log(toxic / F.lit(float(totals[0]))) - F.log(clean / F.lit(float(totals[1]))), F.sqrt(1 / toxic + 1 / clean)


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 5_000, largest: int = 50_000) -> ToxicityModel:
    """Word scores from at most ``sample`` labelled documents of each class, picked by a hash of their key.

    A word counts once for each different word before it, so that copies of a text
    lend its words no weight. At most ``largest`` words and
    as many stems, those with the highest log-odds, are kept. Labels other than 0 and 1,
    labels of documents that are not there, and null texts are ignored; without
    documents of both classes no word scores.
    """
    labels = labels.select(key, F.col(label).cast("int").alias("toxic"))
    picked = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64(key), key).limit(sample) for c in (0, 1)]
    rows = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(picked[0].unionByName(picked[1])), key)
    rows = rows.select("toxic", text)

    def with_context(batches):
        for batch in batches:
            for part in slices(batch, text):
                points, starts, ends, counts = letters(part.column(text).to_pylist())
                keys = span_hashes(points, starts, ends).view(np.int64)
                before = np.append(0, keys[:-1])[: len(keys)]
                before[(np.cumsum(counts) - counts)[counts > 0]] = 0
                spelled = points.tobytes().decode("utf-32-le")
                found = [spelled[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column("toxic").to_numpy(), counts)), pa.array(found, pa.string()), pa.array(before)], ["toxic", "word", "before"])

    pairs = rows.mapInArrow(with_context, "toxic int, word string, before long").distinct()
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    counts = counts.persist()
    try:
        sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
        totals = (sums[0] or 0, sums[1] or 0)
        if not min(totals):
            return ToxicityModel({}, {}, 1.0, 1.0)
        odds, spread = _odds(totals)
        starts = F.array(*(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEMS))
        stems = counts.select(F.explode(F.array_compact(starts)).alias("stem"), "toxic", "clean").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        best = lambda rows, name, least, certain: rows.where((odds - certain * spread > least) & (odds > DRIFT)).select(name, (odds - DRIFT).alias("score"), "clean").orderBy(F.desc("score"), name).limit(largest).collect()
        words, stems = best(counts, "word", 0.0, CERTAIN), best(stems, "stem", STEM_ODDS, STEM_CERTAIN)
    finally:
        counts.unpersist()
    kept: dict[str, Row] = {}
    for r in sorted(stems, key=lambda r: (len(r.stem), r.stem)):  # a longer stem must tell more than a shorter one
        if all(r.score > kept[r.stem[:n]].score + 0.5 for n in STEMS if n < len(r.stem) and r.stem[:n] in kept):
            kept[r.stem] = r
    scored = sorted([*words, *kept.values()], key=lambda r: -r.score)
    scores = np.array([r.score for r in scored])
    shares = np.array([(r.clean + totals[1] / sum(totals)) / totals[1] for r in scored])
    rate = _decay(scores, shares)
    density = float((np.cumsum(shares) * np.exp(rate * scores)).max()) if len(scored) else 1.0
    return ToxicityModel({r.word: r.score for r in words}, {t: r.score for t, r in kept.items()}, rate, density)


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive x at which clean text's mean of exp(x * score) is 1: chance segments thin out as exp(-x * score)."""
    mean = lambda x: float((shares * np.exp(x * scores)).sum() + max(0.0, 1 - shares.sum()) * exp(-x * DRIFT))
    low, high = 1e-3, 1.0
    while mean(high) < 1 and high < 16:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def segments(places: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in one scan.

    ``places`` are the words that score above zero; every word between them costs DRIFT.
    Each segment remembers the last one before it with a smaller total, so that no
    segment is passed twice and the scan takes linear time.
    """
    found: list[list[float]] = []  # first, last, total before it, total with it, the segment it remembers
    total, last = 0.0, -1
    for place, value in zip(places, scores):
        total -= DRIFT * (place - last - 1)
        new = [place, place, total, total + value]
        total, last = new[3], place
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= new[2]:
                at = int(found[at][4])
            if at < 0 or found[at][3] >= new[3]:
                found.append([*new, at])
                break
            new = [found[at][0], new[1], found[at][2], new[3]]
            del found[at:]
    return [(int(a), int(b), r - l) for a, b, l, r, _ in found]


def surprise(totals: list[float], n_words: int, rate: float, density: float) -> float:
    """The chance that clean text of ``n_words`` words has no such segments: of the r best
    segments, for the r that makes it largest."""
    if not totals:
        return 0.0
    chance = log(density * n_words)
    expected = min(r * (chance - rate * total) - lgamma(r + 1) for r, total in enumerate(sorted(totals, reverse=True), 1))
    return exp(-exp(expected))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``segments`` (first and last word, counted from 0, and total score of each toxic passage).

    Words are runs of letters. Texts that are null, empty or without scoring words get 0.
    Every row is scored by itself; columns of these names are replaced.
    """
    columns = T.StructType.fromDDL("score double, segments array<struct<first: bigint, last: bigint, total: double>>")
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("total", pa.float64())]))

    def make():
        def by_hash(scores: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
            points, starts, ends, _ = letters(list(scores))
            keys = span_hashes(points, starts, ends)
            order = np.argsort(keys)
            return np.append(keys[order], np.uint64(2**64 - 1)), np.append(np.array(list(scores.values()))[order], 0.0)

        def looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
            at = np.searchsorted(table[0][:-1], keys)
            return np.where(table[0][at] == keys, table[1][at], 0.0)

        tables = [by_hash(model.words), by_hash(model.stems)]

        def compute(texts: pa.Array) -> list:
            points, starts, ends, counts = letters([t or "" for t in texts.to_pylist()])
            value = looked_up(tables[0], span_hashes(points, starts, ends))
            for n in reversed(STEMS):
                open_ = np.flatnonzero((value == 0) & (ends - starts >= n))
                value[open_] = looked_up(tables[1], span_hashes(points, starts[open_], starts[open_] + n))
            hits = np.flatnonzero(value > 0)
            before = np.concatenate([[0], np.cumsum(counts)])
            bounds = np.searchsorted(hits, before).tolist()
            result, passages = [], []
            for i, n in enumerate(counts.tolist()):
                own = hits[bounds[i] : bounds[i + 1]]
                found = segments((own - before[i]).tolist(), value[own].tolist()) if len(own) else []
                passages.append(found)
                result.append(surprise([total for *_, total in found], n, model.rate, model.density))
            return [result, pa.array([[dict(zip(("first", "last", "total"), s)) for s in p] for p in passages], kind)]

        return compute

    return map_texts(docs, columns, make, text)
