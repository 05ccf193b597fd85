"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams, most frequent first. A
text's language is the one whose profile is least out of place with the text's
own: the sum, over the text's n-grams, of how far their ranks differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm.pieces import LETTER, code_point_classes
from lakewatch.llm.texts import map_texts, slices

#: N-grams in a profile.
PROFILE = 300
#: N-gram counts that a task holds before it hands them on.
HELD = 1_000_000


def ngrams(text: str) -> np.ndarray:
    """The text's 1- to 3-grams, a number each: letters in lower case, any run of other characters as one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    points = np.where(code_point_classes()[points] == LETTER, points, 0).astype(np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
    pairs = points[:-1] << 21 | points[1:]
    return np.concatenate([points[points > 0], pairs, pairs[:-1] << 21 | points[2:]]) if len(points) > 1 else points[:0]


def _profile(text: str) -> np.ndarray:
    grams, counts = np.unique(ngrams(text), return_counts=True)
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def learn(docs: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, list[int]]:
    """The profile of each language in ``docs``, from the counts over all its texts.

    Rows without a language or text are ignored; ties go to the smaller n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            grams, back = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(back, np.concatenate([n for _, n in parts])).astype(np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            for name, parts in held.items():
                grams, counts = merged(parts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for part in slices(batch, text):
                by_lang: dict[str, list[str]] = {}
                for name, value in zip(part.column(lang).to_pylist(), part.column(text).to_pylist()):
                    by_lang.setdefault(name, []).append(value)
                for name, values in by_lang.items():
                    parts = held.setdefault(name, [])
                    parts.append(np.unique(ngrams("\n".join(values)), return_counts=True))
                    if len(parts) > 8:
                        parts[:] = [merged(parts)]
                if sum(len(g) for parts in held.values() for g, _ in parts) > HELD:
                    yield from rows()
        yield from rows()

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= PROFILE)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1: every n-gram in its place, 0: none known).

    A null text, and one without a letter, is ``und`` with score 0, as is any text if no
    profile is given. Ties go to the first language in order. Columns of these names are replaced.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(names), len(known)), -1, np.int64)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def distances(own: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        found = known[at] == own
        theirs = ranks[:, at[found]]
        moved = np.abs(theirs - np.flatnonzero(found))
        return np.where(theirs < 0, PROFILE, moved).sum(axis=1) + PROFILE * (len(own) - found.sum())

    def make():
        def compute(texts: pa.Array) -> list:
            best, scores = [], []
            for value in texts.to_pylist():
                own = _profile(value or "")
                if not (own > 0).any() or not names:
                    best.append("und")
                    scores.append(0.0)
                    continue
                far = distances(own)
                best.append(names[int(far.argmin())])
                scores.append(1 - float(far.min()) / (PROFILE * len(own)))
            return [best, scores]

        return compute

    return map_texts(docs, T.StructType().add("lang_pred", "string").add("score", "double"), make, text)
