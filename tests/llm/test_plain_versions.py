"""Learned operators against plain versions of their formulas."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log, sqrt

import numpy as np
import pytest

from lakewatch.llm import language_id, licenses, quality_rules
from tests.llm.conftest import sentence


def test_distance_of_profiles(spark):
    texts = [sentence(i, n) for i, n in enumerate((3, 40, 400))] + ["zz yy zz", "é ñ é"]
    ranked = lambda text: [g for g, _ in sorted(Counter(language_id.ngrams(text).tolist()).items(), key=lambda c: (-c[1], c[0]))][: language_id.PROFILE]
    profiles = {"b": ranked(sentence(50, 300)), "a": ranked("zz yy xx"), "c": ranked(sentence(51, 20))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in language_id.identify(docs, profiles).collect():
        own = ranked(row.text)
        far = {name: sum(abs(theirs.index(g) - i) if g in theirs else language_id.PROFILE for i, g in enumerate(own)) for name, theirs in profiles.items()}
        assert row.lang_pred == min(far, key=lambda name: (far[name], name))
        assert abs(row.score - (1 - min(far.values()) / (language_id.PROFILE * len(own)))) < 1e-12


def test_cosine_of_licence_notices(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.sample(words := t.split(), len(words) - cut)) for t in licenses.NOTICES.values() for cut in (0, 2, 4)] + [sentence(i, 30) for i in range(5)]
    terms = lambda text: Counter(t for t in re.split("[^a-z0-9]+", text.lower()) if t)
    files = Counter(t for text in texts for t in set(terms(text)))
    weigh = lambda text: {t: n * (log((1 + len(texts)) / (1 + files.get(t, 0))) + 1) for t, n in terms(text).items()}
    length = lambda w: sqrt(sum(x * x for x in w.values()))
    wordings = [weigh(t) for _, t in [*licenses.NOTICES.items(), *licenses.HEADERS, *licenses.full_texts()]]
    cosine = lambda a, b: sum(x * b.get(t, 0) for t, x in a.items()) / length(a) / length(b)
    want = {f"f{i}": max(cosine(weigh(text), w) for w in wordings) for i, text in enumerate(texts)}
    got = licenses.notices(spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "path string, text string"))
    got = {r.path: r.score for r in got.collect()}
    assert got == pytest.approx({p: s for p, s in want.items() if s >= 0.8}, abs=1e-6) and got


def test_path_lengths_of_the_forest():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 7))
    forest = quality_rules.grow(x, np.arange(300) < 250)

    def walk(row, tree, at=0):
        column = forest.columns[tree, at]
        return forest.lengths[tree, at] if column < 0 else walk(row, tree, 2 * at + (2 if row[column] >= forest.splits[tree, at] else 1))

    odd = np.vstack([x[:20], np.full((1, 7), 50.0)])
    want = [np.mean([walk(row, tree) for tree in range(quality_rules.TREES)]) for row in odd]
    assert np.allclose(forest.path_lengths(odd), want) and want[-1] < min(want[:-1])


def test_threshold_covers_all_labelled_documents():
    rng = random.Random(5)
    for _ in range(200):
        docs = [(rng.randint(0, 12), rng.random() < 0.6) for _ in range(rng.randint(0, 30))]
        good, bad = [[s for s, g in docs if g == own] for own in (True, False)]
        share = lambda own, t: sum(s < t for s in own) / len(own)
        gains = {t: share(bad, t) - 2 * share(good, t) for t, _ in docs} if good and bad else {}
        best = max(gains.values(), default=0)
        got = quality_rules.least_path_length([(s, g, n) for (s, g), n in Counter(docs).items()], 2)
        assert got == -1 if best <= 1e-12 else abs(gains[round(got * quality_rules.STEPS)] - best) < 1e-12
