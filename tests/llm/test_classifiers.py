"""Learned operators on held-out rows, and licences on small file trees."""

from __future__ import annotations

import os
import random
import textwrap
import time
from math import exp

from lakewatch.llm import jobs, language_id, licenses, quality_net, toxicity
from tests.llm.conftest import sentence


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = {r.doc_id: r.lang for r in jobs.table(spark, folder, "documents").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.languages(spark, folder).collect() if r.held_out and known[r.doc_id] is not None]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) >= 0.98 * len(rows)


def test_texts_without_letters_have_no_language(odd_documents, no_documents):
    profiles = {"a": language_id.ngrams("abc abc").tolist(), "b": language_id.ngrams("xyz").tolist()}
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd_documents, profiles).collect()}
    assert [got[i] for i in (2, 3, 4)] == ["und"] * 3 and got[6] == "a"
    assert language_id.learn(no_documents.withColumnRenamed("component_id", "lang")) == {}
    assert {r.lang_pred for r in language_id.identify(odd_documents, {}).collect()} == {"und"}


def test_odd_texts_are_scored(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (99, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    net, model = quality_net.learn(odd_documents, labels), toxicity.learn(odd_documents, labels)
    for docs in (odd_documents, no_documents):
        assert quality_net.score(docs, net).where("score between 0 and 1").count() == docs.count()
        assert toxicity.score(docs, model).where("score between 0 and 1").count() == docs.count()


def test_nothing_to_learn_from_gives_equal_scores(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(99, 1)], "doc_id long, quality int")
    for docs, known, expected in ((odd_documents, labels, 0.99), (no_documents, labels.limit(0), 0.5)):
        scores = {round(r.score, 6) for r in quality_net.score(odd_documents, quality_net.learn(docs, known)).collect()}
        assert scores == {expected}


def test_segments_take_linear_time():
    def seconds(n):
        began = time.process_time()
        assert len(toxicity.segments(list(range(0, 9 * n, 9)), [2.0] * n)) == n
        return time.process_time() - began

    assert seconds(200_000) < 5


def test_segments_are_the_maximal_ones():
    """Against the definition: the best segment, then the same left and right of it."""

    def best(scores, first):
        sums = [(sum(scores[a : b + 1]), -(b - a), a, b) for a in range(len(scores)) for b in range(a, len(scores))]
        total, _, a, b = max(sums, default=(0, 0, 0, 0))
        return [] if total <= 0 else [*best(scores[:a], first), (first + a, first + b, total), *best(scores[b + 1 :], first + b + 1)]

    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.choice([-toxicity.DRIFT] * 3 + [rng.uniform(0.1, 4)]) for _ in range(rng.randint(0, 16))]
        places = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.segments(places, [scores[i] for i in places])
        want = best(scores, 0)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, gpl = licenses.NOTICES["MIT"], licenses.NOTICES["GPL-3.0"]
    body = sentence(1, 50)
    rows = [("LICENSE", mit), ("a/COPYING", f"{body}\n{gpl}"), ("a/b/x.txt", body), ("a/y.txt", f"{body}\n  {mit.upper()}\n{body}"), ("z.txt", body),
            ("c/License.md", "all rights reserved"), ("c/d.txt", None), (None, mit), ("a/b/x.txt", body)]
    files = spark.createDataFrame([(p, t, "old") for p, t in rows], "path string, text string, license string")
    got = sorted((r.path or "", r.license, r.found_in) for r in licenses.scan(files).collect())
    assert got == sorted([("LICENSE", "MIT", "LICENSE"), ("a/COPYING", "GPL-3.0", "a/COPYING"), ("a/b/x.txt", "GPL-3.0", "a"), ("a/b/x.txt", "GPL-3.0", "a"),
                          ("a/y.txt", "MIT", "a/y.txt"), ("z.txt", "MIT", ""), ("c/License.md", "MIT", ""), ("c/d.txt", "MIT", ""), ("", None, None)], key=str)
    assert licenses.scan(files.limit(0)).count() == 0


def test_full_licence_texts_and_wrapped_headers_are_found(spark):
    body = sentence(1, 50)
    wrapped = lambda t, mark: "\n".join(mark + line for line in textwrap.wrap(t, 60))
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some One\n\n{t}", name) for name, t in licenses.full_texts()]
    rows += [(f"h{i}/x.py", f"{wrapped(t, '# ')}\n{body}", name) for i, (name, t) in enumerate(licenses.HEADERS)]
    rows += [("t/a.c", f"/* SPDX-License-Identifier: GPL-2.0-only */\n{body}", "GPL-2.0"), ("t/b.c", f"// SPDX-License-Identifier: MIT OR Apache-2.0\n{body}", "MIT OR Apache-2.0"),
             ("MIT/x.txt", body, "MIT"), ("u/x.txt", body, None)]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    assert {r.path: r.license for r in licenses.scan(files).collect()} == {p: name for p, _, name in rows}


def test_many_toxic_passages_of_a_long_text_all_count():
    # 10 segments of this score are expected by chance.
    score = lambda n: toxicity.surprise([5.0] * n, 1_000_000, 1.0, 10 / 1_000_000 * exp(5.0))
    assert score(10) < 0.01 and score(100) > 0.99
    assert toxicity.surprise([5.0] * 5000, 1_000_000, 1.0, 1.0) == 0.0
