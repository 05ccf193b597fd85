"""Phrase counts, scores and paths against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from lakewatch.llm import collocations as co


def plain(rows: list[tuple], least: int, share: int, top: int) -> set[tuple]:
    """The report by counting every phrase at every place."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    candidates = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, p), a in candidates.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                inside[lang, p[i : i + k]] = max(inside[lang, p[i : i + k]], a)
    for (lang, p), a in candidates.items():
        if 100 * inside[lang, p] >= share * a:
            continue
        parts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(p).encode(), l, r))
    out, rank = set(), Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.add((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return out


def test_equals_plain_counting(spark):
    rng = random.Random(5)
    vocabulary = ["The", "of", "é", "End", "x-1", "日本", "to"]
    rows = [(rng.choice(["a", "b", None, "und"]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " \t", ".", "\n", ", "]) for _ in range(60))) for _ in range(40)]
    rows += [("a", None), ("a", ""), ("c", " .. \t"), ("a", "one two three four five six. End"), ("b", "to " * 500)] * 6
    for least, share, top in ((5, 80, 2000), (20, 50, 7)):
        got = co.collocations(spark.createDataFrame(rows, "lang string, text string"), least=least, share=share, top=top)
        assert {tuple(r)[:8] for r in got.collect()} == plain(rows, least, share, top)


def test_paths_join_edges_without_a_branch(spark):
    rows = [("a", "w1 w2 w3 w4 w5 w6 w7 w8 w9")] * 3 + [("a", "x w4 w5 w6 y")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = {(r.gram, r.path, r.place) for r in co.paths(co.phrase_counts(co.edges(docs, "lang", least=3), 3)).collect()}
    # "w4 w5 w6" is also entered from x, so the path ends before it.
    assert found == {("w1 w2 w3 w4", "w1 w2 w3 w4", 0), ("w2 w3 w4 w5", "w1 w2 w3 w4", 1), ("w3 w4 w5 w6", "w1 w2 w3 w4", 2),
                     ("w4 w5 w6 w7", "w4 w5 w6 w7", 0), ("w5 w6 w7 w8", "w4 w5 w6 w7", 1), ("w6 w7 w8 w9", "w4 w5 w6 w7", 2)}


def test_scores_past_64_bits(spark):
    big = 10**13
    counts = spark.createDataFrame([("a", "x", 1, big), ("a", "y", 1, big + 1), ("a", "x y", 2, big - 3)], "group string, gram string, size int, n long")
    row = co._weakest_cuts(counts.where("size = 2"), counts).first()
    assert (row.l, row.r, row.score) == (big, big + 1, 2_000_000 * (big - 3) // (2 * big + 1))


def test_odd_documents_and_none(spark, odd_documents, no_documents):
    assert co.collocations(no_documents, "component_id").count() == 0
    found = co.collocations(odd_documents, "component_id", least=2)
    assert found.where("lang = 'x'").count() > 0
