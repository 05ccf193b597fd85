"""Passages, near-duplicates and statistics against direct definitions."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakewatch.llm import decontamination, quality_rules, simhash, substring_dedup
from lakewatch.llm.components import connected_components
from lakewatch.llm.texts import raw_bytes
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(rows, n=13):
    """What is left of each (key, text), word by word; rows without a key are compared with none."""
    first = {}
    for key, text in rows:
        w = WORD.findall(text or "")
        for i in range(len(w) - n + 1):
            if key is not None:
                first[tuple(w[i : i + n])] = min(key, first.get(tuple(w[i : i + n]), key))
    for key, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for i in range(len(w) - n + 1):
            if key is not None and first[tuple(w[i : i + n])] < key:
                gone.update(range(i, i + n))
        yield key, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]


def test_passages_of_earlier_documents_are_cut(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    for blocks in (1, 5):
        result = substring_dedup.remove_repeats(odd_documents, blocks=blocks)
        assert result.columns == ["doc_id", "text", "score", "component_id", "n_words", "n_removed"]
        got = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in result.collect()]
        assert sorted(got, key=order) == sorted(without_repeats(rows), key=order)


def test_text_around_a_cut_passage_keeps_its_white_space(spark):
    shared = sentence(5, 13)
    docs = spark.createDataFrame([(1, shared), (2, f"a\n\n  b {shared}\tc\n d"), (3, None)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()}
    assert texts == {1: shared, 2: "a\n\n  b c\n d", 3: None}


def test_a_frequent_long_word_does_not_fill_one_subtree(spark):
    texts = [" ".join(w for i in range(4000) for w in ("boilerplate", *sentence(4000 * k + i, 4).split())) for k in range(3)]
    common = substring_dedup.common_words(spark.createDataFrame([(t,) for t in texts], "text string"), "text", 4)
    *_, leaves = substring_dedup._leaves(pa.array(texts), 13, 4, common)
    assert 0 < common.sum() < 100 and np.bincount(leaves >> np.uint64(60), minlength=16).max() < len(leaves) / 8


def test_blocks_hold_equal_bytes(spark):
    docs = spark.createDataFrame([(i, "x" * (20_000 if i < 100 else 10)) for i in range(1000)], "doc_id long, text string")
    size = F.octet_length("text")
    blocks = docs.groupBy(substring_dedup.key_blocks(docs, "doc_id", 10, size, 2_009_000)).agg(F.sum(size).alias("bytes")).collect()
    assert len(blocks) == 10 and max(b.bytes for b in blocks) < 300_000


def test_no_documents(no_documents, spark):
    assert substring_dedup.remove_repeats(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
    benchmark = spark.createDataFrame([(1, sentence(2, 40))], "item_id int, text string")
    assert decontamination.find_passages(no_documents, benchmark).count() == 0
    assert decontamination.find_passages(no_documents, benchmark.limit(0)).count() == 0


def simhash_of(text):
    w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    features = [xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(f >> b & 1 for f in features) > len(features))


def test_fingerprints(odd_documents):
    for r in simhash.fingerprints(odd_documents).collect():
        assert r.fingerprint % (1 << 64) == simhash_of(r.text)


def test_near_duplicates_share_the_smallest_key(odd_documents):
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(odd_documents).collect())
    assert got == [(0, 1), (1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 6), (7, 6), (8, 1), (9, 9), (9, 9), (10, 10)]


def test_links_join_what_all_pairs_would(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED", 20)  # so that blocks are split
    rng = np.random.default_rng(0)
    centres = rng.integers(-(1 << 63), (1 << 63) - 1, 30)
    flipped = lambda: np.left_shift(np.int64(1), rng.integers(0, 64, 40))
    x = np.unique(np.concatenate([c ^ flipped() ^ flipped() for c in centres] + [centres, centres ^ np.int64(-(1 << 63)) ^ (1 << 30)]))
    near = np.array([[((a ^ b) % (1 << 64)).bit_count() <= 3 for b in x.tolist()] for a in x.tolist()])
    label = x.copy()
    for _ in range(50):
        label = np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1)
    links = simhash.links(spark.createDataFrame([(int(v),) for v in x], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert [got.get(int(v), int(v)) for v in x] == label.tolist()


def test_fingerprints_that_differ_in_the_highest_bit_are_linked(spark):
    x = [5, 5 ^ (1 << 30) ^ -(1 << 63)]
    links = simhash.links(spark.createDataFrame([(v,) for v in x], "fingerprint long"))
    assert [{r.a, r.b} for r in links.collect()] == [set(x)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_statistics(odd_documents):
    for r in quality_rules.statistics(odd_documents).collect():
        text = r.text or ""
        w = WORD.findall(text)
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        count = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))


def test_repeated_lines_and_symbols(spark):
    docs = spark.createDataFrame([(1, "a b\n\n\na b\r\n a b\na b\n#|x"), (2, "a b")], "doc_id long, text string")
    got = {r.doc_id: (r.n_dup_lines, r.n_symbols) for r in quality_rules.statistics(docs).collect()}
    assert got == {1: (1, 2), 2: (0, 0)}


def test_rules_reject_what_good_documents_never_have(spark):
    good = [(i, sentence(i, 80), 1) for i in range(200)]
    bad = [(i, " ".join(w + "***" for w in sentence(i, 80).split()), 0) for i in range(200, 260)]
    rows = spark.createDataFrame(good + bad + [(900, None, 1), (901, "short", 1)], "doc_id long, text string, quality int")
    forest = quality_rules.learn(rows, rows.where("doc_id % 2 = 0"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(rows, forest).collect()}
    assert sum(kept[i] for i in range(200)) >= 195 and sum(kept[i] for i in range(200, 260)) <= 3
    assert not kept[900] and not kept[901]


def edits(passage, text):
    """The fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for a in passage:
        new = [row[0] + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edited_passages_are_found_within_the_budget(spark):
    passage = sentence(11, 30)
    changed = [passage[:k] + "#" * n + passage[k + n :] for k, n in ((0, 3), (40, 9), (60, 14), (70, 25))]
    rows = [(i, f"{sentence(20 + i, 50)} {c.upper()}\n{sentence(40 + i, 9)}") for i, c in enumerate([passage, *changed])]
    docs = spark.createDataFrame(rows + [(50, sentence(50, 400)), (51, None), (52, ""), (53, passage[:60])], "doc_id long, text string")
    benchmark = spark.createDataFrame([("p", passage), ("p", passage), ("short", "a b c"), ("none", None)], "item_id string, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_passages(docs, benchmark).collect()}
    budget = min(len(passage) // 10, (len(passage) - 8) // 8)
    want = {(i, "p"): edits(passage, " ".join(t.lower().split())) for i, t in rows}
    assert got == {k: n for k, n in want.items() if n <= budget} and len(got) >= 3


def test_short_passages_must_match_exactly(spark):
    passage = "quiet rivers bend it"
    docs = spark.createDataFrame([(1, f"{sentence(1, 30)} Quiet  rivers\nbend it {sentence(2, 9)}"), (2, f"{sentence(3, 30)} quiet rivers bent it"), (None, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("p", passage)], "item_id string, text string")
    assert {(r.doc_id, r.edits) for r in decontamination.find_passages(docs, benchmark).collect()} == {(1, 0), (None, 0)}
    assert [r.doc_id for r in decontamination.without_passages(docs, benchmark).collect()] == [2]


def test_repeated_characters_take_bounded_memory():
    line, text = "-" * 80 + " one line of a table", "-" * 1_000_000 + " x"
    passages = decontamination.Passages.of([line], 0.1, 50)
    tracemalloc.start()
    found = decontamination._find(passages, passages.index(), *decontamination.plain(*raw_bytes(pa.array([text, line, "a " + line]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found[0].tolist()) == {1, 2} and peak < 800_000_000


def test_passages_cut_by_the_ends_of_documents_are_found(spark):
    passage = sentence(11, 40)
    budget = min(len(passage) // 10, (len(passage) - 8) // 8)
    rows = []
    for j in range(1, budget + 1):
        rows += [sentence(100 + j, 30 + j % 7), passage[j:].strip() + " " + sentence(200 + j, 9), sentence(300 + j, 9) + " " + passage[:-j].strip()]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.edits for r in decontamination.find_passages(docs, spark.createDataFrame([("p", passage)], "item_id string, text string")).collect()}
    want = {i: edits(passage, t) for i, t in enumerate(rows)}
    assert got == {i: n for i, n in want.items() if n <= budget}
