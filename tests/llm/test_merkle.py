"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakewatch.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each one's proof."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a : a + 16]
            for k in range(len(run)):
                for i in members[a + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest("".join(run)))
            above.append([i for m in members[a : a + 16] for i in m])
        nodes, members = parents, above
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> tuple[str, dict]:
    """The root, and of each leaf: its group's root and its proof."""
    groups: dict = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, tops = plain_tree([t[0] for t in trees])
    found = {}
    for g, (subroot, proofs), top in zip(order, trees, tops):
        for (_, _, leaf), proof in zip(sorted(groups[g]), proofs):
            found[g, leaf] = (subroot, proof + top)
    return root, found


@pytest.mark.parametrize("sizes,levels", [({"a": 1}, 1), ({"a": 300, "é": 16, None: 17, "z": 1}, 1), ({str(i): 1 + i % 3 + 257 * (i == 5) for i in range(40)}, 2)])
def test_equals_a_plain_tree(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)  # small blocks: several rounds of exchange
    monkeypatch.setattr(merkle, "BLOCK", 16**levels)
    rows = [(g, None if i == 0 else 7 * i % n, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    root, expected = plain_manifest(rows)
    got = merkle.with_proofs(spark.createDataFrame(rows, "source string, doc_id long, leaf string"), "leaf", "source", "doc_id")
    got = got.withColumns({"folded": merkle.folded_root("leaf", "proof"), "siblings": merkle.siblings_digest("proof")}).collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, proof = expected[r.source, r.leaf]
        assert (r.subroot, r.root, r.folded, [tuple(x) for x in r.proof]) == (subroot, root, root, proof)
        assert r.siblings == digest("".join(a + b for a, b in proof))


def test_leaf_digest_separates_values(spark):
    df = spark.createDataFrame([(1, "é:", None), (None, "", "x")], "a long, b string, c string")
    assert [r[0] for r in df.select(merkle.leaf_digest(["a", "b", "c"])).collect()] == [digest("1:13:é:-"), digest("-0:1:x")]
    assert df.select(merkle.lower_ascii(F.lit("AZÉ[b"))).first()[0] == "azÉ[b"


def test_odd_documents_and_none(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        leaves = docs.withColumns({"leaf": merkle.leaf_digest(docs.columns), "ROOT": F.lit(1)})
        got = merkle.with_proofs(leaves, "leaf", "component_id", "doc_id")
        assert got.columns == [*docs.columns, "leaf", "subroot", "root", "proof"]
        assert got.count() == docs.count()
        assert got.where(merkle.folded_root("leaf", "proof") != F.col("root")).count() == 0
        assert got.where(merkle.folded_root(F.sha2("leaf", 256), "proof") == F.col("root")).count() == 0
