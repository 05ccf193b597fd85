"""Small documents for the corpus operators, odd ones among them."""

from __future__ import annotations

import random

import pytest

#: Columns whose names the operators use themselves.
CLASHING = "n_words long, score long, BLOCK__ long, component_id string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, one-word, very long, repeated and equal texts, and a null key; invented for the tests."""
    long = sentence(1, 30_000)
    rows = [(1, sentence(2, 40)), (2, None), (3, ""), (4, " \t\n"), (5, "word"), (6, long), (7, long + " end"), (8, sentence(2, 40)),
            (9, "Über\x0bstraße it's  we'll\n\nx 12,5 \U0001f600 日本"), (9, "Über\x0bstraße it's  we'll\n\nx 12,5 \U0001f600 日本"), (None, sentence(2, 40)), (10, sentence(3, 5) + " " + sentence(2, 40) + " " + sentence(4, 5))]
    return spark.createDataFrame([(i, t, 0, 0, 0, "x") for i, t in rows], f"doc_id long, text string, {CLASHING}")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], f"doc_id long, text string, {CLASHING}")
