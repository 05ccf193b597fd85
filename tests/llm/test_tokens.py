"""Token ids against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lakewatch.llm import byte_bpe, simple8b, token_files
from lakewatch.llm.jobs import tokenizer_path
from lakewatch.session import new_run_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {t: i for i, t in enumerate(byte_bpe.token_bytes(ranks))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def test_random_texts_split_as_the_pattern_says(ranks, library):
    rng = random.Random(0)
    letters = list("aab'''sstdmrevl  \n\t1.é ٣\x1c\x85日😀")
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    ids, counts = byte_bpe._encoder(ranks).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(t) for t in texts]


def test_documents_round_trip(odd_documents, ranks, library):
    result = byte_bpe.decode(byte_bpe.encode(odd_documents, ranks), ranks).collect()
    assert len(result) == odd_documents.count()
    for r in result:
        ids = library.encode_ordinary(r.text or "")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == (r.text or "").encode()
        assert r.token_offsets == [len(library.decode_bytes(ids[:i])) for i in range(0, len(ids), byte_bpe.OFFSET_EVERY)]


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for _ in range(100):
        counts = rng.integers(0, 600, rng.integers(1, 9))
        values = rng.integers(0, 1 << 60, counts.sum(), dtype=np.uint64) >> rng.integers(0, 60, counts.sum(), dtype=np.uint64)
        words, first, _ = simple8b.pack(values, counts)
        assert (simple8b.unpack(words, first, simple8b.block_sizes(counts)[0]) == values).all()
    with pytest.raises(ValueError):
        simple8b.pack(np.array([1 << 60], np.uint64), np.array([1]))


def test_token_files_keep_key_order(spark, odd_documents):
    path, name = new_run_dir(spark, "tokens"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(odd_documents, path, token_files.read_tokenizer(name), end_id=0)
    columns = T.StructType.fromDDL("ids array<bigint>")
    rows = sorted(token_files.read_token_files(spark, path, columns, token_files.token_ids).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    library, texts = Tokenizer.from_file(name), {}
    for r in odd_documents.collect():
        texts[r.doc_id] = library.encode(r.text or "", add_special_tokens=False).ids + [0]
    assert all(r.ids == texts[r.doc_id] for r in rows)


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_path("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
