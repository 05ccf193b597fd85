"""Byte-level BPE: texts to token ids and back, by a file of merge ranks."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakewatch.llm.pieces import PieceEncoder
from lakewatch.llm.texts import binary_array, map_texts, raw_bytes

#: The byte offset of every so-manieth token is kept, so that a part of a text can be decoded alone.
OFFSET_EVERY = 1024


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line for each token, its bytes in base64 and its rank."""
    return Path(path).read_bytes()


def token_bytes(ranks: bytes) -> list[bytes]:
    """Each token's bytes, by its id; ids that the file leaves out are empty."""
    pairs = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines())]
    tokens = [b""] * (1 + max(i for i, _ in pairs))
    for i, token in pairs:
        tokens[i] = token
    return tokens


def _encoder(ranks: bytes) -> PieceEncoder:
    from tiktoken import _tiktoken

    by_bytes = {token: i for i, token in enumerate(token_bytes(ranks)) if token}
    merge = _tiktoken.CoreBPE(by_bytes, {}, r"[\s\S]+").encode_single_piece
    return PieceEncoder(lambda piece: merge(piece.encode()))


def _vocabulary(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = token_bytes(ranks)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the token ids of each whole text.

    Adds ``token_ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and
    ``token_offsets`` (the byte offset in the text of tokens 0, 1024, 2048, ...).
    A null or empty text has no tokens. Each row is encoded by itself, so
    repeated rows and null keys need no rule; columns of the new names are replaced.
    """
    columns = T.StructType.fromDDL("token_ids binary, n_tokens bigint, token_offsets array<bigint>")

    def make():
        encoder, sizes = _encoder(ranks), _vocabulary(ranks)[2]

        def compute(texts: pa.Array) -> list:
            ids, counts = encoder.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum(counts)
            before = np.concatenate([[0], np.cumsum(sizes[ids])])
            offsets = [before[a:b:OFFSET_EVERY] - before[a] for a, b in zip(ends - counts, ends)]
            return [binary_array(ids.view(np.uint8), 4 * counts), counts, pa.array(offsets, pa.list_(pa.int64()))]

        return compute

    return map_texts(docs, columns, make, text)


def decode(docs: DataFrame, ranks: bytes, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that each row's token ids stand for; none for null."""

    def make():
        vocabulary, places, sizes = _vocabulary(ranks)

        def compute(packed: pa.Array) -> list:
            data, offsets = raw_bytes(packed)
            ids = np.frombuffer(data.tobytes(), "<u4")
            total = np.concatenate([[0], np.cumsum(sizes[ids])])
            out = vocabulary[np.repeat(places[ids] - total[:-1], sizes[ids]) + np.arange(total[-1])]
            return [binary_array(out, np.diff(total[offsets // 4]))]

        return compute

    return map_texts(docs, T.StructType().add("decoded", "binary"), make, token_ids)
