"""Token ids as binary training files: documents in key order, coded with Simple-8b.

A dataset is a Parquet folder with a row for each document, written in
ascending key order. ``shard`` and ``start_in_shard`` place the document's first
id; ``words`` holds its ids as Simple-8b words (little-endian) and
``block_words`` the first word of each block of 256 ids, so a reader can
decode any block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm import simple8b
from lakewatch.llm.pieces import PieceEncoder
from lakewatch.llm.texts import binary_array, raw_bytes, release_memory, slices


def read_tokenizer(path: str) -> str:
    """The content of a ``tokenizers`` JSON file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    # The model spells bytes as characters: printable ones as themselves, others from code point 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spelling = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in printable)}
    tokenize = Tokenizer.from_str(tokenizer).model.tokenize
    return PieceEncoder(lambda piece: [t.id for t in tokenize(piece.encode().decode("latin-1").translate(spelling))], slot_bits=21)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode each whole text, append ``end_id`` and write the ids in ascending key order.

    ``tokenizer`` is the content of a byte-level BPE file of the ``tokenizers``
    library; special tokens spelled in a text are ordinary text. A null or empty
    text is written as the end id alone. Null keys come first; rows with equal
    keys stay separate documents, in any order.
    """
    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL("shard int, start_in_shard bigint, n_tokens bigint, words binary, block_words array<int>")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, text):
                ids, counts = encoder.encode([t or "" for t in part.column(text).to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                words, first_words, blocks = simple8b.pack(ids, counts)
                bounds = np.concatenate([[0], np.cumsum(blocks)])
                heads = np.append(first_words, len(words))[bounds]
                inside = first_words - np.repeat(heads[:-1], blocks)
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                yield pa.RecordBatch.from_arrays([
                    part.column(key), pa.array(np.full(len(counts), shard, np.int32)), pa.array(starts), pa.array(counts),
                    binary_array(words.view(np.uint8), 8 * np.diff(heads)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), inside.astype(np.int32)),
                ], schema.names)
        release_memory()

    docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key).mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, columns: T.StructType, compute: Callable[[np.ndarray, np.ndarray], list], key: str = "doc_id") -> DataFrame:
    """Each document's key, ``start`` (ids of all documents before it) and ``n_tokens``,
    with ``columns`` that ``compute`` gives for the ids of some documents in a row and their counts."""
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.max(F.col("start_in_shard") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written file: few enough to broadcast
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = files.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("start_in_shard"))
    schema = T.StructType([files.schema[key]]).add("start", "long").add("n_tokens", "long")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words"):
                words, offsets = raw_bytes(part.column("words"))
                counts = part.column("n_tokens").to_numpy()
                sizes, blocks = simple8b.block_sizes(counts)
                first_words = part.column("block_words").flatten().to_numpy() + np.repeat(offsets[:-1] // 8, blocks)
                ids = simple8b.unpack(np.frombuffer(words.tobytes(), "<u8"), first_words, sizes).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in schema.names), *map(pa.array, compute(ids, counts))], [*schema.names, *columns.names])

    return placed.select(*schema.names, "words", "block_words").mapInArrow(decode, T.StructType([*schema.fields, *columns.fields]))


def token_ids(ids: np.ndarray, counts: np.ndarray) -> list:
    """The ids themselves, a list for each document."""
    return [np.split(ids.astype(np.int64), np.cumsum(counts)[:-1])]


def checksums(ids: np.ndarray, counts: np.ndarray) -> list:
    """The unsigned CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    data, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(counts)
    return [[zlib.crc32(data[b - 4 * n : b]) for b, n in zip(ends.tolist(), counts.tolist())]]
