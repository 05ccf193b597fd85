"""From raw documents to token ids: the corpus operators in a row.

Each stage is a function of (session, documents, tables folder) that returns the
documents it keeps; its result is written and read again as the next one's input.
The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import byte_bpe, decontamination, quality_rules, simhash, substring_dedup
from lakewatch.llm.jobs import table, tokenizer_path
from lakewatch.session import new_run_dir


def _beside_text(docs: DataFrame) -> F.Column:
    """All other columns in one, so that no name meets those that an operator adds."""
    return F.struct(*(c for c in docs.columns if c != "text")).alias("beside")


def _as_before(docs: DataFrame, **changed: F.Column) -> list[F.Column]:
    """The columns of ``docs`` out of ``text`` and ``beside``."""
    return [changed.get(c, F.col("text") if c == "text" else F.col("beside")[c]).alias(c) for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    forest = quality_rules.learn(docs, table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs.select("text", _beside_text(docs)), forest).where("kept").select(*_as_before(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier one has."""
    cut = substring_dedup.remove_repeats(docs.select("doc_id", "text", _beside_text(docs)))
    return cut.select(*_as_before(docs, n_chars=F.length("text").cast("long")))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_passages(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids; ``exact`` says that they decode to its text."""
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("exact"))


STAGES = [
    ("quality rules", good_documents),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_leaks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
