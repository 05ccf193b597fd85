"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes a session and a folder that holds ``documents.parquet``
(``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet`` (``doc_id``, ``quality``,
``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.llm import byte_bpe, collocations, decontamination, language_id, pii, quality_net, quality_rules, simhash, substring_dedup, token_files, toxicity
from lakewatch.session import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words left after passages of 13 words that earlier documents have are cut."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def held_out(buckets: int, bucket: int) -> F.Column:
    """Whether a document is kept from learning: by the CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == bucket


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by profiles learned from the documents that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out(5, 0).alias("held_out"))
    profiles = language_id.learn(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark passage, with up to a tenth of it edited."""
    return decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance of being good text, learned from labels that are not held out."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    net = quality_net.learn(docs, labels.where(~held_out(5, 0)))
    scored = quality_net.score(docs.withColumn("held_out", held_out(5, 0)), net)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    judged = quality_rules.judge(docs, quality_rules.learn(docs, labels))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, with its toxic passages, learned from labels that are not held out."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    model = toxicity.learn(docs, labels.where(~held_out(3, 1)))
    scored = toxicity.score(docs.withColumn("held_out", held_out(3, 1)), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "segments")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id in its group of near-duplicates."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(docs, ranks).select("doc_id", "n_tokens", "token_ids")
    return byte_bpe.decode(encoded, ranks).select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read back where each document's ids lie, with a checksum."""
    path = new_run_dir(spark, "token-files")
    tokenizer = token_files.read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer, end_id=0)
    return token_files.read_token_files(spark, path, T.StructType().add("ids_crc32", "long"), token_files.checksums)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most firmly."""
    return collocations.collocations(table(spark, tables_dir, "documents"), "lang", least=30, share=80, top=2000)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, as ``kind:start:end`` in characters, and how much the plain patterns find."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find(docs, pii.learn(docs))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"))
