"""The stages in a row."""

from __future__ import annotations

import os

import corpus_pipeline
from lakewatch.llm import simhash
from lakewatch.llm.jobs import table
from tests.llm.conftest import sentence


def test_stages_keep_the_columns_and_end_in_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < docs.count()
    assert result.where("not exact").count() == 0


def test_stages_on_odd_documents(spark, data_root, odd_documents):
    folder = os.path.join(data_root, "sf0.001")
    docs = odd_documents.selectExpr("*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars", "1 AS kept", "2 AS beside")
    keys = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        if name != "byte-level BPE":
            assert result.columns == docs.columns and result.where("kept <> 1 OR beside <> 2 OR score <> 0").count() == 0
        keys[name] = sorted(r.doc_id or 0 for r in result.select("doc_id").collect())
    everything = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 10]
    assert keys == {"quality rules": [6, 7, 10], "SimHash near-dedup": [1, 2, 5, 6, 9, 9, 10], "substring dedup": everything,
                    "benchmark decontamination": everything, "byte-level BPE": everything}


def test_documents_without_an_id_stay_unless_another_is_alike(spark):
    texts = [(None, sentence(1, 60)), (None, sentence(1, 60)), (None, sentence(2, 60)), (None, sentence(3, 60)), (4, sentence(3, 60))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in simhash.one_of_each_group(docs).collect()) == sorted([(0, sentence(1, 60)), (0, sentence(2, 60)), (4, sentence(3, 60))])
