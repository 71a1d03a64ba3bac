from __future__ import annotations

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.toxicity import ToxicityModel


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_the_last_packs(spark, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.001" else scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns, name
        kept = docs.count()
        assert 0.8 * before < kept <= before, name
        before = kept
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 0.7 * before


def test_empty_documents_pass_every_stage(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0


def test_labels_of_one_kind_drop_nothing(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    monkeypatch.setattr(corpus_pipeline, "toxicity_model", lambda *_: ToxicityModel.fit(docs, labels))
    assert corpus_pipeline.drop_toxic(spark, docs, sf001).count() == docs.count()


def test_a_repeated_doc_id_loses_no_unique_text(spark, docs_of):
    a, b = ("one text about the sea and its many ships " * 5, "quite another story told by the old miller " * 5)
    rows = [(3, a), (5, a), (5, b), (5, b), (8, "a third one"), (None, a)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs_of(rows), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (5, b), (8, "a third one"), (None, a)], key=str)
