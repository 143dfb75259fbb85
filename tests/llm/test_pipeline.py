"""The corpus pipeline over a small table, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from llm.rows import documents
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, tables).collect(), docs.schema)
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}


def test_documents_without_language_labels_stay(spark):
    docs = documents(spark, ["some words", "été", "слово", "12 !?", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_leaks_drop_only_the_rows_that_hold_them(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [item, "clean text", item, "other clean text"], [None, None, 1, 1])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == ["clean text", "other clean text"]


def test_stages_leave_columns_of_any_name_alone(spark, tmp_path):
    """All columns keep their values, whatever the stages call their own; an empty table passes through."""
    spark.createDataFrame([(1, "an item of the benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["the cat sat on the mat and then it went home to sleep", "a dog ran over the hill before the sun was up", "el gato y la casa de la niña"]
    docs = documents(spark, texts).withColumns({c: F.lit(c) for c in ("lang_pred", "dropped", "component_id", "text_key", "_blob_")})
    docs = docs.withColumn("lang", F.when(F.col("text").startswith("el"), "es").otherwise("en"))
    want = sorted(map(tuple, docs.collect()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect())) == want, name
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.columns == docs.columns and empty.collect() == []


def test_languages_without_labels_are_dropped(spark):
    texts = ["the cat sat on the mat and it was good"] * 20 + ["el gato y la casa de la niña en el mar"] * 5
    labelled = documents(spark, texts).withColumn("lang", F.when(F.col("text").startswith("el"), "es").otherwise("en"))
    others = ["это предложение на другом языке", "αυτή είναι μια πρόταση", "これは文です", "ეს არის წინადადება", "यह एक वाक्य है"]
    docs = labelled.union(documents(spark, others, [100 + i for i in range(len(others))]).withColumn("lang", F.lit(None).cast("string")))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(25))
