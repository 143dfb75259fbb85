"""From crawled documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it left. All but the last return
the columns of ``docs``. ``run`` writes the outcome of each stage to the checkpoint folder and goes on from there,
so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontaminate, jaccard_join, language_id, packing, secret_scan
from feedlens.llm.jobs import PIECE_VOCABULARY, vocabulary
from feedlens.session import materialize, new_work_dir
from feedlens.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5
BROADCAST_IDS = 1_000_000  # ids to drop are broadcast up to this number (16 MB), else joined by a shuffle


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the one column of ``dropped``; null is a key like any other."""
    name = unused(docs, "dropped")
    dropped = materialize(dropped.toDF(name).distinct(), "dropped")
    dropped = F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped
    return docs.join(dropped, key.eqNullSafe(F.col(name)), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language better than all others together.

    Where no document has a language label, none can be learned, and all documents with letters stay.
    """
    model = language_id.fit_languages(docs, vocabulary(PIECE_VOCABULARY))
    if model is None:
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    found, score = unused(docs, "lang_pred"), unused(docs, "score")
    judged = language_id.identify(docs, model, keep=tuple(c for c in docs.columns if c != "doc_id"), names=(found, score))
    return (judged.filter((F.col(found) != "und") & (F.col(score) >= LEAST_LANGUAGE_SCORE))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies; rows of one doc_id stay or go together."""
    groups = jaccard_join.similar_groups(docs)
    first = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return without(docs, F.col("doc_id"),
                   groups.groupBy("doc_id").agg(first.alias("first")).filter("not first").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, and no others that share their doc_id."""
    found = decontaminate.search_texts(docs, read_table(spark, tables_dir, "benchmark"))
    return without(docs, decontaminate.text_key(), found.select("text_key"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace found credentials in the texts by a mark."""
    spans = unused(docs, "findings")
    found = secret_scan.scan_history(docs, new_work_dir(spark, "secrets") + "/ledger", name=spans)
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_sequences(docs, vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
