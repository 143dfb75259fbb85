"""Ready-made jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    byte_bpe,
    decontaminate,
    fill_middle,
    jaccard_join,
    language_id,
    packing,
    quality_rules,
    secret_scan,
    substring_dedup,
    token_store,
    toxicity,
    weak_quality,
)
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary(name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into a token store, read it back, and return position, length and CRC of each."""
    path = new_work_dir(spark, "tokens") + "/store"
    token_store.write_token_store(read_table(spark, tables_dir, "documents"), path, vocabulary())
    return token_store.read_documents(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_sequences(read_table(spark, tables_dir, "documents"), vocabulary())


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def secret_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents into a new ledger and return the secrets of each: counts, a digest and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_history(docs, new_work_dir(spark, "secrets") + "/ledger")
    base = [r.name for r in secret_scan.BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    count = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    plain = secret_scan.listed(of(*base))
    return found.select("doc_id", *count, F.sha2(plain, 256).alias("base_sha256"),
                        secret_scan.listed(F.col("findings")).alias("spans"))


def quality_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judge_pages(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the language model to two thirds of the labelled documents and judge all documents."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", language_id.is_held_out())
    model = language_id.fit_languages(docs.filter("not held_out"), vocabulary(PIECE_VOCABULARY))
    return language_id.identify(docs, model, keep=("held_out",))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the place and similarity."""
    return decontaminate.find_items(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that come earlier: counts and a digest of what stays."""
    cut = substring_dedup.drop_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def weak_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the quality scorer to the corpus and score every document."""
    docs = read_table(spark, tables_dir, "documents")
    return weak_quality.score_quality(docs, weak_quality.fit_scorer(docs))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the severity model to the labelled documents and score every document."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels")))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange half of all documents for fill-in-the-middle training: form, lengths, and digests before and after."""
    moved = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary and decode them again: number of ids, and digests of both."""
    path = vocabulary(BYTE_VOCABULARY)
    coded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), path)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2(byte_bpe.decoded(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))
