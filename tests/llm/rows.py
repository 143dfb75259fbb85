"""Rows that the tests of the training-data operators share. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "a b été \U0001f600", "x" * 5000, "same text here", "same text here"]
# Columns that the operators use inside; they must not clash with those of the input.
EXTRA = "node long, key string, shingles string, unit int, findings string, kept string, score string, block int"


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Documents with ids from 0 and extra columns."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", 7, "k", "s", 1, "f", "x", "y", 2) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, {EXTRA}").repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in both columns, empty and long texts, repeated rows and ids."""
    return documents(spark, ODD_TEXTS, [None, 1, 2, 3, 4, 5, 6, 7, 7])


def near_copies(seed: int, n_words: list[int], copies: int, vocabulary: int = 400) -> list[str]:
    """Random texts, each with copies in which some words are changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    out = []
    for n in n_words:
        text = rng.choices(words, k=n)
        out.append(" ".join(text))
        for _ in range(copies):
            changed = list(text)
            for _ in range(rng.randint(0, max(1, n // 25))):
                changed[rng.randrange(n)] = f"n{rng.randrange(10**9)}"
            out.append(" ".join(changed))
    rng.shuffle(out)
    return out
