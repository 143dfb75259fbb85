"""Group spelling variants: rare words that differ in one letter from a much more frequent one.

Two words are near if one inserted, deleted or replaced code point turns one into the other. They are found by
asymmetric q-chunks. The shorter word is cut into two disjoint chunks, of which one edit leaves one whole. The other
word gives its grams of that size at the places where such a chunk can lie, at most one place further on. One
chunk alone is shared by very many words of a large corpus, so the half that holds the edit is cut in two the same
way, and one of its chunks is whole as well. A key is thus all of a word but about a quarter. How many words can share
one is bounded by the letters that fit into the gap, not by the corpus. Words that share a key are then compared.

The words and their keys are spread by hash, and no step holds all words of a key group in memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import returning_memory, spread_scan, whole_text
from feedlens.session import materialize, ship_package

COUNTED_WORDS = 500_000  # distinct words that a task counts before it passes their counts on


def letter_runs(least: int) -> re.Pattern:
    """Runs of at least ``least`` letters, A to Z being in lower case already."""
    return re.compile(f"[a-zÀ-ÿ]{{{least},}}")


def count_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts. Only A to Z are lower-cased; a null text has no words."""
    ship_package(docs.sparkSession)
    runs = letter_runs(min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(found) > COUNTED_WORDS:
                    yield table()
                    found.clear()
        yield table()

    return (spread_scan(docs.select(whole_text().alias("text"))).mapInArrow(returning_memory(count), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def gap_keys(length: Column, extra: int) -> list[Column]:
    """For a word of ``length`` + ``extra`` code points, the hash of what is left without each quarter in turn.

    An extra code point counts to the quarter left out. A word of ``length`` that differs from this one in that
    quarter alone has the same hash.
    """
    half = F.floor(length / 2)
    starts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    word, out = F.col("word"), []
    for k in range(4):
        start, end = starts[k].cast("int"), (starts[k + 1] + extra).cast("int")
        rest = F.concat(word.substr(F.lit(1), start), word.substr(end + 1, F.length(word)))
        out.append(F.xxhash64(length, F.lit(k), rest))
    return out


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words with both counts, the same pair at most four times."""
    length = F.length("word")
    own = words.select("word", "n", F.explode(F.array(*gap_keys(length, 0))).alias("gap"))
    keys = [F.struct(F.lit(extra == 1).alias("longer"), key.alias("gap"))
            for extra in (0, 1) for key in gap_keys(length - extra, extra)]
    other = (words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(*keys)).alias("_k"))
             .select("other", "other_n", "_k.longer", "_k.gap"))
    return (own.join(other, "gap")
            .filter((F.col("longer") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n"))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for chains of at most ``steps``; doubles its reach."""
    roots, reach = forms.select("word", F.col("form").alias("root")), 1
    while reach < steps:
        roots = materialize(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        reach *= 2
    return roots


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For each row of ``words`` (distinct ``word``, its count ``n``): its near words, form and root.

    ``form`` is the near word with the largest count (the first in code-point order of equal ones), if that count is
    at least ``ratio`` times the word's own; ``root`` is where following forms ends, the word itself without one.
    """
    words = materialize(words.select("word", "n"), "words")
    pairs = near_pairs(words)
    both = F.explode(F.array(F.struct("word", "other", F.col("other_n").alias("m")),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("m"))))
    # Each word also has a row of its own, which carries its count and keeps words without near ones.
    links = (pairs.select(both.alias("_l")).select("_l.*")
             .union(words.select("word", F.lit(None).cast("string"), F.col("n")))
             .repartition("word").distinct())
    best = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("m")).alias("m"), "other")))
    near = links.groupBy("word").agg(F.max(F.when(F.col("other").isNull(), F.col("m"))).alias("n"),
                                     F.count("other").alias("n_near"), best.alias("_best"))
    formed = -F.col("_best.m") >= ratio * F.col("n")
    near = materialize(near.select("word", F.when(formed, F.col("_best.other")).alias("form"), "n", "n_near",
                                   F.when(formed, -F.col("_best.m")).alias("form_n")), "near")
    most, steps = words.agg(F.max("n")).first()[0] or 0, 0
    while ratio > 1 and most >= ratio:  # counts grow by the ratio with every step of a chain
        most, steps = most // ratio, steps + 1
    roots = follow_forms(near.filter("form is not null"), steps)
    return (near.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
