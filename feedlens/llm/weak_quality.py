"""A quality classifier without hand-made labels.

Simple labellers look at one trait of a text each and vote good, bad, or not at all. They overlap and err. Expectation
maximisation over the counts of all vote patterns in the corpus estimates how often each labeller votes which way for
good and for bad texts, and from that the chance that a text with given votes is good. These chances are the labels of
a linear scorer over hashed features, which also sees traits that no labeller looks at. The scorer judges every text.

The vote patterns are counted over the whole corpus; the driver holds one number for each pattern. The scorer is fitted
to a bounded sample, see ``SAMPLE_DOCS``. Null and empty texts score 0. Rows are judged one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.linear import OrdinalModel, fit_ordinal
from feedlens.llm.quality_rules import LOWER, UPPER, Page
from feedlens.llm.text import spread_scan, whole_text
from feedlens.session import ship_package

SAMPLE_DOCS = 8000  # texts that the scorer is fitted to at most, picked by a hash of the id
FEATURES = 1 << 16

BAD, NO_VOTE, GOOD = 0, 1, 2


# Every letter stands for its case and every digit for any other; other signs stay.
_SHAPES = bytes(65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b > 127 else 48 if 48 <= b < 58 else b for b in range(256))
_RUNS = re.compile(rb"(.)\1+")
PLAIN_SHAPES = [start + end for start in (b"a", b"Aa", b"A") for end in (b"", b",", b".")]


class ShapedPage(Page):
    """A page with the shapes of its words, as ``Aa.`` or ``A!``: runs of the same kind of sign count as one."""

    @cached_property
    def shapes(self) -> Counter:
        return Counter(_RUNS.sub(rb"\1", self.text.translate(_SHAPES)).split())

    @cached_property
    def n_again(self) -> int:
        """Words that are the same as the word before."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))


def between(value: float, good: float, bad: float) -> int:
    """Good up to one bound, bad from another one on, no vote between them."""
    return GOOD if value <= good else BAD if value >= bad else NO_VOTE


def capitals(page: ShapedPage) -> int:
    upper = len(page.joined) - len(page.joined.translate(None, UPPER))
    lower = len(page.joined) - len(page.joined.translate(None, LOWER))
    return between(upper, 0.15 * lower, 0.5 * lower)


def plain_words(page: ShapedPage) -> int:
    """Words of letters alone, but for a comma or full stop at their end."""
    return between(page.n_words - sum(page.shapes[s] for s in PLAIN_SHAPES), 0.05 * page.n_words, 0.2 * page.n_words)


def symbols(page: ShapedPage) -> int:
    return between(page.n_symbols, 0.03 * page.n_words, 0.15 * page.n_words)


def marks(page: ShapedPage) -> int:
    """Signs other than letters, digits, commas and full stops."""
    return between(len(page.joined.translate(None, _COMMON)), 0.05 * page.n_words, 0.25 * page.n_words)


def repetition(page: ShapedPage) -> int:
    return between(page.n_repeat_words, 0.1 * page.n_words, 0.25 * page.n_words)


def echoes(page: ShapedPage) -> int:
    return between(page.n_again, 0.03 * page.n_words, 0.1 * page.n_words)


def variety(page: ShapedPage) -> int:
    """Distinct words, of which long texts need fewer."""
    return between(-len(set(page.words)), -0.4 * page.n_words ** 0.9, -0.2 * page.n_words ** 0.9)


def length(page: ShapedPage) -> int:
    return between(-page.n_words, -30, -9)


_COMMON = bytes(b for b in range(256) if b > 127 or chr(b).isalnum() or b in b",.")
LABELLERS = (capitals, plain_words, symbols, marks, repetition, echoes, variety, length)


def shape_features(page: ShapedPage) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes with the share of words that have each, and the share of words that repeat the one before."""
    if not page.n_words:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = {**page.shapes, b" again": page.n_again, b" distinct": len(set(page.words))}
    keys = np.fromiter((xxhash.xxh3_64_intdigest(s) % FEATURES for s in counts), np.int64, len(counts))
    return keys, np.sqrt(np.fromiter(counts.values(), float, len(counts)) / page.n_words)


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """The chance that each pattern is good, the vote chances (class, labeller, vote), and the share of good texts.

    ``patterns`` has a row of votes for each pattern. The start is the majority of the votes.
    """
    votes = np.eye(3)[patterns]
    good = np.clip(0.5 + (votes[:, :, GOOD] - votes[:, :, BAD]).sum(axis=1) / (2 * patterns.shape[1]), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        chances = np.einsum("cp,plv->clv", weights, votes) + 1.0
        chances /= chances.sum(axis=2, keepdims=True)
        share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.einsum("plv,clv->pc", votes, np.log(chances)) + np.log(share)
        good = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return good, chances, float(share[1])


def fit_scorer(docs: DataFrame, labellers: Sequence[Callable[[ShapedPage], int]] = LABELLERS,
               sample: int = SAMPLE_DOCS) -> OrdinalModel:
    """Count the vote patterns of all texts, estimate the labellers, and fit the scorer to their verdicts."""
    ship_package(docs.sparkSession)

    def pattern(page: ShapedPage) -> int:
        return sum(label(page) * 3 ** i for i, label in enumerate(labellers))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(pattern(ShapedPage(t)) for b in batches for i in range(0, len(b), 500)
                        for t in b.column(0).slice(i, 500).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         ["pattern", "n"])

    texts = spread_scan(docs.select("doc_id", whole_text().alias("text"))).filter(F.length("text") > 0)
    rows = (texts.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern")
            .agg(F.sum("n").alias("n")).collect())
    keys, counts = np.array([r["pattern"] for r in rows], np.int64), np.array([r["n"] for r in rows], float)
    votes = keys[:, None] // 3 ** np.arange(len(labellers)) % 3
    good = dict(zip(keys.tolist(), fit_accuracies(votes, counts)[0] if len(keys) else []))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(pattern(p), *shape_features(p)) for p in map(ShapedPage, batch.column(0).to_pylist())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["pattern", "features", "amounts"])

    part = max(1, -(-int(counts.sum()) // sample)) if len(counts) else 1
    chosen = (texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0).select("text")
              .mapInArrow(describe, "pattern long, features array<long>, amounts array<double>").limit(2 * sample).collect())
    shares = np.array([good[r["pattern"]] for r in chosen])
    return fit_ordinal([(np.array(r["features"], np.int64), np.array(r["amounts"])) for r in chosen],
                       np.zeros(len(chosen), int), FEATURES, 2, shares)


def score_quality(docs: DataFrame, scorer: OrdinalModel, least: float = 0.5) -> DataFrame:
    """doc_id, quality (the chance that the text is good) and kept (at least ``least``)."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                pages = map(ShapedPage, part.column(1).to_pylist())
                scores = pa.array([float(shared.value.exceed(*shape_features(p))[0]) if p.n_words else 0.0 for p in pages])
                yield pa.RecordBatch.from_arrays([part.column(0), scores], ["doc_id", "quality"])

    return (spread_scan(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")))
            .mapInArrow(judge, "doc_id long, quality double").withColumn("kept", F.col("quality") >= least))
