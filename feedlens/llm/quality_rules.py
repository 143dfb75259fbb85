"""Reject low-quality pages by a cascade of rules, cheapest rejection first.

A page is kept when it passes every rule, so the order of the rules changes the cost alone. A bounded sample of the
corpus is run through all rules; each gets a cost (seconds a page) and a selectivity (share of pages it rejects).
The corpus then meets the rules in the order of rejections per second, and a page leaves at its first failure.

Every page also gets its measures, of which two give a base verdict: too few words, or too many words in repeated
5-word windows. Null and empty texts have no words and fail it. Repeated rows and ids are judged row by row.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import spread_scan, whole_text, window_hashes, word_hashes
from feedlens.session import ship_package

SAMPLE_PAGES = 2000
SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))


class Page:
    """A text and its measures, each taken when first asked for."""

    def __init__(self, text: bytes):
        self.text, self.words = text, text.split()
        self.n_words = len(self.words)

    @cached_property
    def joined(self) -> bytes:
        return b"".join(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.joined.decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.joined) - len(self.joined.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [x for x in self.text.split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a 5-word window found twice or more."""
        windows = window_hashes(word_hashes(self.words), 5)
        ordered = np.sort(windows)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            return 0
        starts = np.flatnonzero(np.isin(windows, again))
        return int(np.minimum(np.diff(starts, append=starts[-1] + 5), 5).sum())

    @property
    def base_failed(self) -> bool:
        return self.n_words < 10 or 100 * self.n_repeat_words > 20 * self.n_words


def shouts(page: Page) -> bool:
    """More than half of the plain letters are capitals."""
    n = len(page.joined)
    upper, lower = n - len(page.joined.translate(None, UPPER)), n - len(page.joined.translate(None, LOWER))
    return upper > lower


def has_many_symbols(page: Page) -> bool:
    """More than one symbol for every five words, as in tables, markup and noise."""
    return 5 * page.n_symbols > page.n_words


def repeats_lines(page: Page) -> bool:
    """More than three in ten lines are copies of earlier ones."""
    return 10 * page.n_dup_lines > 3 * len(page.lines)


def has_odd_word_length(page: Page) -> bool:
    return not 2 * page.n_words <= page.word_chars <= 20 * page.n_words


def has_one_main_word(page: Page) -> bool:
    """One word makes up over three tenths of the text."""
    return page.n_words > 0 and 10 * Counter(page.words).most_common(1)[0][1] > 3 * page.n_words


def exclaims(page: Page) -> bool:
    return 5 * (page.joined.count(b"!") + page.joined.count(b"?")) > page.n_words


RULES = (shouts, has_many_symbols, repeats_lines, has_odd_word_length, has_one_main_word, exclaims)


def rule_order(docs: DataFrame, rules: Sequence[Callable[[Page], bool]], sample: int = SAMPLE_PAGES) -> list[int]:
    """Positions of the rules by rejections per second, from about ``sample`` pages picked by a hash of the id."""
    total = max(1, docs.count())
    part = max(1, total // sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                for i, rule in enumerate(rules):
                    page, began = Page(text), time.perf_counter()
                    failed = rule(page)
                    found.append((i, time.perf_counter() - began, int(failed)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["rule", "seconds", "rejected"])

    rows = (docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0).select(whole_text().alias("text"))
            .mapInArrow(measure, "rule long, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect())
    worth = {r["rule"]: r["n"] / max(r["s"], 1e-9) for r in rows}
    return sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i))


def judge_pages(docs: DataFrame, rules: Sequence[Callable[[Page], bool]] = RULES) -> DataFrame:
    """doc_id, the measures of each page, base_failed, and kept: it passes the base verdict and every rule."""
    ship_package(docs.sparkSession)
    ordered = [rules[i] for i in rule_order(docs, rules)]
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean")
    types = [pa.int64()] * 6 + [pa.bool_()] * 2
    names = [f.split()[0] for f in schema.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part, rows = batch.slice(i, 1000), []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    p = Page(text)
                    rows.append((doc_id, p.n_words, p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words,
                                 p.base_failed, not p.base_failed and not any(rule(p) for rule in ordered)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return (spread_scan(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")))
            .mapInArrow(judge, schema))
