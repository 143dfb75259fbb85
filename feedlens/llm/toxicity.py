"""Severity of toxic language by cumulative-link ordinal regression.

Labels say whether a text is toxic. A grade from 0 to ``GRADES - 1`` is made of them: words that are far more common
in toxic than in other texts are marks; a toxic text's grade rises with the number of its marks, by equal shares of
the toxic texts. The regression then learns one weight for each hashed word and a threshold between each two grades.
Its output for a text is the expected grade, which needs no marks and works for words of any language.

The fit takes a bounded sample of the labelled texts, see ``SAMPLE_DOCS``. Null and empty texts get the severity of a
text without known words. Labels without a text, or null ones, are left out; rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.linear import OrdinalModel, fit_ordinal, telling_features
from feedlens.llm.text import spread_scan, whole_text, word_hashes
from feedlens.session import ship_package

SAMPLE_DOCS = 8000  # labelled texts that the fit takes at most, picked by a hash of the id
FEATURES = 1 << 18
GRADES = 4

# Signs that may stand next to a word count as white space.
_PLAIN = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def word_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of a text without regard to case, and the logarithm of one more than their number."""
    hashes = word_hashes(text.translate(_PLAIN).lower().split()) % np.uint64(FEATURES)
    features, counts = np.unique(hashes.astype(np.int64), return_counts=True)
    return features, np.log1p(counts)


def severity_grades(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """0 for texts that are not toxic, else 1 and more by the number of words that mark toxic texts."""
    seen = telling_features([f for f, _ in rows], toxic, FEATURES, least=6.0)
    share = np.zeros((2, FEATURES))
    for (features, _), t in zip(rows, toxic):
        share[int(t), features] += 1
    share /= np.maximum(1, np.array([[(~toxic).sum()], [toxic.sum()]]))
    marks = np.zeros(FEATURES, bool)
    marks[seen] = share[1, seen] > 3 * share[0, seen]
    amount = np.array([np.expm1(v[marks[f]]).sum() for f, v in rows])
    if not toxic.any():
        return np.zeros(len(rows), int)
    bounds = np.quantile(amount[toxic], np.arange(1, grades - 1) / (grades - 1))
    return np.where(toxic, 1 + (amount[:, None] > bounds).sum(axis=1), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> OrdinalModel:
    """Fit the regression to texts of ``docs`` (doc_id, text) with a label (doc_id, toxic)."""
    ship_package(docs.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    part = max(1, -(-labels.count() // sample))

    def sampled(rows: DataFrame) -> DataFrame:
        return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(t, *word_features(text)) for t, text in zip(*(c.to_pylist() for c in batch.columns))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 ["toxic", "features", "amounts"])

    types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    texts = sampled(docs.select("doc_id", "text").filter("text is not null"))
    chosen = (texts.join(sampled(labels), "doc_id").select("toxic", whole_text().alias("text"))
              .mapInArrow(describe, "toxic int, features array<long>, amounts array<double>").limit(2 * sample).toArrow())
    rows = list(zip(_arrays(chosen.column("features")), _arrays(chosen.column("amounts"))))
    toxic = chosen.column("toxic").to_numpy() > 0
    return fit_ordinal(rows, severity_grades(rows, toxic), FEATURES, GRADES)


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy(zero_copy_only=False) for chunk in column.chunks for row in chunk]


def score_severity(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """doc_id, severity (the expected grade), and toxic: the chance of any grade above 0 is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                above = [shared.value.exceed(*word_features(t)) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([float(a.sum()) for a in above]),
                     pa.array([bool(a[0] >= least) for a in above])], ["doc_id", "severity", "toxic"])

    return (spread_scan(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")))
            .mapInArrow(judge, "doc_id long, severity double, toxic boolean"))
