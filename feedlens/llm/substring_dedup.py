"""Remove passages that an earlier document, or the same one further up, already has word for word.

A passage counts from ``window`` words on. Reference blocks of half that length, cut from every document one after
the other without overlap, are the anchors: any repeated window holds a whole block of its earlier copy.

1. Every text probes the index of blocks with all its rolling windows of a block's length. A block that is found
   in a second place is an anchor.
2. Around its anchors, each text extends the hits to maximal runs and names their full windows. The first place of
   each window is found, and all later ones are told.
3. Each text drops the words of its late windows.

Texts are dealt into units of bounded size. Between units and index move only sorted hashes, packed, and each unit
names a hash once, however many of its texts share the passage. So a passage in a third of all texts costs an entry
for each unit. Windows are judged on the input, not on what is left of it.

Null and empty texts have no words. Rows without a doc_id count as earliest; rows with the same doc_id are taken in
the order of their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import (
    pack_planes, pack_sorted, text_bytes, unpack_planes, unpack_sorted, whole_text, window_hashes, word_hashes,
)
from feedlens.session import ship_package

UNIT_BYTES = 8 << 20  # text of a unit
INDEX_BYTES = 12 << 20  # text whose windows share a part of the index, about 2 million
# Anchors are told apart by 40 bits of their hash. Two that agree by chance only add windows to step 2.
ANCHOR_BITS = 40


class Unit:
    """The texts of a unit in order, as one row of word hashes."""

    def __init__(self, rows: pa.Table):
        pairs = zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())
        self.rows = sorted(pairs, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        found = [word_hashes(text.split()) for _, text in self.rows]
        self.sizes = np.array([len(x) for x in found], np.int64)
        self.words = np.concatenate([np.zeros(0, np.uint64), *found])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.words)) - np.repeat(self.starts, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``size`` words that lie within one text."""
        hashes = window_hashes(self.words, size)
        at = np.flatnonzero(self.left[:len(hashes)] >= size)
        return at, hashes[at]

    def doc_keys(self, at: np.ndarray) -> np.ndarray:
        """The doc_id at each position, as an unsigned number of the same order; none is 0."""
        keys = np.array([0 if d is None else d + (1 << 63) for d, _ in self.rows], np.uint64)
        return keys[np.searchsorted(self.starts + self.sizes, at, side="right")]


def _parts(values: np.ndarray, bits: int, parts: int):
    """(part, slice) of the sorted values for each part of their range that has any."""
    cuts = np.searchsorted(values, np.array([(i << bits) // parts for i in range(parts)], np.uint64))
    for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(values)])):
        if a < b:
            yield i, slice(a, b)


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    cells = zip(*rows) if rows else [[] for _ in columns]
    return pa.table([pa.array(c, t) for c, t in zip(cells, columns.values())], list(columns))


def _gathered(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack_sorted, blobs.to_pylist())])


def _answers(units: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """The hashes (sorted) that go back to each unit."""
    order = np.argsort(units, kind="stable")
    names, first = np.unique(units[order], return_index=True)
    groups = np.split(hashes[order], first[1:]) if len(names) else []
    return _table([(int(u), pack_sorted(h)) for u, h in zip(names, groups)], unit=pa.int32(), hashes=pa.binary())


def drop_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``: the words that stay, joined by one space."""
    ship_package(docs.sparkSession)
    block, size = window // 2, text_bytes(docs)
    parts, n_units = 1 + size // INDEX_BYTES, 1 + size // UNIT_BYTES

    def anchors(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - ANCHOR_BITS)

    def probe(rows: pa.Table) -> pa.Table:
        """All rolling windows of a unit; those that are reference blocks are marked as such."""
        unit, name = Unit(rows), rows.column("unit")[0].as_py()
        at, hashes = unit.windows(block)
        hashes = anchors(hashes)
        blocks = np.unique(hashes[unit.place[at] % block == 0])
        others = np.setdiff1d(hashes, blocks)
        return _table([(part, name, is_block, pack_sorted(values[cut]))
                       for is_block, values in ((True, blocks), (False, others))
                       for part, cut in _parts(values, ANCHOR_BITS, parts)],
                      part=pa.int32(), unit=pa.int32(), is_block=pa.bool_(), hashes=pa.binary())

    def match(rows: pa.Table) -> pa.Table:
        """The blocks that more than one unit has, for each of these units."""
        found = [unpack_sorted(b) for b in rows.column("hashes").to_pylist()]
        sizes = [len(x) for x in found]
        hashes = np.concatenate(found)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        count = np.diff(first, append=len(hashes))
        is_block = np.repeat(rows.column("is_block").to_numpy(), sizes)[order]
        shared = np.repeat((count > 1) & np.logical_or.reduceat(is_block, first), count)
        return _answers(np.repeat(rows.column("unit").to_numpy(), sizes)[order][shared], hashes[shared])

    def extend(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The full windows around the anchors of a unit, each with its first document here."""
        if not len(rows) or not len(answers):
            return _table([], part=pa.int32(), unit=pa.int32(), hashes=pa.binary(), firsts=pa.binary())
        unit, name = Unit(rows), rows.column("unit")[0].as_py()
        at, hashes = unit.windows(block)
        hits = at[np.isin(anchors(hashes), _gathered(answers.column("hashes")))]
        near = np.zeros(len(unit.words) + 1, np.int32)  # a window may begin up to a block's length before its anchor
        np.add.at(near, np.maximum(hits - (window - block), unit.starts[
            np.searchsorted(unit.starts + unit.sizes, hits, side="right")]), 1)
        np.add.at(near, hits + 1, -1)
        at, hashes = unit.windows(window)
        chosen = np.cumsum(near)[at] > 0
        hashes, first = np.unique(hashes[chosen], return_index=True)
        keys = unit.doc_keys(at[chosen][first])
        return _table([(part, name, pack_sorted(hashes[cut]), pack_planes(keys[cut]))
                       for part, cut in _parts(hashes, 64, parts)],
                      part=pa.int32(), unit=pa.int32(), hashes=pa.binary(), firsts=pa.binary())

    def order(rows: pa.Table) -> pa.Table:
        """For each unit, the windows that an earlier document of another unit has."""
        found = [unpack_sorted(b) for b in rows.column("hashes").to_pylist()]
        hashes, sizes = np.concatenate(found), [len(x) for x in found]
        keys = np.concatenate([unpack_planes(b) for b in rows.column("firsts").to_pylist()])
        by = np.argsort(hashes, kind="stable")
        hashes, keys = hashes[by], keys[by]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        least = np.repeat(np.minimum.reduceat(keys, first), np.diff(first, append=len(hashes)))
        late = keys > least
        return _answers(np.repeat(rows.column("unit").to_numpy(), sizes)[by][late], hashes[late])

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        unit = Unit(rows)
        at, hashes = unit.windows(window)
        again = np.ones(len(at), bool)
        again[np.unique(hashes, return_index=True)[1]] = False  # the first place of each window within the unit
        late = at[again | np.isin(hashes, _gathered(answers.column("hashes")))]
        cover = np.zeros(len(unit.words) + 1, np.int32)
        np.add.at(cover, late, 1)
        np.add.at(cover, late + window, -1)
        dropped, out = np.cumsum(cover)[:-1] > 0, []
        for (doc_id, text), start, n in zip(unit.rows, unit.starts, unit.sizes):
            gone, words = dropped[start:start + n], text.split()
            if gone.any():
                words = [words[i] for i in np.flatnonzero(~gone)]
            out.append((doc_id, n, n - len(words), b" ".join(words).decode()))
        return _table(out, doc_id=pa.int64(), n_words=pa.int64(), n_removed=pa.int64(), kept=pa.string())

    # The three passes over the texts read one shuffle.
    units = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"),
                        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_units)).cast("int").alias("unit"))
    blocks = (units.groupBy("unit").applyInArrow(probe, "part int, unit int, is_block boolean, hashes binary")
              .groupBy("part").applyInArrow(match, "unit int, hashes binary"))
    late = (units.groupBy("unit").cogroup(blocks.groupBy("unit"))
            .applyInArrow(extend, "part int, unit int, hashes binary, firsts binary")
            .groupBy("part").applyInArrow(order, "unit int, hashes binary"))
    return (units.groupBy("unit").cogroup(late.groupBy("unit"))
            .applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
