"""Pack tokenised examples into training sequences under several limits at once.

Vector bin packing: an example has a size in three dimensions (tokens, segments, tokens that bear loss), and so has
the room left in a sequence. Of the examples that fit, the one with the largest dot product of its size and that
room goes in next, so a sequence fills evenly in all dimensions. When no whole example fits, one is cut to fill the
rest, so only the segment or loss limit can leave padding.

A sequence is padded to ``max_tokens`` unless its length is a power of two. The last examples of a task, too few
for a full sequence, are therefore cut into sequences of such lengths.

Each task packs its own rows, ``POOL`` examples at a time, with no shuffle, in bounded memory. Rows with a null or
repeated doc_id are packed like all others; a null text counts as empty and holds the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import encoded_batches, returning_memory, spread_scan, whole_text, word_encoder
from feedlens.session import ship_package

POOL = 1024

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")
_PIECES = pa.schema([(f.split()[0], pa.int64()) for f in PIECES.split(", ")])


class SequencePacker:
    """Packs examples (key, ids as bytes, prompt tokens that bear no loss) into sequences.

    ``add`` and ``finish`` yield one tuple for each piece: key, start, ids, loss tokens, sequence number, offset.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, pool: int = POOL):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.max_tokens, self.pool = max_tokens, pool
        self.examples: list[list] = []  # [key, start, ids, prompt tokens left]
        self.sequence = 0

    def add(self, key, ids: bytes, prompt: int = 0) -> Iterator[tuple]:
        start, total, whole = 0, len(ids) // 4, self.max_tokens
        while total - start >= whole <= self.limits[2]:  # a long example fills sequences of its own
            yield self._piece([key, start, ids[4 * start:4 * (start + whole)], prompt], 0)
            self.sequence += 1
            start, prompt = start + whole, max(0, prompt - whole)
        if start < total:
            self.examples.append([key, start, ids[4 * start:], prompt])
        if len(self.examples) >= self.pool:
            yield from self._pack(self.pool // 4)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(0)

    def _piece(self, example: list, offset: int) -> tuple:
        key, start, ids, prompt = example
        return key, start, ids, max(0, len(ids) // 4 - prompt), self.sequence, offset

    def _sizes(self) -> np.ndarray:
        n = np.array([len(e[2]) // 4 for e in self.examples], float)
        return np.stack([n, np.ones(len(n)), np.maximum(0, n - np.array([e[3] for e in self.examples]))], axis=1)

    def _pack(self, keep: int) -> Iterator[tuple]:
        """Fill sequences until ``keep`` examples are left over for the next round."""
        sizes = self._sizes() if self.examples else np.zeros((0, 3))
        open_ = np.ones(len(sizes), bool)
        left, tokens = len(sizes), sizes[:, 0].sum()
        while left > keep:
            goal = self.max_tokens
            if tokens < goal:
                if keep:
                    break
                goal = 1 << (int(tokens).bit_length() - 1)  # the tail: the largest power of two it fills
            room = np.array([goal, *self.limits[1:]])
            offset = 0
            while room.min() >= 1 and left:
                fits = open_ & (sizes <= room).all(axis=1)
                if fits.any():
                    scores = np.where(fits, (sizes / self.limits) @ (room / self.limits), -1.0)
                    i = int(scores.argmax())
                    yield self._piece(self.examples[i], offset)
                    used, open_[i], left = sizes[i].copy(), False, left - 1
                else:  # cut the longest example, which leaves the largest rest
                    i = int(np.where(open_, sizes[:, 0], -1.0).argmax())
                    example = self.examples[i]
                    n = int(min(room[0], example[3] + room[2], sizes[i, 0]))
                    head = [*example[:2], example[2][:4 * n], example[3]]
                    yield self._piece(head, offset)
                    used = np.array([n, 1.0, max(0, n - example[3])])
                    self.examples[i] = [example[0], example[1] + n, example[2][4 * n:], max(0, example[3] - n)]
                    sizes[i] -= [n, 0, used[2]]
                room, offset, tokens = room - used, offset + int(used[0]), tokens - used[0]
            self.sequence += 1
        self.examples = [e for e, o in zip(self.examples, open_) if o]


def pack_sequences(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, max_segments: int = 256,
                   max_loss: int | None = None, end_id: int = 2, prompt: Column | None = None) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in its sequence.

    ``prompt`` gives the number of leading tokens of a document that bear no loss, as in instruction data; by
    default all tokens bear loss. ``sequence_id`` is unique over all tasks.
    """
    ship_package(docs.sparkSession)
    most_loss = max_loss or max_tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, base = word_encoder(tokenizer_file), TaskContext.get().partitionId() << 33
        packer = SequencePacker(max_tokens, max_segments, most_loss)

        def table(found: list[tuple]) -> pa.RecordBatch:
            rows = [(key[0], start, len(ids) // 4, zlib.crc32(ids), key[1], base + sequence, offset, loss)
                    for key, start, ids, loss, sequence, offset in found]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=_PIECES)

        for batch in batches:
            found: list[tuple] = []
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for (doc_id, lead, _), ids in encoded_batches(rows, encoder, end_id):
                found += packer.add((doc_id, len(ids) // 4), ids, lead)
                if len(found) >= 4096:
                    yield table(found)
                    found = []
            if found:
                yield table(found)
        if rest := list(packer.finish()):
            yield table(rest)

    lead = F.lit(0) if prompt is None else F.greatest(F.lit(0), F.coalesce(prompt.cast("int"), F.lit(0)))
    return (spread_scan(docs.select(F.col("doc_id").cast("long"), lead.alias("lead"), whole_text().alias("text")))
            .mapInArrow(returning_memory(pack), PIECES))
