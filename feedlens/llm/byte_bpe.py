"""Byte-level BPE: texts to token ids and back, by the tables of a tokenizer file.

The split pattern cuts a text into words, and each distinct word is encoded once in a worker. A short word is held as
its part boundaries and, beside them, the merge ranks of adjacent parts. The lowest rank (the leftmost of equal ones)
shows which boundary goes next; then only the ranks of its neighbours change. Scanning such a short list costs less
than a heap. Long words, such as encoded data, take a heap, so that time does not grow with the square of their length.

The ids are those of the ``tokenizers`` library with ``add_special_tokens=False``; a special token's name in a text
becomes its id. A null text counts as empty and gives no ids.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import returning_memory, spread_scan, whole_text
from feedlens.session import ship_package

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHORT = 200  # bytes of a word whose ranks are scanned
CACHED_WORDS = 800_000  # distinct words whose ids a worker remembers; about 150 MB
NEVER = 1 << 60  # rank of parts that do not merge
ROWS = 500  # documents in a batch of results


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """The tables of one tokenizer file, and the words encoded so far."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        if (model["type"] != "BPE" or spec["normalizer"] or cut.get("type") != "ByteLevel" or not cut.get("use_regex")
                or cut.get("add_prefix_space") or any(model.get(k) for k in (
                    "dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {as_bytes(t): i for t, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): k for k, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if added else None
        names = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"].encode() for t in added}
        self.names = [names.get(i, b"") for i in range(max(names) + 1)]
        self.tokenizer_file = tokenizer_file
        self.known: dict[str, bytes | None] = {}

    def merge_short(self, word: bytes) -> list[int]:
        """Boundaries after merging: scan the ranks for the lowest, drop its boundary, refresh its neighbours."""
        bounds, rank = list(range(len(word) + 1)), self.ranks.get
        ranks = [rank((word[i:i + 1], word[i + 1:i + 2]), NEVER) for i in range(len(word) - 1)]
        while ranks and (low := min(ranks)) < NEVER:
            i = ranks.index(low)  # ranks[i] is that of the parts on both sides of bounds[i + 1]
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((word[bounds[i]:bounds[i + 1]], word[bounds[i + 1]:bounds[i + 2]]), NEVER)
            if i:
                ranks[i - 1] = rank((word[bounds[i - 1]:bounds[i]], word[bounds[i]:bounds[i + 1]]), NEVER)
        return bounds

    def merge_long(self, word: bytes) -> list[int]:
        """The same boundaries with a heap of (rank, place); an entry whose parts have changed is passed over."""
        n, rank = len(word), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))  # start of the next and of the last part
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < n and (r := rank((word[i:j], word[j:after[j]]))) is not None:
                heapq.heappush(heap, (r, i, j, after[j]))

        for i in range(n - 1):
            offer(i)
        gone = bytearray(n + 1)
        while heap:
            _, i, j, end = heapq.heappop(heap)
            if gone[i] or after[i] != j or after[j] != end:
                continue
            gone[j], after[i], before[end] = 1, end, i
            offer(i)
            offer(before[i])
        return [i for i in range(n) if not gone[i]] + [n]

    def encode_word(self, word: str) -> bytes | None:
        """Ids as little-endian unsigned 32-bit integers; None if the word holds a sign of unsettled kind."""
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            return None
        return self.encode_bytes(word.encode("utf-8", "replace"))

    def encode_bytes(self, word: bytes) -> bytes:
        if (whole := self.ids.get(word)) is not None and len(word) == 1:
            return array("I", [whole]).tobytes()
        bounds = (self.merge_short if len(word) <= SHORT else self.merge_long)(word)
        return array("I", [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]).tobytes()

    def encode_part(self, text: str) -> list[bytes]:
        words, known = WORDS.findall(text), self.known
        try:
            out = [known[w] for w in words]
        except KeyError:
            for w in words:
                if w not in known:
                    known[w] = self.encode_word(w)
            out = [known[w] for w in words]
        if None in out:
            # Letters that newer Unicode versions added: the library's own version decides where words end.
            spans = (span for _, span in library(self.tokenizer_file).pre_tokenizer.pre_tokenize_str(text))
            out = [self.encode_bytes(text[a:b].encode()) for a, b in spans]
        return out

    def encode(self, text: str) -> bytes:
        parts = self.specials.split(text) if self.specials else [text]
        out = [ids for k, part in enumerate(parts)
               for ids in ([self.special[part]] if k % 2 else self.encode_part(part))]
        if len(self.known) > CACHED_WORDS:
            for w in list(self.known)[CACHED_WORDS // 2:]:  # the earlier ones are the common ones
                del self.known[w]
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The bytes of all tokens; those that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.names.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_file: str) -> ByteBpe:
    """One set of tables for each Python worker, which serves many tasks."""
    return ByteBpe(tokenizer_file)


@lru_cache(maxsize=2)
def library(tokenizer_file: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int), one row for each document, repeated and null ids included."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_file)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                coded = [bpe.encode(t.decode("utf-8", "replace")) for t in part["text"].to_pylist()]
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
                ids = np.frombuffer(b"".join(coded), "<i4")
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    return spread_scan(rows).mapInArrow(returning_memory(encode), "doc_id long, ids array<int>")


def decoded(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of ids, special tokens by their names; null for null."""
    def decode(column: pa.Array) -> pa.Array:
        bpe, ends, values = byte_bpe(tokenizer_file), column.offsets.to_pylist(), column.values
        # One document's ids at a time become Python integers, which take nine times the memory.
        return pa.array([bpe.decode(values[a:b].to_pylist()) if known else None
                         for a, b, known in zip(ends, ends[1:], column.is_valid().to_pylist())], pa.string())

    return F.arrow_udf(decode, "string")(ids)
