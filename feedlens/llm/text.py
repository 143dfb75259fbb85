"""Shared text helpers of the training-data operators.

Words are runs of bytes other than ASCII white space, which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct words whose token ids a Python worker remembers; about 150 MB.
CACHED_WORDS = 800_000


def whole_text(name: str = "text") -> Column:
    """The text as UTF-8 bytes, a null text as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def spread_scan(docs: DataFrame) -> DataFrame:
    """``docs`` over at least as many partitions as the session has cores.

    A table of one small file arrives as one task. A table of many files is returned as it is.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(cores) if docs.rdd.getNumPartitions() < cores else docs


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts, from which jobs derive their number of groups."""
    total = docs.select(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0]
    return int(total or 0)


def returning_memory(task):
    """The task, after which its worker hands freed memory back to the system.

    Python workers serve many tasks, also of later stages, and would otherwise keep the most that any of them took.
    """
    def run(batches):
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)) is not None:
                trim(0)

    return run


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every run of ``size`` consecutive word hashes."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k:k + n]
    # The last mixing step spreads the sum over all bits, so that any bits can serve as a bucket.
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text in ASCII lower case.

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    hashes = word_hashes(text.lower().split())
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def pack_planes(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers as compressed byte planes; sorted ones are stored as differences."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_planes(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack_planes(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack_planes(blob), dtype=np.uint64)


# What each byte of a text is: white space, an ASCII letter, another ASCII sign or digit, or part of a longer character.
SPACE, LETTER, SIGN, OTHER = range(4)
BYTE_KINDS = np.array([SPACE if b in b" \t\n\v\f\r" else LETTER if chr(b).isalpha() else SIGN for b in range(128)]
                      + [OTHER] * 128, np.uint8)
# A word of small letters alone, ASCII or Latin-1, which normalising and splitting leave as it is.
SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xC3[\x9F-\xB6\xB8-\xBF])+")


def word_parts(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, cut where a sign follows an ASCII letter, and the place of each text's first part.

    The places end with the number of parts.
    """
    data = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    kind = BYTE_KINDS[data]
    filled = kind != SPACE
    begins = np.zeros(len(data), bool)
    begins[1:] = filled[1:] & (~filled[:-1] | ((kind[:-1] == LETTER) & (kind[1:] == SIGN)))
    packed = data[filled]
    at = np.append(np.flatnonzero(begins[filled]), len(packed))
    parts = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(packed)])
    ends = np.cumsum([0, *(1 + len(t) for t in texts)])
    return parts, np.searchsorted(np.flatnonzero(begins), ends)


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For byte-level vocabularies in lower case that drop white space and never join letters with other signs in a token.
    There, the ids of a text are those of its words in turn, capitals do not matter, and a word can be cut where its
    letters end. So most words of a text are known from earlier ones. Ids come as little-endian unsigned 32-bit
    integers.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = Tokenizer(self.tokenizer.model)  # the same merges, without a search for places to split
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        plain = [w for w in words if SMALL_LETTERS.fullmatch(w)]
        step = 2_000
        for tokenizer, group in ((self.letters, plain), (self.tokenizer, list(set(words).difference(plain)))):
            for i in range(0, len(group), step):
                part = group[i:i + step]
                coded = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part],
                                                    add_special_tokens=False)
                self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, coded))

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = {words[i] for i in missing}
        self.learn(list(new))
        for i in missing:
            found[i] = self.known[words[i]]
        if len(self.known) > CACHED_WORDS:  # the bound is reached: keep the earlier words, which are the common ones
            for w in new:
                del self.known[w]
        return found

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        # "<|" may begin a special token, whose name is told by its letters' case and must stay whole.
        special = {i: b"".join(self.word_ids(t.split())) for i, t in enumerate(texts) if b"<|" in t}
        parts, first = word_parts([b"" if i in special else t.lower() for i, t in enumerate(texts)])
        distinct = parts.dictionary_encode()
        coded = pa.array(self.word_ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, ends, ids = coded.take(distinct.indices).buffers()
        at = np.frombuffer(ends, np.int64)[first].tolist()
        out = [bytes(memoryview(ids)[a:b]) for a, b in zip(at, at[1:])]
        for i, whole in special.items():
            out[i] = whole
        return out


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    return WordEncoder(tokenizer_file)


def encoded_batches(rows: list[tuple], encoder: WordEncoder, end_id: int, group_bytes: int = 4 << 20):
    """(row, ids) of each row, whose last field is its text; the end id closes each document."""
    end, start, held = array("I", [end_id]).tobytes(), 0, 0
    for stop, row in enumerate(rows, 1):
        held += len(row[-1])
        if held >= group_bytes or stop == len(rows):
            part = rows[start:stop]
            for coded, ids in zip(part, encoder.encode([r[-1] for r in part])):
                yield coded, ids + end
            start, held = stop, 0
