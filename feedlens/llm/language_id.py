"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into the pieces of a fixed public vocabulary in many ways. Each language has a probability for
each piece; the probability of a word is the sum over all its segmentations, which the forward algorithm yields in
one pass. A text scores the product over its words, and the language with the largest share of the total wins.

The piece probabilities are fitted by expectation maximisation: the forward and backward sums give the expected
uses of each piece in the labelled texts, word by word, and these give new probabilities. The fit takes a bounded
sample of the labelled texts, see ``SAMPLE_DOCS``. Rare languages are taken whole, and common ones share the rest.
Every language gives the same small share to all pieces alike, so pieces that no sample has favour none of them.

Texts may be in a language without labels. It is modelled as one in which all pieces are equally likely, which
takes part in the total. So such a text gets a learned language with a score near 0.

Words are runs of letters, with the marks that go with them, in lower case. Those of more than ``LONGEST_WORD``
letters are scored in stretches of that length. A text that is null or has no letter is ``und`` with score 0. Of
equally likely languages, the first by name is given. Rows are judged one by one, so repeated rows and ids do no harm.
Without labelled texts, every text is ``und``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import returning_memory, spread_scan
from feedlens.session import materialize, ship_package

SAMPLE_DOCS = 10_000  # labelled texts that the fit takes at most or so, picked by a hash of id and text
ROUNDS = 3
LONGEST_WORD = 40
UNKNOWN = 1e-7  # probability of a letter that the vocabulary lacks
EVEN_SHARE = 1e-3  # of each language's probability, dealt evenly to all pieces
UNLEARNED_PRIOR = 1e-3  # probability of a language without labels
CACHED_WORDS = 300_000

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case, with a mark where a word begins; very long runs are cut."""
    found = LETTERS.findall((text or "").lower())
    if found and max(map(len, found)) > LONGEST_WORD:
        found = [w[i:i + LONGEST_WORD] for w in found for i in range(0, len(w), LONGEST_WORD)]
    return found


def vocabulary_pieces(model_file: str) -> list[str]:
    """The letter pieces of a SentencePiece vocabulary; a leading ``▁`` marks the beginning of a word."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix("▁") or "a"))


def _hashes(words: list[str], length: int) -> np.ndarray:
    """Polynomial hashes of all beginnings of words of one length."""
    codes = np.array(words, f"U{length}").view(np.uint32).reshape(-1, length)
    out = np.zeros((len(words), length + 1), np.uint64)
    for j in range(length):
        out[:, j + 1] = out[:, j] * _BASE + codes[:, j]
    return out


@dataclass
class PieceModel:
    """Piece probabilities, one column for each language; the last two rows stand for an unknown letter and none.

    ``chances`` and ``priors`` may have one column more, for languages that were not learned.
    """

    pieces: list[str]
    languages: list[str]
    chances: np.ndarray
    priors: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        keys = np.array([_hashes([p], len(p))[0, -1] for p in self.pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.longest = max(map(len, self.pieces))
        self.powers = np.cumprod(np.array([1] + [_BASE] * self.longest, np.uint64), dtype=np.uint64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "scores")} | {"known": {}, "scores": []}

    def forget(self) -> None:
        """Drop the scores of the words met so far."""
        self.known, self.scores = {}, []

    def spans(self, words: list[str], length: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """(begin, end, row of the piece in ``chances``) for all stretches of words of one length."""
        prefix = _hashes(words, length)
        for end in range(1, length + 1):
            for begin in range(max(0, end - self.longest), end):
                key = prefix[:, end] - prefix[:, begin] * self.powers[end - begin]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                other = len(self.pieces) + (end - begin > 1)
                yield begin, end, np.where(self.keys[at] == key, self.order[at], other)

    def forward(self, words: list[str], length: int) -> tuple[np.ndarray, list]:
        sums, spans = np.zeros((length + 1, len(words), self.chances.shape[1])), []
        sums[0] = 1.0
        for begin, end, piece in self.spans(words, length):
            sums[end] += sums[begin] * self.chances[piece]
            spans.append((begin, end, piece))
        return sums, spans

    def log_chances(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language, summed over all its segmentations."""
        marked = ["▁" + w for w in words]
        out, sizes = np.zeros((len(words), self.chances.shape[1])), np.array([len(w) for w in marked])
        for length in np.unique(sizes):
            at = np.flatnonzero(sizes == length)
            out[at] = np.log(self.forward([marked[i] for i in at], int(length))[0][-1])
        return out

    def uses(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each language has each word."""
        marked, total = ["▁" + w for w in words], np.zeros_like(self.chances)
        sizes = np.array([len(w) for w in marked])
        for length in np.unique(sizes):
            at = np.flatnonzero(sizes == length)
            sums, spans = self.forward([marked[i] for i in at], int(length))
            back = np.zeros_like(sums)
            back[-1] = counts[at] / sums[-1]
            for begin, end, piece in reversed(spans):
                gain = back[end] * self.chances[piece]
                np.add.at(total, piece, sums[begin] * gain)
                back[begin] += gain
        return total

    def judge(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, share of the total probability) of each text."""
        split = [words_of(t) for t in texts]
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            if len(self.known) > CACHED_WORDS:
                self.forget()
                new = list({w for words in split for w in words})
            first = sum(map(len, self.scores))
            self.known.update(zip(new, range(first, first + len(new))))
            self.scores = [np.concatenate([*self.scores, self.log_chances(new).astype(np.float32)])]
        out = []
        for words in split:
            if not words:
                out.append(("und", 0.0))
                continue
            rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            total = self.scores[0][rows].sum(axis=0, dtype=float) + self.priors
            share = np.exp(total - total.max())
            best = int(share[:len(self.languages)].argmax())
            out.append((self.languages[best], float(share[best] / share.sum())))
        return out


def sample_rates(sizes: dict[str, int], sample: int) -> dict[str, float]:
    """The share of each language's texts to take, so that all take equally many or, where they have fewer, all."""
    rates, left = {}, sample
    for i, (lang, n) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        rates[lang] = min(1.0, left / (len(sizes) - i) / n)
        left -= rates[lang] * n
    return rates


def fit_languages(labelled: DataFrame, model_file: str, sample: int = SAMPLE_DOCS) -> PieceModel | None:
    """Fit piece probabilities to texts with a non-null ``lang``; None if there are none.

    The driver holds the vocabulary's probabilities (pieces times languages), never the texts or their words.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    languages, pieces = sorted(sizes), vocabulary_pieces(model_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((lang, w) for w in words_of(text))
        if found:
            langs, words = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(words), pa.array(found.values(), pa.int64())],
                                             ["lang", "word", "n"])

    rates = labelled.sparkSession.createDataFrame(list(sample_rates(sizes, sample).items()), "lang string, rate double")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    sampled = labelled.join(F.broadcast(rates), "lang").filter(draw < F.col("rate")).select("lang", "text")
    counts = materialize(spread_scan(sampled).mapInArrow(count, "lang string, word string, n long")
                         .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")

    size = len(pieces)
    start = np.full((size + 2, len(languages)), 1.0 / size)
    start[size], start[size + 1] = UNKNOWN, 0.0
    priors = np.log(np.array([sizes[x] for x in languages], float) / sum(sizes.values()))
    model = PieceModel(pieces, languages, start, priors)
    for _ in range(ROUNDS):
        def expect(batches: Iterator[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            total, column = np.zeros_like(model.chances), {x: i for i, x in enumerate(model.languages)}
            for batch in batches:
                words = batch.column(1).to_pylist()
                n = np.zeros((len(words), len(column)))
                n[np.arange(len(words)), [column[x] for x in batch.column(0).to_pylist()]] = batch.column(2)
                total += model.uses(words, n)
            piece, lang = np.nonzero(total[:-2])
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])],
                                             ["piece", "lang", "n"])

        rows = (counts.mapInArrow(expect, "piece long, lang long, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        uses = np.zeros((size, len(languages)))
        uses[rows["piece"], rows["lang"]] = rows["n"]
        chances = start.copy()
        chances[:size] = (1 - EVEN_SHARE) * uses / np.maximum(uses.sum(axis=0), 1e-9) + EVEN_SHARE / size
        model = PieceModel(pieces, languages, chances, priors)
    unlearned = np.full((size + 2, 1), 1.0 / size)
    unlearned[size + 1] = 0.0
    return PieceModel(pieces, languages, np.hstack([model.chances, unlearned]), np.append(priors, np.log(UNLEARNED_PRIOR)))


def identify(docs: DataFrame, model: PieceModel | None, keep: tuple[str, ...] = (),
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``doc_id``, the columns ``keep``, and the language and its score (0 to 1) of every row of ``docs``.

    ``names`` are those of the last two columns; they must not be among ``keep``.
    """
    kept = ["doc_id", *keep]
    if model is None:
        return docs.select(*kept, F.lit("und").alias(names[0]), F.lit(0.0).alias(names[1]))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    at = kept.index("text") if "text" in kept else len(kept)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                langs, scores = zip(*shared.value.judge(part.column(at).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], pa.array(langs), pa.array(scores)],
                                                 [*kept, *names])
        shared.value.forget()

    judged = [] if "text" in kept else [F.col("text").cast("string")]
    schema = docs.select(*kept, F.lit("").alias(names[0]), F.lit(0.0).alias(names[1])).schema
    rows = docs.select(*kept, *judged)
    return spread_scan(rows).mapInArrow(returning_memory(judge), schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, which the fit never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
