"""Spelling variants, byte-level tokens and fill-in-the-middle, against brute force and the tokenizer library."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from llm.rows import documents, odd_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.byte_bpe import ByteBpe, decoded, encode_texts
from feedlens.llm.fill_middle import fill_in_middle, restored, unit_ends
from feedlens.llm.spelling import count_words, group_variants

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def random_text(rng: random.Random, n: int) -> str:
    signs = ["a", "b", "the ", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "'s", "'LL", "don't", "12", "½", "²", "é",
             "é", "ﬁ", "漢字", "\U0001f600", "।", "क्षि", "՘", "₏", "\U00010940x", "<|endoftext|>", "<|END", "...", "--"]
    return "".join(rng.choices(signs, k=n))


# Units and fill-in-the-middle


@pytest.mark.parametrize("stretch", [1, 2, 7, 1000])
def test_units_of_short_and_long_texts(stretch):
    rng = random.Random(stretch)
    for n in [0, 1, 2, 5, 40] * 30:
        text = random_text(rng, n)
        assert unit_ends(text, stretch) == [m.end() for m in UNIT.finditer(text)]


def rearranged(doc_id, text):
    """Form, output and both lengths by the plain rules."""
    units = UNIT.findall(text or "")
    h = [int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text or "", None, None
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), *out, len(p), len(m)


def test_fill_in_middle_and_back(spark):
    rng = random.Random(5)
    texts = [random_text(rng, rng.choice([0, 1, 3, 30])) for _ in range(300)]
    texts += ["has <P> in it", "<S>", "a<", ">b <M", "word " * 50_000, None]
    docs = documents(spark, texts)
    moved = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    got = {r.doc_id: tuple(r)[1:] for r in moved.collect()}
    assert {i: g[:-1] for i, g in got.items()} == {i: rearranged(i, t) for i, t in enumerate(texts)}
    assert {i: g[-1] for i, g in got.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert {g[1] for g in got.values()} == {"plain", "spm", "psm"}


def test_fill_in_middle_of_odd_rows(spark):
    docs = odd_documents(spark)
    key = lambda r: str(r)
    assert sorted((tuple(r) for r in fill_in_middle(docs).collect()), key=key) == sorted(
        ((r.doc_id, *rearranged(r.doc_id, r.text)) for r in docs.collect()), key=key)
    assert fill_in_middle(docs.limit(0)).collect() == []


# Byte-level tokens


def test_tokens_are_those_of_the_library(spark):
    rng = random.Random(6)
    texts = [random_text(rng, rng.choice([0, 1, 3, 30, 100])) for _ in range(400)]
    texts += [None, "x" * 5000, "ab" * 700 + "é" * 300, "".join(rng.choices("abcdefgh", k=3000)), " " * 900]
    library = Tokenizer.from_file(VOCABULARY)
    coded = encode_texts(documents(spark, texts), VOCABULARY)
    got = {r.doc_id: (r.ids, r.text) for r in coded.withColumn("text", decoded(F.col("ids"), VOCABULARY)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text


def test_scan_and_heap_merge_alike():
    bpe, rng = ByteBpe(VOCABULARY), random.Random(7)
    for _ in range(2000):
        word = "".join(rng.choices(rng.choice(["ab", "aeinrst", "=-", "é漢x"]), k=rng.randint(1, 60))).encode()
        assert bpe.merge_short(word) == bpe.merge_long(word)


def test_broken_bytes_decode_like_the_library():
    bpe, library, rng = ByteBpe(VOCABULARY), Tokenizer.from_file(VOCABULARY), random.Random(8)
    for _ in range(300):
        ids = [rng.randrange(256) if rng.random() < 0.7 else rng.randrange(50257) for _ in range(12)]
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_tokens_of_odd_rows(spark):
    docs = odd_documents(spark)
    coded = encode_texts(docs, VOCABULARY).withColumn("text", decoded(F.col("ids"), VOCABULARY))
    assert Counter((r.doc_id, r.text) for r in coded.collect()) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert encode_texts(docs.limit(0), VOCABULARY).collect() == []


# Spelling variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [x for x in counts if one_edit(w, x)]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return out


def test_variants_match_brute_force(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abéz", k=rng.randint(1, 9))) for _ in range(500)]
    counts = {w: 10 ** rng.randint(0, 6) * rng.randint(1, 3) for w in words}
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaab": 50, "aaaaaaabb": 5000}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    want = variants(counts)
    assert {tuple(r) for r in group_variants(table).collect()} == want
    assert max(n for *_, n, _ in want) > 5 and any(f and r != f for _, f, r, *_ in want)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Letters LETTERS létters", "letters1letters ÉÉÉÉÉÉÉ", None, "", "short x×÷ÿÀbcd", "letters " * 3000]
    got = {r.word: r.n for r in count_words(documents(spark, texts)).collect()}
    assert got == {"letters": 3004, "létters": 1, "ÉÉÉÉÉÉÉ": 1, "x×÷ÿÀbcd": 1}


def test_variants_of_odd_rows(spark):
    assert {r.word for r in group_variants(count_words(odd_documents(spark), 3)).collect()} == {
        "one", "two", "words", "été", "x" * 5000, "same", "text", "here"}
    assert group_variants(count_words(odd_documents(spark).limit(0))).collect() == []
