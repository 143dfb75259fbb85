"""Token store and packing, against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from llm.rows import documents, near_copies, odd_documents
from tokenizers import Tokenizer

from feedlens.llm.packing import pack_sequences
from feedlens.llm.text import WordEncoder
from feedlens.llm.token_store import from_planes, read_documents, to_planes, write_token_store

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(text: str | None) -> bytes:
    found = Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, 2], "<u4").tobytes()


def test_words_encode_like_whole_texts():
    texts = ["It's THE end, a.b ,c .. d.", "<|endoftext|> <|EndOfText|>,", "É́ İ Σ x y", "12,3 a1, Z."]
    assert WordEncoder(VOCABULARY).encode([t.encode() for t in texts]) == [ids_of(t)[:-4] for t in texts]


def test_mixed_signs_encode_like_whole_texts():
    # Made-up texts: random runs of letters, marks, white space and names of special tokens.
    signs = [*"aabcdeST'.,!?&-<>|(09 \n\t\x0b\x1c\u00a0éÉßüÀ×÷çñ漢İΣς\u0338\u0301🙂½K", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll", " the "]
    rng, whole = random.Random(5), Tokenizer.from_file(VOCABULARY)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert WordEncoder(VOCABULARY).encode([t.encode() for t in texts]) == want


def test_known_words_are_not_encoded_again_for_the_signs_after_them():
    encoder = WordEncoder(VOCABULARY)
    encoder.encode([b"word"])
    encoder.encode([b"Word! word?! (WORD) word... word"])
    assert set(encoder.known) == {b"word", b"!", b"?!", b"(word", b")", b"..."}


@pytest.mark.parametrize("bits", [True, False])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert (from_planes(to_planes(ids, bits), n) == ids).all()


@pytest.mark.parametrize("bits", [True, False])
def test_store_round_trip(spark, tmp_path, bits):
    docs = odd_documents(spark)
    write_token_store(docs, f"{tmp_path}/s", VOCABULARY, block_ids=16, bits=bits)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32, bytes(r.ids)) for r in read_documents(spark, f"{tmp_path}/s").collect())
    assert sorted((d is not None, d or 0, i) for _, d, _, _, i in got) == sorted(
        (r.doc_id is not None, r.doc_id or 0, ids_of(r.text)) for r in docs.collect())
    position = 0
    for start, _, n, crc, ids in got:
        assert (start, n, crc) == (position, len(ids) // 4, zlib.crc32(ids))
        position += n
    assert [d for _, d, *_ in got] == [None, *sorted(d for _, d, *_ in got if d is not None)]
    brief = read_documents(spark, f"{tmp_path}/s", with_ids=False).collect()
    assert sorted((r.start, r.ids_crc32) for r in brief) == sorted((g[0], g[3]) for g in got)


def test_store_of_an_empty_table(spark, tmp_path):
    write_token_store(odd_documents(spark).limit(0), f"{tmp_path}/s", VOCABULARY)
    assert read_documents(spark, f"{tmp_path}/s").collect() == []


def check_sequences(rows, texts, max_tokens, max_segments):
    by_doc, sequences = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, position = ids_of(text), 0
        for start, length, crc in sorted(by_doc[i]):
            assert start == position and crc == zlib.crc32(ids[4 * start:4 * (start + length)])
            position += length
        assert position == len(ids) // 4
    padding = 0
    for pieces in sequences.values():
        position = 0
        for offset, length in sorted(pieces):
            assert offset == position
            position += length
        assert position <= max_tokens and len(pieces) <= max_segments
        padding += 0 if position & (position - 1) == 0 else max_tokens - position
    return padding


def test_sequences_hold_every_id_once_without_padding(spark):
    texts = [*near_copies(3, [3, 30, 200, 900], 20), None, ""]
    rows = pack_sequences(documents(spark, texts), VOCABULARY, max_tokens=256).collect()
    assert check_sequences(rows, texts, 256, 256) == 0


def test_limits_hold_together(spark):
    texts = ["word"] * 50 + near_copies(4, [60], 10)
    docs = documents(spark, texts)
    rows = pack_sequences(docs, VOCABULARY, max_tokens=64, max_segments=4, max_loss=40, prompt=docs.block).collect()
    check_sequences(rows, texts, 64, 4)
    loss = {}
    for r in rows:
        loss[r.sequence_id] = loss.get(r.sequence_id, 0) + r.loss_tokens
    assert max(loss.values()) <= 40
    assert sum(loss.values()) == sum(max(0, len(ids_of(t)) // 4 - 2) for t in texts)


def test_packing_odd_rows(spark):
    docs = odd_documents(spark)
    rows = pack_sequences(docs, VOCABULARY).collect()
    assert sum(r.length for r in rows) == sum(len(ids_of(r.text)) // 4 for r in docs.collect())
    assert pack_sequences(docs.limit(0), VOCABULARY).collect() == []
