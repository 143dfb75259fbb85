"""Language, quality and severity models, by held-out rows."""

from __future__ import annotations

import os
import random

import numpy as np
from llm.rows import documents, near_copies, odd_documents

from feedlens.llm.language_id import PieceModel, fit_languages, identify, sample_rates, words_of
from feedlens.llm.toxicity import fit_severity, score_severity
from feedlens.llm.weak_quality import fit_accuracies, fit_scorer, score_quality

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SYLLABLES = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "ung", "heit", "en"], "cc": ["ção", "é", "lu", "xi"]}


def sentence(rng: random.Random, language: str, n: int = 12) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n))


def test_forward_sums_all_segmentations():
    pieces = ["▁a", "▁", "a", "ab", "b", "▁ab"]
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.2], [1e-7], [0.0]])
    model = PieceModel(pieces, ["x"], chances, np.zeros(1))
    p = dict(zip(pieces, chances[:, 0]))

    def total(word: str) -> float:
        return 1.0 if not word else sum(p.get(word[:k], 0) * total(word[k:]) for k in range(1, len(word) + 1))

    for word in ("a", "ab", "abab", "bba"):
        assert np.isclose(np.exp(model.log_chances([word])[0, 0]), total("▁" + word))


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=240))]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !?", "aa")], "doc_id long, text string, lang string")
    model = fit_languages(docs.filter("doc_id % 3 <> 0"), PIECES)
    got = {r.doc_id: r for r in identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(0 < got[i].score <= 1 for i, *_ in rows)
    assert got[500].lang_pred == got[501].lang_pred == "und" and got[500].score == 0


def test_rare_languages_are_learned_from_a_small_sample(spark):
    rng = random.Random(8)
    langs = ["aa"] * 4000 + ["bb"] * 12 + ["cc"] * 12
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify(docs, fit_languages(docs, PIECES, sample=100)).collect()}
    assert all(got[i] == lang for i, lang in enumerate(langs) if lang != "aa")
    rates = sample_rates({"aa": 4000, "bb": 12, "cc": 12}, 100)
    assert rates["bb"] == rates["cc"] == 1 and np.isclose(rates["aa"] * 4000, 76)


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert fit_languages(docs.limit(0), PIECES) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    rows = identify(docs, fit_languages(docs, PIECES), keep=("lang",)).collect()
    assert len(rows) == 9 and {r.lang_pred for r in rows} == {"en", "und"}


def test_accuracies_are_recovered():
    rng = np.random.default_rng(1)
    right = np.array([0.95, 0.8, 0.7, 0.9])
    good = rng.random(20000) < 0.7
    votes = np.where((rng.random((20000, 4)) < right) == good[:, None], 2, 0)
    votes[rng.random(votes.shape) < 0.2] = 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, chances, share = fit_accuracies(patterns, counts.astype(float))
    assert np.allclose(chances[1, :, 2] / (1 - chances[1, :, 1]), right, atol=0.03) and abs(share - 0.7) < 0.03


def test_quality_tells_prose_from_noise(spark):
    good = [". ".join(t.split(" n")) + "." for t in near_copies(4, [40, 80, 120], 30)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:12]] + [t.replace(" ", " | ") for t in good[12:24]]
    docs = documents(spark, good + bad)
    rows = {r.doc_id: r for r in score_quality(docs, fit_scorer(docs)).collect()}
    right = [rows[i].kept == (i < len(good)) for i in range(len(good + bad))]
    assert sum(right) >= 0.97 * len(right)
    odd = odd_documents(spark)
    assert len(score_quality(odd, fit_scorer(odd)).collect()) == 9
    assert score_quality(odd.limit(0), fit_scorer(odd.limit(0))).collect() == []


def test_severity_rises_with_marked_words(spark):
    rng = random.Random(6)
    plain, marks = [f"w{i}" for i in range(300)], ["nasty", "vile", "awful"]
    amounts = [rng.choice([0, 0, 0, 1, 3, 9]) for _ in range(600)]
    texts = []
    for n in amounts:
        words = rng.choices(plain, k=60) + [rng.choice(marks) for _ in range(n)]
        rng.shuffle(words)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(n > 0)) for i, n in enumerate(amounts) if i % 2], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_severity(docs, fit_severity(docs, labels)).collect()}
    unseen = range(0, 600, 2)
    assert sum(rows[i].toxic == (amounts[i] > 0) for i in unseen) >= 0.97 * len(unseen)
    means = [np.mean([rows[i].severity for i in unseen if amounts[i] == n]) for n in (0, 1, 3, 9)]
    assert means == sorted(means) and means[0] < 0.2 and means[3] > 2
    odd = odd_documents(spark)
    assert len(score_severity(odd, fit_severity(odd, labels.limit(0))).collect()) == 9


def test_words_are_letters_with_their_marks():
    assert words_of("½ ② Ⅷ 12_3") == [] and words_of(None) == []
    assert words_of("Hindi क्षि é x2y") == ["hindi", "क्षि", "é", "x", "y"]
