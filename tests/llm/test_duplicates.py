"""Similarity join, substring removal and components, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from llm.rows import documents, near_copies, odd_documents

from feedlens.llm import jaccard_join
from feedlens.llm.components import components
from feedlens.llm.jaccard_join import Threshold, light_boundary, similar_groups
from feedlens.llm.substring_dedup import drop_repeats


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    k = min(size, len(words))
    return frozenset(tuple(words[i:i + k]) for i in range(len(words) - k + 1)) if words else frozenset()


def groups(texts: list[str | None], size: int, percent: int) -> dict[int, int]:
    sets, root = [shingles(t, size) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in range(len(texts))}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("block", [256, 7])
def test_groups_match_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    texts = near_copies(size, [6, 14, 15, 22, 25, 30, 45, 60, 120, 400], 24) + [None, "", "One TWO", "one two", "one"]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts), size, percent).collect()}
    want = groups(texts, size, percent)
    assert got == {i: (len(shingles(t, size)), want[i]) for i, t in enumerate(texts)}
    assert max(Counter(want.values()).values()) > 5


def test_shingles_that_look_alike_in_sketches_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SKETCH_BITS", 5)  # 32 different ones, so most sets repeat some
    texts = near_copies(4, [45, 60, 120, 200], 20)
    got = {r.doc_id: r.component_id for r in similar_groups(documents(spark, texts), 3, 90).collect()}
    assert got == groups(texts, 3, 90)


def test_light_and_heavy_sets_agree(spark, monkeypatch):
    texts = near_copies(9, [12, 18, 21, 24, 27], 15)
    found = []
    for boundary in (0, 20, 26):
        monkeypatch.setattr(jaccard_join, "light_boundary", lambda *a, b=boundary: b)
        rows = similar_groups(documents(spark, texts), 3, 80).collect()
        found.append({r.doc_id: r.component_id for r in rows})
    assert found[0] == found[1] == found[2] == groups(texts, 3, 80)


def test_boundary_follows_the_cost():
    limit = Threshold(90)
    assert light_boundary({12: 1000}, limit) >= 12
    assert light_boundary({39: 1000}, limit) < 39


def test_groups_of_odd_rows(spark):
    rows = similar_groups(odd_documents(spark), 3, 90).collect()
    assert len(rows) == 9 and [r.component_id for r in rows if r.doc_id == 7] == [7, 7]
    assert similar_groups(odd_documents(spark).limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (299, 300)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[i] = (len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("unit", [2000, 8 << 20])
def test_repeats_match_brute_force(spark, monkeypatch, unit):
    monkeypatch.setattr("feedlens.llm.substring_dedup.UNIT_BYTES", unit)
    monkeypatch.setattr("feedlens.llm.substring_dedup.INDEX_BYTES", unit)
    rng = random.Random(5)
    passages = [[f"p{rng.randrange(50)}" for _ in range(rng.randint(15, 60))] for _ in range(8)]
    texts = []
    for _ in range(120):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start, at = rng.randrange(12), rng.randint(0, len(words))
            words[at:at] = passage[start:]
        texts.append(" ".join(words))
    texts += [None, "", texts[3], "a " * 70]
    got = {r.doc_id: (r.n_removed, r.kept) for r in drop_repeats(documents(spark, texts)).collect()}
    want = without_repeats(dict(enumerate(texts)), 20)
    assert got == want and sum(n > 0 for n, _ in want.values()) > 40


def test_repeats_of_odd_rows(spark):
    rows = drop_repeats(odd_documents(spark)).collect()
    assert len(rows) == 9 and sum(r.n_removed for r in rows) == 0
    assert drop_repeats(odd_documents(spark).limit(0)).collect() == []
