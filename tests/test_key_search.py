"""Keys found without candidates, against a search through all combinations."""

from __future__ import annotations

import random
from itertools import combinations

from feedlens.operators import key_search as K
from feedlens.plans.ingest_jobs import discover_merge_keys


def brute_force(rows: list[list]) -> set[tuple]:
    width = max((len(r or []) for r in rows), default=0)
    full = [list(r or []) + [None] * (width - len(r or [])) for r in rows]
    complete = [i for i in range(width) if all(r[i] is not None for r in full)]
    if len({tuple(r[i] for i in complete) for r in full}) < len(full):  # no set of columns tells the rows apart
        return {(None, 0, len(rows))}
    for size in range(1, width + 1):
        keys = {c for c in combinations(complete, size)
                if len({tuple(r[i] for i in c) for r in full}) == len(full)}
        if keys:
            return {(",".join(f"col{i + 1}" for i in c), size, len(rows)) for c in keys}
    return {(None, 0, len(rows))}


def feeds() -> dict:
    """Made up for the test: random feeds of few values, so that keys need several columns, and odd ones."""
    draw = random.Random(5)
    found = {(n, side): [[draw.choice(["", " ", "a", "A", "b"][:2 + n % 4]) if draw.random() > 0.01 * (n % 3) else None
                          for _ in range(draw.choice([7, 7, 7, 6 + n % 2]))] for _ in range(4 + 5 * n)]
             for n in range(8) for side in ("LEFT", None)}
    found[20, "LEFT"] = [["x", None, ""]]
    found[21, "LEFT"] = [["x", "y"], ["x", "y"]]
    found[22, "LEFT"] = [None, []]
    found[23, "LEFT"] = [["same", str(i % 7), str(i // 7), str(i)] for i in range(49)]
    found[24, None] = [[str(i % 5), str(i // 5 % 5), str(i // 25), "z"] for i in range(125)]
    return found


def found_keys(spark, rows: dict) -> dict:
    table = spark.createDataFrame([(k[0], k[1], r) for k, some in rows.items() for r in some],
                                  "recon_id long, side string, fields array<string>")
    got: dict = {}
    for r in K.discover_keys(table, ["recon_id", "side"]).collect():
        got.setdefault((r.recon_id, r.side), []).append((r.key_columns, r.key_size, r.feed_rows))
    assert all(len(set(v)) == len(v) for v in got.values())
    return {k: set(v) for k, v in got.items()}


def test_smallest_keys(spark):
    assert found_keys(spark, feeds()) == {k: brute_force(v) for k, v in feeds().items()}


def test_large_feeds_are_searched_on_a_part_first(spark, monkeypatch):
    monkeypatch.setattr(K, "FIRST_ROWS", 10)
    assert found_keys(spark, feeds()) == {k: brute_force(v) for k, v in feeds().items()}


def test_no_rows(spark):
    assert K.discover_keys(spark.createDataFrame([], "f int, fields array<string>"), ["f"]).collect() == []


def test_feed_records(spark, sf001):
    rows: dict = {}
    for r in spark.read.parquet(f"{sf001}/feed_records.parquet").collect():
        rows.setdefault((r.recon_id, r.side), []).append(r.fields)
    got: dict = {}
    for r in discover_merge_keys(spark, sf001).collect():
        got.setdefault((r.recon_id, r.side), set()).add((r.key_columns, r.key_size, r.feed_rows))
    assert got == {k: brute_force(v) for k, v in rows.items()}
