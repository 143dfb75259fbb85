"""Merges into tables laid out by key: results against a plain replay, and which files they leave alone."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

from feedlens.sinks import keyed_table
from feedlens.sinks.keyed_table import KEYLESS, PART, KeyedTable


def files_of(root) -> dict[str, tuple]:
    return {str(p.relative_to(root)): (p.stat().st_mtime_ns, p.stat().st_size) for p in Path(root).rglob("*.parquet")}


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_a_load_in_one_part_leaves_all_other_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.overwrite(spark.range(2000).selectExpr("id", "'old' as v"), 1, parts=16)
    first = table.describe(1)["files"]
    one = spark.read.parquet(f"{tmp_path}/data/{first[3][0][0]}/{PART}=3").limit(20).selectExpr("id", "'new' as v")
    changed = {r.id for r in one.collect()}
    before = files_of(tmp_path)
    got = {r.id: r.v for r in table.merge(one, 2).collect()}
    assert got == {i: "new" if i in changed else "old" for i in range(2000)}
    after = files_of(tmp_path)
    assert {k: after[k] for k in before} == before
    assert all(f"{PART}=3/" in k for k in after.keys() - before.keys())
    assert {p for p, f in table.describe(2)["files"].items() if f != first[p]} == {3}
    assert {r.v for r in table.read(1).collect()} == {"old"}  # the former version stays readable


def replay(table: list[tuple], load: list[tuple], width: int) -> list[tuple]:
    keys = {r[:width] for r in load if None not in r[:width]}
    return [r for r in table if r[:width] not in keys] + load


@pytest.mark.parametrize("width", [1, 2])
def test_random_loads_match_a_replay(spark, tmp_path, width):
    """Null, repeated and new keys; by the key that places the rows, or by a longer one."""
    rng = random.Random(width)
    table, want = KeyedTable(spark, str(tmp_path), ["a"]), []
    for version in range(1, 6):
        load = [(rng.choice([None, *range(30)]), rng.choice([None, 1, 2]), f"{version}-{i}") for i in range(25)]
        df = spark.createDataFrame(load, "a int, b int, v string")
        if version == 1:
            got, want = table.overwrite(df, 1, parts=5), load
        else:
            got, want = table.merge(df, version, ["a", "b"][:width]), replay(want, load, width)
        assert rows_of(got) == Counter(want)
    assert len(table.describe(5)["files"][KEYLESS]) > 1  # rows without a key are added, never rewritten


def test_other_types_columns_and_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), 1, parts=4)
    wide = table.merge(spark.createDataFrame([(2, "c", 7), (1 << 40, "d", 8)], "id long, v string, n int"), 2)
    assert rows_of(wide) == Counter([(1, "a", None), (2, "c", 7), (1 << 40, "d", 8)])
    other = table.merge(spark.createDataFrame([(9, "c", 1)], "id long, v string, n int"), 3, ["v"])
    assert rows_of(other) == Counter([(1, "a", None), (9, "c", 1), (1 << 40, "d", 8)])
    again = table.merge(spark.createDataFrame([(9, "c", 2)], "id long, v string, n int"), 3, ["v"])  # a retry
    assert rows_of(again) == Counter([(1, "a", None), (9, "c", 2), (1 << 40, "d", 8)])
    assert rows_of(table.merge(spark.createDataFrame([], "id long, v string, n int"), 4)) == rows_of(again)


def test_growth_adds_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "PART_BYTES", 500)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.overwrite(spark.range(3000).selectExpr("id", "uuid() as v"), 1)
    assert table.merge(spark.range(2990, 3010).selectExpr("id", "'x' as v"), 2).count() == 3010
    assert table.describe(1)["parts"] == 1 < table.describe(2)["parts"]


def test_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert table.overwrite(spark.createDataFrame([], "id int"), 1).collect() == []
    assert rows_of(table.merge(spark.createDataFrame([(1,)], "id int"), 2)) == Counter([(1,)])
