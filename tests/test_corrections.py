"""Cases that sample tables do not hold: quiet hours, files with other headers, hot keys over many ranges, names alike.

All rows are built for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pytest

from feedlens.operators import keyword_logs as K
from feedlens.operators import logs as L
from feedlens.operators import selection as S
from feedlens.operators.ordering import position_in_order, running_total
from feedlens.operators.quality import conform_types, fix_void_columns
from feedlens.operators.reconcile import match_funnel
from feedlens.operators.transforms import parse_numbers
from feedlens.sources.log_files import read_log_lines
from feedlens.streaming.lifecycle import parse_lifecycle_events


def test_points_in_intervals_with_quiet_hours(spark):
    rng, day = random.Random(1), dt.datetime(2026, 1, 5)
    busy = [3, 4, 11]  # all other hours have no point
    points = [("a", day + dt.timedelta(hours=rng.choice(busy), seconds=rng.randrange(3600))) for _ in range(80)]
    spans = []
    for i in range(60):
        start = day + dt.timedelta(seconds=rng.randrange(86400))
        spans.append(("a", f"f{i}", start, start + dt.timedelta(seconds=rng.randrange(-600, 50000))))
    got = {r.file_name: r.n for r in L.count_points_in_intervals(
        spark.createDataFrame(spans, "log_id string, file_name string, start timestamp_ntz, end timestamp_ntz"),
        spark.createDataFrame(points, "log_id string, t timestamp_ntz"), ["log_id"], ["file_name"]).collect()}
    assert got == {f: sum(s <= t <= e for _, t in points) for _, f, s, e in spans}


@pytest.mark.parametrize("tolerance", ["0", "0.05", "0.30", "100000000"])
def test_pairs_within_any_tolerance(spark, tolerance):
    """Amounts around zero, repeated rows, and rows without an amount or a part of the key."""
    rng, day = random.Random(3), dt.date(2026, 1, 5)
    rows = [(rng.randint(1, 2), rng.choice(["LEFT", "RIGHT", "OTHER"]), rng.choice(["a", "b", None]), rng.choice([day, day, None]),
             None if rng.random() < 0.1 else Decimal(rng.randint(-90, 90)).scaleb(-2)) for _ in range(400)]
    feed = spark.createDataFrame(rows, "recon_id long, side string, account string, trade_date date, amount decimal(12,2)")
    want = {recon: [0, 0] for recon, *_ in rows}
    for left, right in product(rows, rows):
        if (left[1], right[1]) == ("LEFT", "RIGHT") and (left[0], *left[2:4]) == (right[0], *right[2:4]) and None not in left[2:4]:
            want[left[0]][0] += 1
            want[left[0]][1] += None not in (left[4], right[4]) and abs(left[4] - right[4]) <= Decimal(tolerance)
    got = match_funnel(feed, tolerance=Decimal(tolerance)).collect()
    assert {r.recon_id: [r.candidate_pairs, r.tolerance_pairs] for r in got} == want


def test_positions_survive_more_columns_and_no_exchange_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).selectExpr("id", "id % 3 AS k", "(id * 7919) % 1000 AS v", "repeat('x', 20) AS extra")
        out = position_in_order(rows, ["k"], [("v", False), ("id", False)])
        for r in out.groupBy("k").agg({"_pos": "max", "*": "count"}).collect():
            assert r["max(_pos)"] == r["count(1)"] == 100_000
        assert out.select("k", "_pos").distinct().count() == 300_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_running_total_over_ranges(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 AS n").repartition(5)
    got = {r.id: (r.position, r.total) for r in running_total(rows, [("id", False)], "n").collect()}
    total = 0
    for i in range(5000):
        total += i % 7
        assert got[i] == (i + 1, total)


def test_rounds_of_many_groups(spark):
    rng = random.Random(4)
    groups = [(f"g{i}", rng.choice([1, 2, 5, 11, 30, 31, 70])) for i in range(400)]
    files = [(g, n) for g, size in groups for n in range(size)]
    rows = [(i, f"/pending/{i}", f"{i}", g) for i, (g, _) in enumerate(files)]
    got = {r.group_id: (r.pickup_round, r.peak_mode) for r in S.drain_pending_rounds(
        spark.createDataFrame(rows, "seq long, path string, file_name string, recon_id string").repartition(7)).collect()}
    number, fill, left, peak = 0, 99, len(files), False
    for g, size in groups:
        if fill + size > 30:
            number, fill, peak = number + 1, 0, left > 30
        fill, left = fill + size, left - size
        assert got[g] == (number, peak)


def test_names_that_begin_alike(spark):
    names = [f"feed_position_{i}.dat" for i in range(40)] + ["a b.txt", "x"]
    lines = [(n, f"write /out/{names[n % len(names)]} and {names[(n * 7) % len(names)]}x") for n in range(120)]
    got = {(r.line_no, r.file_name) for r in K.contains_pairs(
        spark.createDataFrame([("l", n, t) for n, t in lines], "log_id string, line_no long, line string"),
        spark.createDataFrame([("l", n) for n in names], "log_id string, file_name string"),
        "log_id", ["line_no"], "line", "file_name").collect()}
    assert got == {(n, name) for n, text in lines for name in names if name in text}


def test_columns_without_values_take_the_target_type(spark):
    load = spark.createDataFrame([(1, None, None), (2, None, None)], "id int, day string, other string")
    target = spark.createDataFrame([], "id int, day date").schema
    assert fix_void_columns(load, target).dtypes == [("id", "int"), ("day", "date"), ("other", "string")]


def test_text_with_a_line_break_is_no_number_or_time(spark):
    rows = spark.createDataFrame([(1, "12\n", "2026-01-05 10:00:00\n"), (2, "12", "2026-01-05 10:00:00")],
                                 "row_id int, amount string, at string")
    assert [r.amount_long for r in parse_numbers(rows, "amount").orderBy("row_id").collect()] == [None, 12]
    times = conform_types(rows, {"at": "timestamp_ntz"}, keep=["row_id"]).orderBy("row_id").collect()
    assert times[0]["at"] is None and times[1]["at"] is not None


def test_text_after_a_message_makes_it_malformed(spark):
    payloads = [b'{"recon_id": 5}', b'{"recon_id": 5} junk', b'{"recon_id": 5}, {"recon_id": 6}', b"[1]", b"", None]
    rows = [(None, p, "t", 0, i, dt.datetime(2026, 1, 5), 0) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                           "timestamp timestamp, timestampType int")
    got = {r.offset: r.recon_id for r in parse_lifecycle_events(messages).collect()}
    assert got == {0: "5", 1: None, 2: None, 3: None, 4: None, 5: None}


def test_raw_log_lines(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\r\ntwo\rthree\n\n bad \xff end")
    (tmp_path / "b.log").write_bytes(b"".join(b"line %d\n" % i for i in range(20_000)))
    (tmp_path / "c.log").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {(r.log_id, r.line_no): r.line for r in read_log_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a", i + 1): t for i, t in enumerate(["one", "two", "three", "", " bad \ufffd end"])}
    assert got == want | {("b", i + 1): f"line {i}" for i in range(20_000)}
