"""Positions along an order within a key, checked against a plain-Python ranking."""

from __future__ import annotations

from feedlens.operators.ordering import position_in_order


def test_positions_with_a_hot_key_null_keys_and_null_amounts(spark):
    rows = []
    for i in range(3000):
        key = 1 if i % 10 < 7 else (None if i % 10 == 7 else i % 5)   # one key holds 70%
        amount = None if i % 13 == 0 else (i * 37) % 50                # repeats and NULLs
        rows.append((i, key, amount))
    df = spark.createDataFrame(rows, "row_id long, k long, amount long").repartition(6)
    got = {r.row_id: r._pos for r in
           position_in_order(df, ["k"], [("amount", True), ("row_id", False)]).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == key),
                         key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
        for pos, r in enumerate(members, start=1):
            want[r[0]] = pos
    assert got == want
