"""Loads whose column types change: every value stays as it was delivered."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T
from feedlens.sinks.widening import append_as_delivered, read_widened


def test_values_stay_as_delivered(spark, tmp_path):
    root = str(tmp_path / "t")
    append_as_delivered(spark.createDataFrame([(1, 12, 5)], "id int, v long, n int").selectExpr("*", "null as day"), root, 0)
    assert [tuple(r) for r in read_widened(spark, root).collect()] == [(1, 12, 5)]
    append_as_delivered(spark.createDataFrame([(2, Decimal("0.50"), 6, dt.date(2026, 1, 5))], "id int, v decimal(18,2), N long, day date"), root, 1)
    middle = read_widened(spark, root)
    assert middle.dtypes == [("id", "int"), ("v", "decimal(22,2)"), ("n", "bigint"), ("day", "date")]
    for _ in range(2):  # a repeated load takes its own place
        append_as_delivered(spark.createDataFrame([(3, " n/a ", None), (3, " n/a ", "x")], "id int, v string, extra string"), root, 2)
    rows = sorted(map(tuple, read_widened(spark, root).collect()), key=str)
    assert rows == sorted([(1, "12", 5, None, None), (2, "0.50", 6, dt.date(2026, 1, 5), None), (3, " n/a ", None, None, None),
                           (3, " n/a ", None, None, "x")], key=str)
