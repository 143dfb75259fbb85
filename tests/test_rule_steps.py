"""Configured derived columns: TRANSFORM steps evaluated per feed record.

The job is compared with a plain-Python evaluation of the same XML steps, on
small built rows (odd cases included) and on the full sf0.01 tables.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
import pytest

from feedlens.operators import transforms as X
from feedlens.plans import ingest_jobs as IJ

PY_FUNCTIONS = {"trim": lambda v: v.strip(" "), "ltrim": lambda v: v.lstrip(" "),
                "rtrim": lambda v: v.rstrip(" "), "upper": str.upper, "lower": str.lower}


def _py_value(expr: str, row: list) -> str | None:
    m = re.fullmatch(r"\s*((?:[a-z]+\()*)col(\d+)(\)*)\s*", expr)
    if not m:
        return None
    fns = [f for f in m.group(1).split("(") if f]
    if len(fns) != len(m.group(3)) or any(f not in PY_FUNCTIONS for f in fns):
        return None
    n = int(m.group(2))
    if not 1 <= n <= len(row) or row[n - 1] is None:
        return None
    v = row[n - 1]
    for f in reversed(fns):
        v = PY_FUNCTIONS[f](v)
    return v


def _derived(records, config, rules) -> Counter:
    """(record_id, feed_id, step_name, expression, value) for every record and step, or one row without a step."""
    feeds, steps, out = {}, {}, Counter()
    for c in config:
        feeds.setdefault((c["reconid"], c["side"]), set()).add(c["feed_id"])
    for r in rules:
        if r["rule_kind"] == "TRANSFORM" and r["xmldata"]:
            steps.setdefault(r["feed_id"], []).extend(
                (s.get("name"), s.get("expr")) for s in ET.fromstring(r["xmldata"]).iter("step"))
    for r in records:
        found = [(f, n, e) for f in feeds.get((r["recon_id"], r["side"]), ()) for n, e in steps.get(f, ())]
        for feed, name, expression in found or [(None, None, None)]:
            strict = expression and not re.search(r"\s|[lr]trim|lower", expression)
            out[r["record_id"], feed, name, expression, _py_value(expression, r["fields"]) if strict else None] += 1
    return out


# Records and rules made up for the test.
RECORDS = [(1, 10, "LEFT", ["a", None, "LEFT", " usd ", "  Mixed Case "]), (2, 10, "LEFT", []), (3, 10, "RIGHT", ["x"]),
           (4, 99, "LEFT", ["no rules"])]
STEPS = ["trim(upper(col4))", "upper(col5)", "trim(upper(col31))", "reverse(col5)", "trim(col5", "col3", "col0", " col1",
         "TRIM(col1)", "col1\n", "col2"]


def test_derived_columns_of_built_records(spark):
    xml = "<transform>" + "".join(f'<step name="s{i}" expr="{e}"/>' for i, e in enumerate(STEPS)) + "</transform>"
    config = [(10, 100, "LEFT"), (10, 100, "LEFT"), (10, 200, "RIGHT"), (10, 300, "left")]
    rules = [(100, "TRANSFORM", xml), (100, "TRANSFORM", xml), (100, "FILTER", None), (300, "TRANSFORM", xml)]
    got = X.derive_record_columns(
        spark.createDataFrame(RECORDS, "record_id bigint, recon_id bigint, side string, fields array<string>"),
        spark.createDataFrame(config, "reconid bigint, feed_id bigint, side string"),
        spark.createDataFrame(rules, "feed_id bigint, rule_kind string, xmldata string")).collect()
    values = {r.step_name: r.value for r in got if r.record_id == 1}
    assert [values[f"s{i}"] for i in range(len(STEPS))] == [
        "USD", "  MIXED CASE ", None, None, None, "LEFT", None, None, None, values["s9"], None]
    assert Counter(r.record_id for r in got) == {1: 2 * len(STEPS), 2: 2 * len(STEPS), 3: 1, 4: 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_derive_columns_job_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    tables = [pq.read_table(f"{root}/{t}.parquet").to_pylist() for t in ("feed_records", "feed_config", "feed_rules")]
    got = Counter(tuple(r) for r in IJ.derive_columns(spark, root).collect())
    assert got == _derived(*tables) and any(r[4] for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transform_rule_steps_match_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    rules = pq.read_table(f"{root}/feed_rules.parquet").to_pylist()
    by_feed = {}
    for r in rules:
        if r["rule_kind"] == "TRANSFORM":
            by_feed.setdefault(r["feed_id"], set()).add(r["xmldata"])
    want = set()
    for feed, xmls in by_feed.items():
        for rule_no, xml in enumerate(sorted(x for x in xmls if x is not None), start=1):
            for step_no, s in enumerate(ET.fromstring(xml).iter("step"), start=1):
                e = s.get("expr")
                m = re.fullmatch(r"\s*((?:[a-z]+\()*)col(\d+)(\)*)\s*", e)
                fns = [f for f in m.group(1).split("(") if f] if m else None
                ok = (m is not None and len(fns) == len(m.group(3))
                      and all(f in PY_FUNCTIONS for f in fns))
                want.add((feed, rule_no, step_no, s.get("name"), e,
                          tuple(fns) if ok else None, int(m.group(2)) if ok else None))
    got = {(r.feed_id, r.rule_no, r.step_no, r.step_name, r.expression,
            tuple(r.functions) if r.functions is not None else None, r.col_no)
           for r in IJ.transform_rule_steps(spark, root).collect()}
    assert got == want and len(got) > 0
