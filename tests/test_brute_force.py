"""Jobs without a single SQL statement, checked against plain-Python versions.

Each check recomputes the job's result in the simplest possible way (loops
over pandas rows read straight from Parquet) and compares exactly, or within
the stated error for the approximate count.
"""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from feedlens.operators import keyword_logs as KL
from feedlens.plans import audit_reports as AR
from feedlens.plans import ingest_jobs as IJ

FOLDERS = ["sf001", "odd"]


def _arrow_type_name(t) -> str:
    import pyarrow as pa
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_binary(t):
        return "binary"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_timestamp(t) and t.tz is None:
        return "timestamp_ntz"
    if pa.types.is_floating(t):
        return "double"
    return str(t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_columns_match_parquet_schemas(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_id): (r.owner, r.column_name, r.data_type)
           for r in AR.table_columns(spark, root).collect()}
    want = {}
    for t in ("audit_log", "log_lines", "landing_files", "entity_rows", "lifecycle_messages",
              "engine_runs", "trade_feed", "recon_registry", "recon_history", "feed_config",
              "feed_rules", "recon_schedule"):
        schema = pq.read_schema(Path(root) / f"{t}.parquet")
        for i, f in enumerate(schema, start=1):
            want[(t, i)] = ("feeds", f.name, _arrow_type_name(f.type))
    assert got == want


def _drain(pending: pd.DataFrame, cap: int) -> dict[int, tuple[str, int, bool]]:
    """Replay pickup runs one at a time, exactly as the selection rule reads."""
    left = pending.copy()
    left["group_id"] = left["recon_id"].where(left["recon_id"].notna(), "UNKNOWN").astype(str)
    out, rnd = {}, 0
    while len(left):
        rnd += 1
        peak = len(left) > cap
        if not peak:
            chosen = set(left["group_id"])
        else:
            order = left.groupby("group_id")["seq"].min().sort_values()
            sizes = left.groupby("group_id").size()
            chosen, total = set(), 0
            for i, g in enumerate(order.index):
                if i == 0 or total + sizes[g] <= cap:
                    chosen.add(g)
                    total += sizes[g]
                else:
                    break
        taken = left[left["group_id"].isin(chosen)]
        for s, g in zip(taken["seq"], taken["group_id"]):
            out[int(s)] = (g, rnd, peak)
        left = left[~left["group_id"].isin(chosen)]
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_drain_pending_rounds_matches_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = pd.read_parquet(Path(root) / "landing_files.parquet")
    pending = files[files["path"].str.contains("/pending/", regex=False) & files["claimed_by"].isna()]
    want = _drain(pending, 30)
    got = {r.seq: (r.group_id, r.pickup_round, r.peak_mode)
           for r in IJ.drain_pending_rounds(spark, root).collect()}
    assert got == want
    assert len(want) == len(pending)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_files_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = duckdb.sql(f"""
        SELECT recon_id, date_trunc('week', created_time) AS week_start,
               count(DISTINCT file_name) AS n, count(*) AS pp_rows
        FROM read_parquet('{Path(root) / 'audit_log.parquet'}')
        WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
          AND recon_id IS NOT NULL AND created_time IS NOT NULL
        GROUP BY ALL""").fetchall()
    want = {(r, w): (n, c) for r, w, n, c in exact}
    got = {(r.recon_id, r.week_start): (r.approx_distinct_files, r.pp_rows)
           for r in AR.approx_distinct_files(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        est, rows = got[k]
        assert rows == c
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n, (k, est, n)


COLS = ["batch_no", "source_file", "entity_id", "entity_name", "entity_code", "as_of_date",
        "event_time"]


def _apply_loads(rows: pd.DataFrame) -> list[tuple]:
    """The table after each batch in turn: merge on the first usable key, else replace."""
    table: list[tuple] = []
    for _, load in rows.sort_values("batch_no", kind="stable").groupby("batch_no", sort=True):
        recs = [tuple(None if pd.isna(v) else v for v in r) for r in load[COLS].itertuples(index=False)]
        key = None
        for cand in ((2,), (2, 6)):
            ks = [tuple(r[i] for i in cand) for r in recs]
            if all(all(v is not None for v in k) for k in ks) and len(set(ks)) == len(ks):
                key = cand
                break
        if key is None:
            table = recs
            continue
        incoming = {tuple(r[i] for i in key): r for r in recs}
        kept = [r for r in table if tuple(r[i] for i in key) not in incoming]
        table = kept + list(incoming.values())
    return table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merge_or_overwrite_matches_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = Counter(_apply_loads(pd.read_parquet(Path(root) / "entity_rows.parquet")))
    got = Counter(tuple(r) for r in IJ.merge_or_overwrite_load(spark, root).collect())
    assert got == want


def test_long_words_are_searched_once_for_a_file_name(spark):
    lines = [f"t x {'a' * 300_000} bytes", "t x (-in.csv.dat.gz.csv bytes", "t x .csv b.txt bytes"]
    rows = spark.createDataFrame([("log", i, line) for i, line in enumerate(lines)], "log_id string, line_no long, line string")
    began = time.monotonic()
    got = {r.line_no: r.file_or_metric_hint for r in KL.classify(rows, "classify_size_events").collect()}
    assert got == {0: None, 1: "-in.csv.dat.gz", 2: "b.txt"}
    assert time.monotonic() - began < 20  # minutes if each letter starts a search
