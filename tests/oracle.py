"""Compare a Spark DataFrame with a DuckDB statement as unordered multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

DOMAIN_TABLES = (
    "audit_log", "log_lines", "landing_files", "entity_rows", "lifecycle_messages",
    "engine_runs", "trade_feed", "recon_registry", "recon_history", "feed_config",
    "feed_rules", "recon_schedule",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DOMAIN_TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def diff(spark_df, sql: str, tables_dir: str) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, want = duck_rows(sql, tables_dir)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} duckdb={cols}"
    got = spark_rows(spark_df)
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return None
    extra = list((cg - cw).elements())[:3]
    missing = list((cw - cg).elements())[:3]
    return f"rows spark={len(got)} duckdb={len(want)}; only spark {extra}; only duckdb {missing}"
