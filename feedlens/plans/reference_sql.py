"""Reference SQL statements that state what some jobs return.

Each ``sql/<name>.sql`` file is one DuckDB statement over the domain tables
registered as views under their own names. The test suite runs the job and the
statement on the same tables and compares the results as multisets. A statement
may use another one as a subquery by writing ``{{other_name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


_INCLUDE = re.compile(r"\{\{([a-z_]+)\}\}")


def _statement(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _statement(reference_sql(m.group(1))), text)


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
