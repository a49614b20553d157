"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``.sql`` file sits beside the operator it checks, in ``operators/sql``.
A file may name another file in braces (``{staged_swaps}``); it is inlined as
a subquery.  The SQL reads the input tables as views under their table names;
reports on labelled trades read these from a view ``trades``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
_REF = re.compile(r"\{([a-z0-9_]+)\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _REF.sub(lambda m: reference_sql(m.group(1)), body)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reads_trades(name: str) -> bool:
    """Whether a query's SQL needs the view of labelled trades."""
    return re.search(r"\b(from|join)\s+trades\b", reference_sql(name), re.IGNORECASE) is not None
