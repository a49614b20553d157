"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("swap_logs", "raw_swaps", "block_headers", "pools", "chains", "checkpoints", "eval_trades")


def duck_frame(data_dir: str, sql: str, trades: str | None = None):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    if trades:
        con.execute(f"CREATE VIEW trades AS SELECT * FROM read_parquet('{trades}/*.parquet')")
    return con.sql(sql).to_arrow_table()


def _norm(value):
    if value is None:
        return None
    try:
        import pandas as pd
        if value is pd.NA or value is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if hasattr(value, "item") and not isinstance(value, (list, tuple, str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not isinstance(value, str)):
        seq = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v) for v in seq)
    if hasattr(value, "isoformat"):
        return str(value)[:10] if len(str(value)) >= 10 and str(value)[10:] in ("", " 00:00:00") else str(value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else round(v, 6)))
                 for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_arrow(table):
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows)]


def assert_same_rows(spark_df, duck_table, rel=1e-9, ordered=False):
    assert list(spark_df.columns) == list(duck_table.column_names), (spark_df.columns, duck_table.column_names)
    left = rows_of_spark(spark_df)
    right = rows_of_arrow(duck_table)
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left = sorted(left, key=lambda r: repr(_key(r)))
        right = sorted(right, key=lambda r: repr(_key(r)))
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        for col, x, y in zip(spark_df.columns, a, b):
            assert _close(x, y, rel), f"row {i} column {col}: {x!r} != {y!r}\n{a}\n{b}"
