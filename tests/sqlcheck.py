"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["edge_events", "edge_lines", "adjacency", "adjacency_lines", "matrix_entries", "matrix_lines"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with each table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "", 0) if x is None else (1, type(x).__name__, round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def difference(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when both results hold the same rows (as multisets, floats within 1e-9), else why not."""
    got = spark_df.toPandas()
    want = run_sql(data_dir, sql)
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return f"SQL result lacks columns {missing}"
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(want, cols), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        return "rows differ: " + "; ".join(f"spark={x} sql={y}" for x, y in bad[:limit])
    return None
