"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sites", "temperature_feed", "demand_feed", "payloads", "hourly_history",
          "risk_calibration", "alert_requests", "decision_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:030.10f}") for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    return a == b


def assert_same(df, sql: str, tables_dir: str, columns: list[str] | None = None,
                sort_by: list[str] | None = None, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Spark DataFrame ``df`` equals the DuckDB result of ``sql`` as a multiset."""
    columns = columns or df.columns
    got = [r.asDict(recursive=True) for r in df.select(*columns).collect()]
    exp_df = duck(tables_dir).sql(sql).df()
    exp = exp_df.to_dict("records")
    g = _rows(got, columns)
    e = _rows(exp, columns)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    idx = [columns.index(c) for c in (sort_by or columns)]
    g.sort(key=lambda r: _key([r[i] for i in idx]))
    e.sort(key=lambda r: _key([r[i] for i in idx]))
    for a, b in zip(g, e):
        assert _close(a, b, rel, abs_tol), f"\n got {a}\n exp {b}"
