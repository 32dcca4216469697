"""Comparison helpers for tests: Spark results against SQL or hand-computed rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("declarations", "delivery_lines", "port_traffic", "official_totals", "exchange_rates", "climate_index",
          "event_catalog", "release_specs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns=None, sort_by=None, rel=1e-7):
    """Order-free equality of two results, with a relative tolerance on numbers."""
    columns = list(columns or want.columns)
    assert list(got.columns)[:len(columns)] == columns or set(columns) <= set(got.columns), (got.columns, columns)
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"row counts differ: {len(g)} != {len(w)}"
    idx = [columns.index(c) for c in (sort_by or [])]
    def sorter(r):
        return _key([r[i] for i in idx]) + _key(r)
    g.sort(key=sorter)
    w.sort(key=sorter)
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs:\n got  {a}\n want {b}"
