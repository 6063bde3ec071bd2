"""Helpers comparing Spark results with DuckDB running plain SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("order_lines", "reviews", "customer_accounts", "products", "districts", "upload_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every shop table of ``data_dir`` as a view of the same name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict], key: list[str] | None, rel=1e-9, abs_=1e-6):
    """Compare two row sets: same columns, same size, and matching values keyed by ``key``."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not expected:
        return
    assert list(actual[0].keys()) == list(expected[0].keys()), f"{list(actual[0])} != {list(expected[0])}"
    if key:
        a_map = {tuple(_norm(r[k]) for k in key): r for r in actual}
        e_map = {tuple(_norm(r[k]) for k in key): r for r in expected}
        assert len(a_map) == len(actual), "key is not unique in the result"
        assert a_map.keys() == e_map.keys(), f"keys differ: {sorted(set(a_map) ^ set(e_map), key=str)[:5]}"
        pairs = [(a_map[k], e_map[k]) for k in e_map]
    else:
        pairs = list(zip(actual, expected))
    for a, e in pairs:
        for c in e:
            assert _close(a[c], e[c], rel, abs_), f"column {c}: {a[c]!r} != {e[c]!r} in {e}"
