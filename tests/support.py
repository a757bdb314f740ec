"""Row comparison between Spark results and DuckDB statements over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connect(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duck_connect(root)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-6, key_len=None):
    a = sorted(normalise(actual), key=_sort_key)
    e = sorted(normalise(expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), (x, y)
        assert all(_close(p, q, rel, abs_) for p, q in zip(x, y)), f"{x} != {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
