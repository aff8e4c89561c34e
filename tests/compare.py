"""Helpers to compare a Spark result with DuckDB running the reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["ratings", "test_pairs", "movies", "rating_lines", "similarity_lines", "orders", "lineitem"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, 0.0 if math.isnan(v) else round(v, 4), ""))
        elif v is None:
            out.append((0, 0.0, ""))
        else:
            out.append((2, 0.0, repr(v)))
    return out


def _same(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_result, duck_result, tol=1e-6, limit=5):
    """Return a description of the first differences, or '' when the multisets agree."""
    a = sorted(spark_result, key=_sort_key)
    b = sorted(duck_result, key=_sort_key)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return f"row counts {len(a)} != {len(b)}; only spark {list(sa - sb)[:limit]}; only sql {list(sb - sa)[:limit]}"
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(_same(p, q, tol) for p, q in zip(x, y)))]
    return "" if not bad else f"{len(bad)} rows differ, e.g. {bad[:limit]}"
