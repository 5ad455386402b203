"""Compare a Spark result with the same query run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "access_log", "raw_lines", "topic_records", "sent_messages", "consumer_commits",
    "kv_snapshot", "kv_commands", "sale_stock", "sale_requests", "user_profiles",
    "landed_files", "file_manifest", "service_log", "events", "documents", "orders", "lineitem", "customer", "nation",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) if v.utcoffset() is None or v.utcoffset().total_seconds() == 0 \
            else v.astimezone(tz=None).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(
            isinstance(k, str) for k, _ in v):
        return tuple(sorted((k, _norm_value(x)) for k, x in v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def _k(x):
    if x is None:
        return (0, "", 0)
    if isinstance(x, float):
        return (1, "num", round(x, 4))
    if isinstance(x, int) and not isinstance(x, bool):
        return (1, "num", x)
    if isinstance(x, tuple):
        return (1, "tuple", tuple(_k(y) for y in x))
    return (1, type(x).__name__, x)


def _key(row):
    return tuple(_k(x) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm_value(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _same(g, e), (g, e)
