"""Run reference SQL in DuckDB over a tables folder and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["log_records", "consumer_sessions", "offset_commits", "window_reports"]


def duck_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.10g}")) if abs(v) > 2 ** 53 else ("f", float(v))
    return v


def assert_same_rows(df, tables: str, sql: str):
    """The Spark DataFrame equals the SQL result as a multiset of rows, columns matched by name."""
    cols, expected = duck_rows(tables, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = df.select(*cols).collect()
    g = Counter(tuple(_norm(x) for x in r) for r in got)
    e = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
