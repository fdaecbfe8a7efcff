"""Comparison helpers: run SQL on DuckDB over the same Parquet tables, compare multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "issue_store", "issue_items", "repo_hits", "page_log", "landing_lines", "seen_paths", "score_requests", "store_batches"
)


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same(df, expected: list[tuple]) -> None:
    got = rows(df)
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    msg = f"{sum(missing.values())} missing {list(missing.items())[:3]} / {sum(extra.values())} extra {list(extra.items())[:3]}"
    assert not missing and not extra, msg[:3000]
