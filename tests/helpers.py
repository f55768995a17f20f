"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["shop_events", "raw_event_lines", "timing_logs", "shop_history", "scaling_logs"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9 - int(math.floor(math.log10(abs(v)))) if v else 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> bool:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    return a == e


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if same_rows(actual, expected, ordered):
        return
    sa, se = set(actual), set(expected)
    raise AssertionError(
        f"{len(actual)} vs {len(expected)} rows; only in result: {sorted(sa - se, key=str)[:8]}; "
        f"only expected: {sorted(se - sa, key=str)[:8]}"
    )
