"""Comparison of a Spark result with a DuckDB reference result: same column
names, same number of rows, and equal rows after sorting, with a relative
tolerance on floating-point values."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("minute_obs", "stations", "hq_stations", "storm_labels", "daily_reports",
          "weather_codes", "deliveries", "ingest_ledger", "raw_lines")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        return (1, repr(v))
    return tuple(k(v) for v in row)


def values_close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    names, want = duckdb_rows(sql, folder)
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    got = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_key)
    want = sorted((_norm(tuple(r)) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert values_close(g, w, rel), f"row differs:\n spark  {g}\n duckdb {w}"
    return len(got)
