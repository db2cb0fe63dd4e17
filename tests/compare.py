"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("metric_updates", "event_log", "metric_csv", "executor_inventory")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    if hasattr(value, "tolist") and not np.isscalar(value):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_rows: pd.DataFrame, duck_rows: pd.DataFrame, keys, rel: float = 1e-9) -> None:
    columns = list(spark_rows.columns)
    assert sorted(columns) == sorted(duck_rows.columns), (columns, list(duck_rows.columns))
    left = {tuple(_norm(r[k]) for k in keys): {c: _norm(r[c]) for c in columns}
            for r in spark_rows.to_dict("records")}
    right = {tuple(_norm(r[k]) for k in keys): {c: _norm(r[c]) for c in columns}
             for r in duck_rows.to_dict("records")}
    assert len(left) == len(spark_rows), "duplicate keys in Spark result"
    assert len(right) == len(duck_rows), "duplicate keys in DuckDB result"
    missing = set(right) - set(left)
    extra = set(left) - set(right)
    assert not missing and not extra, (sorted(map(str, missing))[:5], sorted(map(str, extra))[:5])
    bad = [(k, c, left[k][c], right[k][c]) for k in left for c in columns if not _close(left[k][c], right[k][c], rel)]
    assert not bad, bad[:5]
