"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("games", "games_details", "players", "teams", "ranking")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _sort_key(row: tuple):
    def one(x):
        if isinstance(x, float):
            return (False, f"{round(x, 4) + 0.0:.4f}")
        return (x is None, str(x))
    return tuple(one(x) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> None:
    """The Spark result and the DuckDB statement hold the same rows, in any order."""
    got = spark_df.toPandas()
    want = duck(data_dir).sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y, tol), (x, y)


def _close(u, v, tol: float) -> bool:
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b, tol) for a, b in zip(u, v))
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return abs(u - v) <= tol * max(1.0, abs(v))
    return u == v
