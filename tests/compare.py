"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "transactions",
    "score_requests",
    "score_lookups",
    "model_weights",
    "cluster_centers",
    "holdout_predictions",
]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def norm(v, digits: int = 9):
    """Comparable form of one value: NULL-likes to None, doubles to `digits` significant digits."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1.0:
            # Near zero, differences of summation order show up in the last
            # bits of centred values; compare those absolutely.
            return round(v, digits)
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):  # pandas has no dates of its own
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = [tuple(norm(x, digits) for x in rec) for rec in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same(spark_df: DataFrame, sql: str, data_dir: str, digits: int = 9) -> None:
    """Same columns, same multiset of rows (doubles to `digits` significant digits)."""
    got = spark_df.collect()
    want = duckdb_result(sql, data_dir)
    assert list(spark_df.columns) == list(want.columns), (list(spark_df.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(norm(x, digits) for x in row) for row in got), key=repr)
    w = rows_of(want, digits)
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, diffs[:5]
