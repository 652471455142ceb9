"""Helpers for comparing Spark results with DuckDB reference SQL and brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["listing_responses", "asset_history", "platform_history", "quote_history",
                "status_history", "asset_platforms", "intraday_quotes"]


def data_dir(scale: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1) or the odd-rows copy ("odd")."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    """Run reference SQL and return plain Python values (dates as dates, integers as ints)."""
    cur = duck(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _canon(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        v = float(value)
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(value, bool | np.bool_):
        return bool(value)
    if isinstance(value, int | np.integer):
        return int(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().isoformat(sep=" ")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(_canon(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v, digits)) for k, v in value.items()))
    return value


def _is_null(value) -> bool:
    if value is None:
        return True
    if isinstance(value, list | tuple | np.ndarray | dict):
        return False
    try:
        return bool(pd.isna(value)) and not isinstance(value, float | np.floating)
    except (TypeError, ValueError):
        return False


def canonical_rows(pdf: pd.DataFrame, columns: list[str], digits: int = 9) -> Counter:
    rows = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows[tuple(None if _is_null(v) else _canon(v, digits) for v in rec)] += 1
    return rows


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame as plain Python values (timestamps as UTC-naive datetimes)."""
    cols = df.columns
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=cols, dtype=object)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 9) -> None:
    """Both sides hold the same multiset of rows, columns matched by name and order."""
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    cols = list(expected.columns)
    a, b = canonical_rows(got, cols, digits), canonical_rows(expected, cols, digits)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_expected = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(b.values())} expected; "
            f"only in result: {only_spark}; only expected: {only_expected}")
