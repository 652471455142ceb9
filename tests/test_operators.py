"""Operators against brute-force answers on small inputs the tests build (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.operators.latest import latest_batch, latest_per_key
from snaplake.operators.sequence import row_offset_differences
from snaplake.operators.topk import positions
from snaplake.sources import files
from snaplake.sources.versioned import VersionedTable, upsert
from tests.support import assert_same_rows

OFFSETS = {"d1": 1, "d3": 3, "d7": 7, "d30": 30}


def _series(spark, seed: int = 3):
    """Key 1 is hot (thousands of rows over many days); others are small; some values NULL."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for key, n, step_min in [(1, 3000, 17), (2, 40, 1440), (3, 1, 60), (4, 35, 300)]:
        for i in range(n):
            value = None if rng.random() < 0.05 else round(rng.uniform(1, 100), 3)
            rows.append((key, start + dt.timedelta(minutes=step_min * i), value))
    return spark.createDataFrame(rows, "k int, t timestamp, v double").repartition(5)


def _brute_lags(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["k", "t"]).copy()
    for name, n in OFFSETS.items():
        pdf[name] = pdf["v"] - pdf.groupby("k")["v"].shift(n)
    return pdf.astype(object).where(pdf.notna(), None)


def test_chunked_offsets_match_plain_lags(spark):
    df = _series(spark)
    expected = _brute_lags(df.toPandas())
    # Chunks of 40 rows force many halos across chunk and day boundaries.
    got = row_offset_differences(df, "k", "t", "v", OFFSETS, chunk_rows=40)
    assert_same_rows(got.select("k", "t", "v", *OFFSETS), expected[["k", "t", "v", *OFFSETS]])


def test_row_offsets_of_a_key_quoted_within_one_day(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, start + dt.timedelta(seconds=20 * i), float(i % 97)) for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, t timestamp, v double").repartition(5)
    expected = _brute_lags(df.toPandas())[["k", "t", "v", *OFFSETS]]
    got = row_offset_differences(df, "k", "t", "v", OFFSETS, chunk_rows=500)
    assert_same_rows(got.select("k", "t", "v", *OFFSETS), expected)


def test_latest_per_key_keeps_ties_and_drops_nulls(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, t1, "a"), (1, t2, "b"), (1, t2, "b"), (1, t2, "c"), (2, None, "n"),
            (None, t2, "x"), (3, t1, "s"), (3, None, "t")]
    df = spark.createDataFrame(rows, "k int, t timestamp, x string")
    got = latest_per_key(df, ["k"], "t")
    expected = pd.DataFrame([(1, t2, "b"), (1, t2, "b"), (1, t2, "c"), (3, t1, "s")],
                            columns=["k", "t", "x"], dtype=object)
    assert_same_rows(got, expected)
    assert_same_rows(latest_per_key(got, ["k"], "t"), expected)


def test_latest_batch_edge_cases(spark):
    empty = spark.createDataFrame([], "d date, x int")
    assert latest_batch(empty, "d").count() == 0
    nulls = spark.createDataFrame([(None, 1), (None, 2)], "d date, x int")
    assert latest_batch(nulls, "d").count() == 0
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    df = spark.createDataFrame([(d1, 1), (d2, 2), (d2, 2), (None, 3)], "d date, x int")
    assert sorted(r.x for r in latest_batch(df, "d").collect()) == [2, 2]


def test_positions_slice(spark):
    rows = [(1, r, i) for i, r in enumerate([3, 1, None, 2, 2])] + [(2, 5, 9)]
    df = spark.createDataFrame(rows, "g int, rank int, id int")
    got = positions(df, ["g"], [F.asc_nulls_last("rank"), F.asc("id")], 2, 3)
    assert sorted((r.g, r.position, r.id) for r in got.collect()) == [
        (1, 2, 3), (1, 3, 4), (1, 4, 0)]


def test_upsert_keeps_greatest_and_is_idempotent(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/keyed", "k int, o int, x string")
    part = files.key_bucket(["k"], 4)
    first = spark.createDataFrame([(1, 10, "a"), (2, 5, "b"), (2, 7, "c")], "k int, o int, x string")
    upsert(table, first, ["k"], ["o"], part)
    second = spark.createDataFrame([(1, 3, "old"), (3, 1, "new")], "k int, o int, x string")
    upsert(table, second, ["k"], ["o"], part)
    upsert(table, second, ["k"], ["o"], part)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 10, "a"), (2, 7, "c"), (3, 1, "new")]


def test_chunked_offsets_random_shapes(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    shapes = st.tuples(
        st.lists(st.integers(1, 400), min_size=1, max_size=4),   # rows per key
        st.integers(1, 90),                                       # chunk rows
        st.lists(st.integers(1, 120), min_size=1, max_size=3, unique=True),  # offsets
        st.integers(10, 2000))                                    # minutes between rows

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(shapes)
    def check(shape):
        sizes, chunk, offsets, step = shape
        start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
        rows = [(k, start + dt.timedelta(minutes=step * i), float((i * 7919 + k) % 101))
                for k, n in enumerate(sizes) for i in range(n)]
        df = spark.createDataFrame(rows, "k int, t timestamp, v double").repartition(3)
        named = {f"d{n}": n for n in offsets}
        pdf = df.toPandas().sort_values(["k", "t"])
        for name, n in named.items():
            pdf[name] = pdf["v"] - pdf.groupby("k")["v"].shift(n)
        expected = pdf.astype(object).where(pdf.notna(), None)[["k", "t", "v", *named]]
        got = row_offset_differences(df, "k", "t", "v", named, chunk_rows=chunk)
        assert_same_rows(got.select("k", "t", "v", *named), expected)

    check()
