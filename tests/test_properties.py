"""Properties: latest filters are idempotent, keys survive repartitioning, ids stay consecutive."""

from __future__ import annotations

from collections import Counter

from snaplake.operators.latest import latest_batch, latest_per_key
from snaplake.plans import models as M
from tests.support import assert_same_rows, data_dir, spark_rows


def test_latest_filters_are_idempotent(spark):
    q = spark.read.parquet(f"{data_dir('odd')}/quote_history.parquet")
    once = latest_batch(q, "ins_date")
    assert_same_rows(latest_batch(once, "ins_date"), spark_rows(once))
    newest = latest_per_key(q, ["quote_id"], "last_updated")
    assert_same_rows(latest_per_key(newest, ["quote_id"], "last_updated"), spark_rows(newest))


def test_keys_do_not_depend_on_partitioning(spark):
    g = spark.read.parquet(f"{data_dir('odd')}/asset_history.parquet")
    base = M.stage_general(g)
    assert_same_rows(M.stage_general(g.repartition(13, "name")), spark_rows(base))


def test_time_parsing_matches_reference_rule(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    from snaplake.functions.timestamps import parse_instant
    from tests.listing_reference import parse_time

    shaped = st.builds(
        lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}"
                                               f"{frac}{zone}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["", ".1", ".12", ".123", ".1234", "."]),
        st.sampled_from(["Z", "+02:00", "-05:30", "+14:00", "+0200", "", "z", " Z"]))
    texts = st.lists(st.one_of(shaped, st.text(max_size=30)), min_size=1, max_size=200)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
        got = {r.i: r.p for r in df.select("i", parse_instant("t").alias("p")).collect()}
        for i, v in enumerate(values):
            expected = parse_time(v)
            assert got[i] == expected, (v, got[i], expected)

    check()


def test_surrogate_keys_keep_null_positions_apart(spark):
    from snaplake.functions.keys import surrogate_key

    df = spark.createDataFrame([(None, "a"), ("a", None), (None, None)], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key(df, ["x", "y"]).alias("k")).collect()]
    assert len(set(keys)) == 3


def test_results_do_not_depend_on_session_time_zone(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from snaplake.plans import market as K
    from snaplake.plans import snapshots as S

    folder = data_dir("odd")
    jobs = [K.run_daily_close, K.run_hourly_bars, K.run_stale_quotes, M.run_stage_general,
            S.run_normalize_general]

    def as_epoch(df):
        cols = [F.unix_micros(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                for f in df.schema.fields]
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                       for r in df.select(*cols).collect())

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        baseline = [as_epoch(run(spark, folder)) for run in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")  # a half-hour offset
        shifted = [as_epoch(run(spark, folder)) for run in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for run, a, b in zip(jobs, baseline, shifted):
        assert a == b, run.__name__


def test_quote_gap_runs(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from snaplake.plans import quality as Q

    # Made-up listings over six load days: asset 1 lacks quotes on days 2, 3 and 5, asset 2 on
    # day 6 only, asset 3 is always quoted.
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    listed = [(a, d) for a in (1, 2, 3) for d in days]
    missing = {(1, days[1]), (1, days[2]), (1, days[4]), (2, days[5])}
    general = spark.createDataFrame(listed, "id int, ins_date date").withColumn(
        "name", F.lit("x")).withColumn("cmc_rank", F.lit(1))
    quotes = spark.createDataFrame([r for r in listed if r not in missing],
                                   "quote_id int, ins_date date")
    got = sorted(tuple(r) for r in Q.quote_gap_report(general, quotes).collect())
    assert got == [(1, days[1], days[2], 2), (1, days[4], days[4], 1), (2, days[5], days[5], 1)]


def test_utc_days_and_hours_when_clocks_go_back(spark):
    from pyspark.sql import functions as F

    from snaplake.functions import timestamps as TS

    # 05:30 and 06:30 UTC both read 01:30 in New York on that day.
    micros = [1730611800_000000, 1730615400_120000, -1_000]
    df = spark.createDataFrame([(m,) for m in micros], "m bigint").withColumn(
        "t", F.timestamp_micros("m"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in df.select(
            TS.utc_text("t"), TS.utc_date("t").cast("string"),
            F.unix_micros(TS.utc_hour_start("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2024-11-03 05:30:00.000", "2024-11-03", 1730610000_000000),
                   ("2024-11-03 06:30:00.120", "2024-11-03", 1730613600_000000),
                   ("1969-12-31 23:59:59.999", "1969-12-31", -3600_000000)]
