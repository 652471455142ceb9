"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from snaplake.operators.latest import latest_per_key
from snaplake.plans import market as K
from snaplake.plans import models as M
from snaplake.plans import snapshots as S
from tests.support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    return [line for line in plan(df).split("\n") if "FileScan parquet" in line]


def test_price_analytics_read_only_needed_columns(spark):
    df = K.run_daily_close(spark, data_dir("sf0.01"))
    for line in scans(df):
        columns = line.split("[", 1)[1].split("]", 1)[0].split(",")
        assert len(columns) <= 4, line


def test_day_scoped_parsing_pushes_the_date_into_the_scan(spark):
    responses = spark.read.parquet(f"{data_dir('sf0.01')}/listing_responses.parquet")
    docs = S.accepted_documents(responses.where(F.col("ins_date") == F.lit("2025-01-05")
                                                .cast("date")))
    found = scans(docs)
    assert found
    for scan in found:
        pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
        assert "EqualTo(ins_date,2025-01-05)" in pushed, scan


def test_newest_rows_use_a_group_limit_before_the_shuffle(spark):
    history = spark.read.parquet(f"{data_dir('sf0.01')}/quote_history.parquet")
    text = plan(M.newest_price_changes(history))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_the_history_mart_reads_the_quote_history_twice(spark):
    folder = data_dir("sf0.01")
    quotes = spark.read.parquet(f"{folder}/quote_history.parquet")
    mart = M.mart_detail_history(M.run_stage_general(spark, folder), quotes)
    # Once for the prices of all rows, once for the other columns of the newest.
    assert sum("quote_history" in line for line in scans(mart)) == 2


def test_latest_per_key_is_an_aggregate_and_semi_join(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/quote_history.parquet")
    text = plan(latest_per_key(df, ["quote_id"], "last_updated"))
    assert "Window" not in text
    assert "LeftSemi" in text


def test_no_python_in_models_and_market_plans(spark):
    folder = data_dir("sf0.01")
    for run in (M.run_mart_detail_history, M.run_mart_detail, M.run_price_change_series,
                K.run_daily_returns, K.run_hourly_bars, K.run_market_totals_daily,
                S.run_normalize_general):
        text = plan(run(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), run.__name__


def test_latest_load_filter_prunes_lake_partitions(spark, scratch):
    from snaplake.operators.latest import latest_batch
    from snaplake.sources import files

    rows = [(i, f"2024-01-0{d}") for d in (1, 2, 3) for i in range(4)]
    df = spark.createDataFrame(rows, "id int, d string").withColumn("ins_date", F.to_date("d"))
    files.write_partitions(df.drop("d"), f"{scratch}/lake", "ins_date")
    lake = spark.read.parquet(f"{scratch}/lake")
    latest = latest_batch(lake, "ins_date")
    scan = [line for line in scans(latest) if "id#" in line and "PartitionFilters" in line]
    assert any("PartitionFilters: [isnotnull(ins_date" in s and "subquery" in s.lower()
               for s in scan), scan
    assert sorted(r.id for r in latest.collect()) == [0, 1, 2, 3]


def test_nine_lags_share_one_window(spark):
    text = plan(M.run_price_change_series(spark, data_dir("sf0.01")))
    windows = [line for line in text.splitlines() if "Window [" in line]
    # The others number the rows: one within an hour, one that adds up the hours before.
    assert len(windows) == 3 and sum("lag(" in w for w in windows) == 1, text
