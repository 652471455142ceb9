"""A hand-sized four-day listing run end to end, with known answers.

All assets, prices and responses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from snaplake.plans import models as M
from snaplake.plans import quality as Q
from snaplake.plans import snapshots as S
from snaplake.plans.warehouse import base_tables

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
ALPHA_HOST = {"id": 1, "name": "Alpha", "symbol": "ALP", "slug": "alpha"}
ASSETS = {
    1: ("Alpha", "ALP", None, [100, 110, 105, 120]),
    2: ("Beta", "BET", "0xb", [10, "absent", 12, 15]),
    3: ("Gamma", "GAM", "0xc", [1, 2, None, 4]),
    4: ("Delta", "DEL", None, [50, 55, "absent", "absent"]),
    5: ("Epsilon", "EPS", None, ["absent", "absent", "absent", 7]),
}
RUN_DATE = dt.date(2024, 1, 4)
RUN_TS = dt.datetime(2024, 1, 4, 6, 0, tzinfo=dt.timezone.utc)


def _document(day_index: int) -> str:
    day = DAYS[day_index]
    data = []
    for asset_id, (name, symbol, token, prices) in ASSETS.items():
        price = prices[day_index]
        if price == "absent":
            continue
        time = f"{day}T00:00:00.120Z" if (asset_id == 2 and day_index == 3) else f"{day}T00:00:00.000Z"
        platform = None if token is None else {**ALPHA_HOST, "token_address": token}
        data.append({
            "id": asset_id, "name": name, "symbol": symbol, "slug": name.lower(),
            "num_market_pairs": 10 * asset_id, "date_added": "2020-06-01T00:00:00.000Z",
            "tags": ["token", "test"], "max_supply": 90000000000,
            "circulating_supply": 50000000000, "total_supply": 60000000000.5,
            "infinite_supply": False, "cmc_rank": asset_id, "last_updated": time,
            "platform": platform,
            "quote": {"USD": {"price": price, "volume_24h": 300.0, "volume_change_24h": -2.5,
                              "percent_change_1h": 0.25, "last_updated": time}},
        })
    status = {"timestamp": f"{day}T00:05:00.000Z", "error_message": None, "elapsed": 10,
              "credit_count": 1, "notice": None, "total_count": 5}
    return json.dumps({"status": status, "data": data}, indent=2)


def _responses(spark, repeat_last_day: bool = False):
    rows = []
    for i, day in enumerate(DAYS):
        landed = dt.datetime.fromisoformat(f"{day}T01:00:00+00:00")
        rows.append((1000 + i, f"listing_{day}_000001.json", dt.date.fromisoformat(day), landed,
                     _document(i)))
    if repeat_last_day:
        # The last day's records land a second time under another file name.
        rows.append((2000, "listing_2024-01-04_000002.json", RUN_DATE,
                     dt.datetime(2024, 1, 4, 2, tzinfo=dt.timezone.utc), _document(3)))
    return spark.createDataFrame(
        rows, "response_id bigint, source_file string, ins_date date, landed_at timestamp, "
              "body string")


@pytest.fixture(scope="module")
def tables(spark):
    return base_tables(S.accepted_documents(_responses(spark)))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_base_table_sizes(tables):
    assert {n: df.count() for n, df in tables.items()} == {
        "general": 14, "platform": 14, "quote": 14, "statuslog": 4}


def test_staging_keeps_latest_load(tables):
    staged = M.stage_general(tables["general"])
    assert sorted(r.gen_id for r in staged.collect()) == [1, 2, 3, 5]
    assert M.stage_status(tables["statuslog"]).count() == 1
    latest_any = M.latest_quote_per_asset(tables["quote"])
    assert sorted(r.quote_id for r in latest_any.collect()) == [1, 2, 3, 4, 5]


def test_key_vectors(tables):
    g = {r.gen_id: r.gen_key for r in M.stage_general(tables["general"]).collect()}
    assert g[1] == md5("1-Alpha-2024-01-04 00:00:00.000") == "e4b3a7ba9c276474286c94974a9a5065"
    q = {r.quote_id: r.quote_key for r in M.stage_quote(tables["quote"]).collect()}
    assert q[1] == "c253aaaae2527a710817e5046cfadaf3"
    assert q[2] == md5("2-2024-01-04 00:00:00.120") == "dd2e326f752ee358bf93873f8b20a947"
    p = {r.platform_key for r in M.stage_platform(tables["platform"]).collect()}
    assert "b56761cea32fa7fe1ce018d8169744bd" in p
    assert "96b1708c162748431fb57b4b2718042b" in p
    s = M.stage_status(tables["statuslog"]).first()
    assert s.statuslog_key == "4ec3627ae05c07b7bc336a523aab31a9"


def test_marts(tables):
    fg = M.fact_general(tables["general"], RUN_TS)
    fq = M.fact_quote(tables["quote"], RUN_TS)
    assert M.mart_nominal(fg, fq).count() == 4
    detail = M.mart_detail(fg, fq).collect()
    assert len(detail) == 4
    for row in detail:
        assert all(row[c] is None for c in M.PRICE_CHANGE_COLUMNS)
    history = {r.gen_id: (r.price_change_1d, r.price_change_3d)
               for r in M.mart_detail_history(fg, tables["quote"]).collect()}
    assert history == {1: (15.0, 20.0), 2: (3.0, None), 3: (None, 3.0), 5: (None, None)}


def test_quality_report_flags_platform_grain(spark, tables):
    staged = {
        "general_data": M.stage_general(tables["general"]),
        "platform_data": M.stage_platform(tables["platform"]),
        "quote_data": M.stage_quote(tables["quote"]),
        "statuslog_data": M.stage_status(tables["statuslog"]),
    }
    frames = {**staged, **{Q.FACT_OF[m]: M.stamp_fact_time(df, RUN_TS) for m, df in staged.items()}}
    report = Q.quality_report(frames, RUN_DATE).collect()
    assert len(report) == 40
    failed = {(r.table_name, r.column_name, r.check): r.failures for r in report if not r.passed}
    assert failed == {("platform_data", "platform_key", "unique"): 2,
                      ("pltf_data_h", "platform_key", "unique"): 2,
                      ("pltf_data_h", "platform_id", "not_null"): 2}


def test_repeated_last_day_multiplies_marts(spark):
    tables = base_tables(S.accepted_documents(_responses(spark, repeat_last_day=True)))
    fg = M.fact_general(tables["general"], RUN_TS)
    fq = M.fact_quote(tables["quote"], RUN_TS)
    assert M.mart_nominal(fg, fq).count() == 16
    detail = M.mart_detail(fg, fq)
    assert detail.count() == 16
    assert detail.where(F.col("price_change_1d") == 0).count() == 12
