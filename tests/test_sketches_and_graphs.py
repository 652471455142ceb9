"""Approximate aggregates within their error bounds, hosting chains, EWMA and clustering."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from snaplake.plans import dimensions as D
from snaplake.plans import market as K
from tests.support import data_dir

SCALES = ["sf0.01", "odd"]


def _depth_brute(hosts: dict) -> dict:
    out = {}
    for node in hosts:
        seen, cur, depth = set(), node, 0
        while True:
            if cur in seen:
                out[node] = (None, None)
                break
            seen.add(cur)
            host = hosts.get(cur) if cur in hosts else None
            if cur not in hosts:  # a host outside the load is a root
                out[node] = (cur, depth)
                break
            if host is None:
                out[node] = (cur, depth)
                break
            cur, depth = host, depth + 1
    return out


def test_hosting_depth_chains_and_cycles(spark):
    # A made-up listing: chain 5->4->3->2->1, a host outside the load (99), a 2-cycle and a tail
    # into it, and a self-hosted asset.
    hosts = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 99, 7: 8, 8: 7, 9: 7, 10: 10, 11: 5}
    rows = [(i, f"a{i}", f"S{i}", f"s{i}", h, 1) for i, h in hosts.items()]
    df = (spark.createDataFrame(rows, "id int, name string, symbol string, slug string, "
                                      "platform_id int, cmc_rank int")
          .withColumn("ins_date", F.lit("2024-01-01").cast("date"))
          .withColumn("last_updated", F.lit(None).cast("timestamp")))
    got = {r.id: (r.root_id, r.depth) for r in D.platform_hosting_depth(df).collect()}
    assert got == _depth_brute(hosts)
    assert got[11] == (1, 5) and got[6] == (99, 1) and got[9] == (None, None)


@pytest.mark.parametrize("scale", SCALES)
def test_hosting_depth_on_tables(spark, scale):
    g = spark.read.parquet(f"{data_dir(scale)}/asset_history.parquet")
    latest = g.where(F.col("ins_date") == g.agg(F.max("ins_date")).first()[0]).toPandas()
    latest["__null"] = latest["last_updated"].isna()
    latest["__pnull"] = latest["platform_id"].isna()
    latest = latest.sort_values(["id", "__null", "last_updated", "__pnull", "platform_id"],
                                ascending=[True, True, False, True, True])
    first = latest.groupby("id").head(1)
    hosts = {int(r.id): (None if pd.isna(r.platform_id) else int(r.platform_id))
             for r in first.itertuples()}
    got = {r.id: (r.root_id, r.depth) for r in D.run_platform_hosting_depth(
        spark, data_dir(scale)).collect()}
    assert got == _depth_brute(hosts)


@pytest.mark.parametrize("scale", SCALES)
def test_ewma_matches_recursion(spark, scale):
    folder = data_dir(scale)
    got = K.run_ewma_price(spark, folder).toPandas().sort_values(["quote_id", "day"])
    alpha = 2 / 21
    for _, group in got.groupby("quote_id"):
        prev = None
        for close, ewma in zip(group["close"], group["ewma"]):
            expected = close if prev is None else alpha * close + (1 - alpha) * prev
            assert math.isclose(ewma, expected, rel_tol=1e-9, abs_tol=1e-12)
            prev = expected
