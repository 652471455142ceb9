"""Parsing and normalisation of landed responses against a brute-force Python reading."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from snaplake.plans import snapshots as S
from snaplake.plans import warehouse as W
from snaplake.schemas import GENERAL_COLUMNS, PLATFORM_COLUMNS, QUOTE_COLUMNS, STATUS_COLUMNS
from tests import listing_reference as R
from tests.support import assert_same_rows, data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def frame(rows, columns) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns, dtype=object)


@pytest.mark.parametrize("scale", SCALES)
def test_read_snapshots(spark, scale):
    folder = data_dir(scale)
    rows = []
    for r, doc in R.accepted(R.load(folder)):
        s = doc.get("status") or {}
        rows.append((r["response_id"], r["source_file"], r["ins_date"],
                     R.parse_time(s.get("timestamp")), s.get("error_message"),
                     R._int(s.get("elapsed")), R._int(s.get("credit_count")), s.get("notice"),
                     R._int(s.get("total_count")), len(R.records(doc))))
    cols = ["response_id", "source_file", "ins_date", "status_timestamp", "error_message",
            "elapsed", "credit_count", "notice", "total_count", "n_records"]
    assert_same_rows(S.run_read_snapshots(spark, folder), frame(rows, cols))


@pytest.mark.parametrize("scale", SCALES)
def test_normalized_tables(spark, scale):
    folder = data_dir(scale)
    general, platform, quote, status = [], [], [], []
    for r, doc in R.accepted(R.load(folder)):
        for rec in R.records(doc):
            if R.is_complete(rec):
                general.append(R.general_row(rec, r["ins_date"]))
                platform.append(R.platform_row(rec, r["ins_date"]))
                quote.append(R.quote_row(rec, r["ins_date"]))
        st = doc.get("status")
        if R.status_valid(st):
            status.append((R._int(st["credit_count"]), R._int(st.get("elapsed")),
                           st.get("error_message"), st.get("notice"),
                           R.parse_time(st["timestamp"]), R._int(st["total_count"]),
                           r["ins_date"]))
    assert_same_rows(S.run_normalize_general(spark, folder), frame(general, GENERAL_COLUMNS))
    assert_same_rows(S.run_normalize_platform(spark, folder), frame(platform, PLATFORM_COLUMNS))
    assert_same_rows(S.run_normalize_quote(spark, folder), frame(quote, QUOTE_COLUMNS))
    assert_same_rows(S.run_normalize_status(spark, folder), frame(status, STATUS_COLUMNS))


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_required_fields(spark, scale):
    folder = data_dir(scale)
    rows = R.load(folder)
    kept = {id(r) for r in R.counted(rows)}
    issues = []
    for r in rows:
        doc = R.parse_body(r["body"])
        if id(r) not in kept:
            issue = "duplicate"
        elif doc is None:
            issue = "unparseable"
        elif not R.status_valid(doc.get("status")):
            issue = "bad_status"
        else:
            continue
        issues.append((r["response_id"], r["source_file"], r["ins_date"], issue))
    assert_same_rows(W.run_quarantine_bad_responses(spark, folder),
                     frame(issues, ["response_id", "source_file", "ins_date", "issue"]))
    missing = []
    for r, doc in R.accepted(rows):
        for i, rec in enumerate(R.records(doc)):
            names = [f for f in ("id", "name", "slug", "symbol") if rec.get(f) is None]
            if names:
                missing.append((r["response_id"], r["ins_date"], i, R._int(rec.get("id")),
                                ",".join(names)))
    assert_same_rows(W.run_validate_required_fields(spark, folder), frame(
        missing, ["response_id", "ins_date", "record_index", "id", "missing_fields"]))


@pytest.mark.parametrize("scale", SCALES)
def test_time_failures_coverage_and_head(spark, scale):
    folder = data_dir(scale)
    failures, coverage, heads = [], {}, []
    for r, doc in R.accepted(R.load(folder)):
        ts = (doc.get("status") or {}).get("timestamp")
        if isinstance(ts, str) and R.parse_time(ts) is None:
            failures.append((r["response_id"], None, "status.timestamp", ts))
        recs = R.records(doc)
        for i, rec in enumerate(recs):
            usd = ((rec.get("quote") or {}).get("USD") or {}).get("last_updated")
            for field, text in (("date_added", rec.get("date_added")),
                                ("last_updated", rec.get("last_updated")),
                                ("quote.USD.last_updated", usd)):
                if isinstance(text, str) and R.parse_time(text) is None:
                    failures.append((r["response_id"], i, field, text))
            if R.is_complete(rec):
                c = coverage.setdefault(r["ins_date"], [0, 0, 0, 0])
                keys = list((rec.get("quote") or {}).keys())
                c[0] += 1
                c[1 if "USD" in keys else (2 if keys else 3)] += 1
        h = recs[0] if recs else {}
        usd = (h.get("quote") or {}).get("USD") or {}
        heads.append((r["response_id"], r["ins_date"], R._int(h.get("id")), h.get("name"),
                      h.get("symbol"), h.get("slug"), R._int(h.get("num_market_pairs")),
                      h.get("date_added"), h.get("tags"), R._text(h.get("max_supply")),
                      R._float(h.get("circulating_supply")), R._float(h.get("total_supply")),
                      h.get("infinite_supply"), R._int((h.get("platform") or {}).get("id")),
                      R._int(h.get("cmc_rank")),
                      R._float(h.get("self_reported_circulating_supply")),
                      R._float(h.get("self_reported_market_cap")), R._text(h.get("tvl_ratio")),
                      h.get("last_updated"), R._float(usd.get("price")),
                      R._float(usd.get("volume_24h")), R._float(usd.get("market_cap")),
                      usd.get("last_updated")))
    assert_same_rows(S.run_timestamp_parse_failures(spark, folder),
                     frame(failures, ["response_id", "record_index", "field", "raw_text"]))
    assert_same_rows(S.run_currency_coverage(spark, folder), frame(
        [(d, *v) for d, v in coverage.items()],
        ["ins_date", "records", "with_usd", "other_only", "no_quote"]))
    head_cols = S.run_snapshot_head(spark, folder).columns
    assert_same_rows(S.run_snapshot_head(spark, folder), frame(heads, head_cols))


def test_reading_snapshot_files(spark, scratch):
    # Documents made up for the test: one pretty-printed, one compact, with whole-number supplies
    # and a NULL platform.
    doc = {"status": {"timestamp": "2024-01-04T00:05:00.000Z", "credit_count": 1,
                      "total_count": 1},
           "data": [{"id": 7, "name": "Made", "symbol": "MD", "slug": "made",
                     "max_supply": 21000000, "circulating_supply": 10000000000,
                     "platform": None, "quote": {"USD": {"price": 1.5}}}]}
    with open(f"{scratch}/crypto_data_2024-01-04.json", "w") as fh:
        fh.write(json.dumps(doc, indent=2))
    with open(f"{scratch}/crypto_data_2024-01-05.json", "w") as fh:
        fh.write(json.dumps(doc))
    rows = S.read_snapshot_files(spark, scratch).orderBy("ins_date").collect()
    assert [(str(r.ins_date), r.source_file) for r in rows] == [
        (f"2024-01-0{d}", f"crypto_data_2024-01-0{d}.json") for d in (4, 5)]
    general = S.normalize_general(S.accepted_from_classified(S.read_snapshot_files(spark, scratch)))
    got = general.select("max_supply", "circulating_supply", "platform_id").distinct().collect()
    assert [tuple(r) for r in got] == [("21000000", 1e10, None)]


def test_a_broken_file_is_quarantined_and_a_bad_field_costs_no_page(spark, scratch):
    # Documents made up for the test, three of them as lines of one dated folder.
    doc = {"status": {"timestamp": "2024-01-04T00:05:00Z", "credit_count": 1, "total_count": 1},
           "data": [{"id": 7, "name": "Made", "symbol": "MD", "slug": "made", "cmc_rank": "first"}]}
    os.makedirs(f"{scratch}/ins_date=2024-01-06")
    with open(f"{scratch}/ins_date=2024-01-06/part-0", "w") as fh:
        fh.write("\n".join([json.dumps(doc), json.dumps(doc), json.dumps(doc)[:40]]))
    classified = S.read_snapshot_files(spark, scratch, multiline=False)
    general = S.normalize_general(S.accepted_from_classified(classified)).collect()
    assert [(r.id, r.cmc_rank, str(r.ins_date)) for r in general] == [(7, None, "2024-01-06")] * 2
    assert [(r.issue, str(r.ins_date)) for r in S.quarantine_from_classified(classified).collect()] == [
        ("unparseable", "2024-01-06")]


# Bodies made up for the test, and whether each is one complete JSON object.
BODIES = [
    ('{"status": {"elapsed": 12}, "data": []}', True),
    ('\n\t{"status": {"elapsed": 12}}\r\n', True),
    ('{\n  "status": {"elapsed": 12.5}\n}', True),
    ('{"status": {"elapsed": "soon"}, "data": [{"id": 1, "cmc_rank": "5"}]}', True),
    ('{"status": {}, "data": [{"id": 3000000000}, {"id": 2}]}', True),
    ("{}", True),
    ('{"status": {"elapsed": 12}', False),
    ('{"status": 1} {"status": 2}', False),
    ('{"status": {"elapsed": 12}} trailing}', False),
    ("{'status': {'elapsed': 12}}", False),
    ("[1]", False), ("12", False), ("null", False), ("", False), (None, False),
]


def test_only_complete_objects_are_accepted_whatever_they_hold(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, body string")
    got = {r.i: r.ok for r in df.select(
        "i", S.is_complete_object(F.col("body")).alias("ok")).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(BODIES)}


def test_a_cut_body_is_never_complete(spark):
    body = BODIES[3][0]
    df = spark.createDataFrame([(body[:i],) for i in range(len(body))], "body string")
    assert df.where(S.is_complete_object(F.col("body"))).count() == 0


def test_a_bad_value_costs_neither_its_record_nor_its_page(spark):
    df = spark.createDataFrame([(BODIES[4][0],), (BODIES[3][0],)], "body string")
    ids = [[r.id for r in row.e.data] for row in df.select(
        S.parse_envelope(F.col("body")).alias("e")).collect()]
    assert ids == [[None, 2], [1]]
