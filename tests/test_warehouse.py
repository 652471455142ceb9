"""Writing jobs: raw zone, current batch, lake history, catalog, models, JDBC copy, reruns."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from snaplake.plans import models as M
from snaplake.plans import warehouse as W
from snaplake.sources import files
from snaplake.sources.tables import read_responses
from tests import listing_reference as R
from tests.support import data_dir

HISTORY = {"general": "asset_history", "platform": "platform_history", "quote": "quote_history",
           "statuslog": "status_history"}


def normalized_counts(folder: str, day=None) -> dict:
    """(table, ins_date) -> rows the normalisation yields from the landed responses."""
    counts = Counter()
    for r, doc in R.accepted(R.load(folder)):
        if day is not None and r["ins_date"] != day:
            continue
        n = sum(1 for rec in R.records(doc) if R.is_complete(rec))
        for table in ("general", "platform", "quote"):
            counts[(table, r["ins_date"])] += n
        if R.status_valid(doc.get("status")):
            counts[("statuslog", r["ins_date"])] += 1
    return {k: v for k, v in counts.items() if v}


def history_counts(folder: str) -> Counter:
    counts = Counter()
    for table, name in HISTORY.items():
        for d in pq.read_table(f"{folder}/{name}.parquet", columns=["ins_date"]).column(0).to_pylist():
            counts[(table, d)] += 1
    return counts


def lake_dict(df) -> dict:
    return {(r.table_name, r.ins_date): r.row_count for r in df.collect()}


def test_land_snapshots_rerun_and_day_replacement(spark, scratch):
    folder = data_dir("odd")
    zone = W.run_land_snapshots(spark, folder, out_root=scratch)
    expected = Counter((r["ins_date"], r["source_file"], r["body"])
                       for r in R.counted(R.load(folder)))
    assert Counter(tuple(r) for r in zone.collect()) == expected
    again = W.run_land_snapshots(spark, folder, out_root=scratch)
    assert Counter(tuple(r) for r in again.collect()) == expected
    # Landing one day again with a single new file replaces that whole day only.
    day = max(d for d, _, _ in expected)
    new = spark.createDataFrame(
        [(9, "replacement.json", day, None, '{"made_up": true}')],
        "response_id bigint, source_file string, ins_date date, landed_at timestamp, body string")
    files.land_snapshots(new, f"{scratch}/raw")
    after = Counter(tuple(r) for r in files.read_raw_zone(spark, f"{scratch}/raw").collect())
    kept = Counter({k: v for k, v in expected.items() if k[0] != day})
    assert after == kept + Counter({(day, "replacement.json", '{"made_up": true}'): 1})


def test_transform_snapshot_counts_and_quarantine(spark, scratch):
    folder = data_dir("odd")
    run_date = read_responses(spark, folder).agg(F.max("ins_date")).first()[0]
    got = {r.table_name: r.row_count
           for r in W.run_transform_snapshot(spark, folder, run_date, out_root=scratch).collect()}
    expected = normalized_counts(folder, run_date)
    assert got == {t: expected.get((t, run_date), 0) for t in W.TABLE_ORDER}
    out = f"{scratch}/transform_snapshot"
    assert files.path_exists(spark, f"{out}/quarantine/responses")
    assert spark.read.parquet(f"{out}/current/quote").count() == got["quote"]


def test_append_history_replaces_one_day_and_reruns_cleanly(spark, scratch):
    folder = data_dir("sf0.01")
    run_date = read_responses(spark, folder).agg(F.min("ins_date")).first()[0]
    expected = dict(history_counts(folder))
    for key, n in normalized_counts(folder, run_date).items():
        expected[key] = n
    first = lake_dict(W.run_append_history(spark, folder, run_date, out_root=scratch))
    assert first == expected
    assert lake_dict(W.run_append_history(spark, folder, run_date, out_root=scratch)) == expected


def test_register_lake_tables_sees_every_stored_row(spark, scratch):
    folder = data_dir("sf0.01")
    expected = Counter()
    for (table, _), n in history_counts(folder).items():
        expected[table] += n
    for _ in range(2):
        got = {r.table_name: r.row_count
               for r in W.run_register_lake_tables(spark, folder, out_root=scratch).collect()}
        assert got == dict(expected)


def test_register_follows_a_moved_lake(spark, scratch):
    small, larger = data_dir("sf0.001"), data_dir("sf0.01")
    first = {r.table_name: r.row_count for r in
             W.run_register_lake_tables(spark, small, out_root=f"{scratch}/a").collect()}
    second = {r.table_name: r.row_count for r in
              W.run_register_lake_tables(spark, larger, out_root=f"{scratch}/b").collect()}
    expected = Counter()
    for (table, _), n in history_counts(larger).items():
        expected[table] += n
    assert second == dict(expected) and first != second


def test_refresh_warehouse_replaces_landed_days_and_is_repeatable(spark, scratch):
    folder = data_dir("sf0.01")
    lake = dict(history_counts(folder))
    landed = normalized_counts(folder)
    for day in {d for _, d in landed}:
        for table in W.TABLE_ORDER:
            if (table, day) in landed:
                lake[(table, day)] = landed[(table, day)]
    totals = Counter()
    for (table, _), n in lake.items():
        totals[table] += n
    first = {r.name: r.row_count for r in
             W.run_refresh_warehouse(spark, folder, out_root=scratch).collect()}
    assert {t: first[t] for t in W.TABLE_ORDER} == dict(totals)
    assert set(first) == set(W.TABLE_ORDER + W.STAGING_MODELS + W.FACT_MODELS + W.MART_MODELS
                             + ["det_info_history"])
    second = {r.name: r.row_count for r in
              W.run_refresh_warehouse(spark, folder, out_root=scratch).collect()}
    assert first == second


def test_staging_views_are_counted_by_their_fact_tables(spark):
    for fact, rows in zip(W.FACT_MODELS, (3, 0, 5, 1), strict=True):
        spark.range(rows).createOrReplaceTempView(fact)
    # Views of these names that can't be read show that none is.
    views = [f"nowhere.{view}" for view in W.STAGING_MODELS]
    got = W.row_counts(spark, views + W.FACT_MODELS)
    for fact in W.FACT_MODELS:
        spark.catalog.dropTempView(fact)
    assert list(got.items()) == list(zip(W.STAGING_MODELS + W.FACT_MODELS, (3, 0, 5, 1) * 2, strict=True))


def test_build_models_counts_match_model_functions(spark, scratch):
    folder = data_dir("sf0.01")
    got = {r.model: r.row_count for r in W.run_build_models(spark, folder, out_root=scratch).collect()}
    assert got["general_data"] == M.run_stage_general(spark, folder).count()
    assert got["quotes_data_h"] == M.run_fact_quote(spark, folder).count()
    assert got["nominal_info"] == M.run_mart_nominal(spark, folder).count()
    assert got["det_info"] == M.run_mart_detail(spark, folder).count()
    assert spark.catalog.getTable("facts.gen_data_h").tableType == "EXTERNAL"


def test_relational_copy_continues_serial_ids(spark):
    folder = data_dir("sf0.01")
    url = f"jdbc:derby:memory:copy_{uuid.uuid4().hex[:8]};create=true"
    first = {r.table_name: r for r in W.run_load_relational_copy(spark, folder, url=url).collect()}
    second = {r.table_name: r for r in W.run_load_relational_copy(spark, folder, url=url).collect()}
    props = {"driver": W.DERBY_DRIVER}
    for table in W.TABLE_ORDER:
        a, b = first[table], second[table]
        assert a.appended_rows == b.appended_rows
        if a.appended_rows:
            assert (a.first_row_id, a.last_row_id) == (1, a.appended_rows)
            assert (b.first_row_id, b.last_row_id) == (a.appended_rows + 1, 2 * a.appended_rows)
        stored = spark.read.jdbc(url, f"listing_{table}", properties=props)
        ids = sorted(r[0] for r in stored.select("row_id").collect())
        assert ids == list(range(1, 2 * a.appended_rows + 1))


def test_a_day_landed_again_without_faults_leaves_quarantine(spark, scratch):
    schema = ("response_id bigint, source_file string, ins_date date, landed_at timestamp, "
              "body string")
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 6)
    # Responses made up for the test.
    good = '{"status": {"timestamp": "2024-01-01T00:00:00Z", "credit_count": 1, "total_count": 0}}'
    for body, expected in (("{broken", 1), (good, 0)):
        landed = spark.createDataFrame([(1, "a.json", day, at, body)], schema)
        W.transform_snapshot(spark, landed, day, scratch)
        assert files.read_days(spark, f"{scratch}/quarantine/responses").count() == expected


def test_a_file_landed_for_two_days_counts_once(spark, scratch):
    schema = ("response_id bigint, source_file string, ins_date date, landed_at timestamp, "
              "body string")
    rows = [(i, "a.json", dt.date(2024, 1, i), dt.datetime(2024, 1, i), "{}") for i in (1, 2)]
    files.land_snapshots(spark.createDataFrame(rows, schema), f"{scratch}/raw")
    assert [r.ins_date for r in files.read_raw_zone(spark, f"{scratch}/raw").collect()] == [
        dt.date(2024, 1, 2)]


def test_clean_history_drops_a_quote_that_moved_to_a_later_load(spark, scratch):
    from snaplake.schemas import QUOTE_COLUMNS, QUOTE_SCHEMA

    base = {c: None for c in QUOTE_COLUMNS}
    for load in (1, 2):
        row = {**base, "quote_id": 1, "price": 1.0, "last_updated": dt.datetime(2024, 1, 1),
               "ins_date": dt.date(2024, 1, load)}
        spark.createDataFrame([tuple(row[c] for c in QUOTE_COLUMNS)], QUOTE_SCHEMA).write.mode(
            "append").parquet(f"{scratch}/in/quote_history.parquet")
        got = W.run_deduplicate_quote_history(spark, f"{scratch}/in", out_root=f"{scratch}/out")
        assert [r.ins_date.day for r in got.collect()] == [load]


def test_models_are_published_and_replaced(spark):
    folder = data_dir("sf0.001")
    for run, name in ((M.run_stage_quote, "quote_data"), (M.run_fact_quote, "facts.quotes_data_h"),
                      (M.run_mart_nominal, "marts.nominal_info")):
        expected = run(spark, folder).count()
        run(spark, folder)
        assert spark.table(name).count() == expected


def test_dimension_takes_up_later_loads(spark, scratch):
    schema = ("id int, name string, symbol string, platform_id int, last_updated timestamp, "
              "ins_date date")
    # Assets made up for the test: 1 is renamed, 2 vanishes, 3 appears.
    loads = [[(1, "A"), (2, "B")], [(1, "A"), (2, "B")], [(1, "AA"), (3, "C")]]
    for day, assets in enumerate(loads, 1):
        rows = [(i, n, n, None, None, dt.date(2024, 1, day)) for i, n in assets]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(
            f"{scratch}/in/asset_history.parquet")
        if day == 1:
            continue
        for _ in range(2):
            got = {r.id: (r.name, r.action) for r in W.run_asset_dimension_upsert(
                spark, f"{scratch}/in", out_root=f"{scratch}/out").collect()}
    assert got == {1: ("AA", "update"), 2: ("B", "absent"), 3: ("C", "insert")}
