"""The daily flow end to end: landed responses -> base tables -> lake -> staging, facts, marts.

Every job takes its clock (``run_date``, ``run_ts``) and its locations as arguments, raises on
failure instead of publishing stale outputs, and can be rerun: partitioned writes replace only the
days they carry, rebuilt tables are overwritten.

Locations under an output root::

    raw/                        raw zone, by ins_date
    current/<table>/            current batch of each base table
    quarantine/responses/       responses not loaded in full (with raw body)
    quarantine/records/         records lacking a required field
    lake/<table>/ins_date=.../  accumulated history
    warehouse/{lake,staging,facts,marts}.db  catalog namespaces
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.nested import conform_schema
from snaplake.plans import models as M
from snaplake.plans import snapshots as S
from snaplake.plans.dimensions import (
    DIMENSION_SCHEMA,
    asset_versions,
    current_state,
    load_rows,
    merge_load,
)
from snaplake.plans.quotes import quote_series
from snaplake.plans.staging_views import publish_staging_views
from snaplake.schemas import BASE_TABLES, QUOTE_COLUMNS
from snaplake.session import output_root
from snaplake.sources import catalog
from snaplake.sources import files
from snaplake.sources import jdbc
from snaplake.sources.tables import read_history, read_responses
from snaplake.sources.versioned import VersionedTable, label

TABLE_ORDER = ["general", "platform", "quote", "statuslog"]
STAGING_MODELS = ["general_data", "platform_data", "quote_data", "statuslog_data"]
FACT_MODELS = ["gen_data_h", "pltf_data_h", "quotes_data_h", "stlog_data_h"]
MART_MODELS = ["nominal_info", "det_info"]
DIMENSION_BUCKETS = 64


# Columns that must never be NULL in a written base table.
REQUIRED_COLUMNS = {
    "general": ["id", "name", "symbol", "slug", "ins_date"],
    "platform": ["ins_date"],
    "quote": ["quote_id", "ins_date"],
    "statuslog": ["credit_count", "timestamp", "total_count", "ins_date"],
}


def base_tables(docs: DataFrame, currency: str = S.DEFAULT_CURRENCY) -> dict[str, DataFrame]:
    """The four normalized tables from accepted documents, bound to their schemas by name.

    Invalid records and statuses are filtered out before this point, so a required NULL here
    means a defect and fails the job rather than loading a bad row.
    """
    tables = {
        "general": S.normalize_general(docs),
        "platform": S.normalize_platform(docs),
        "quote": S.normalize_quote(docs, currency),
        "statuslog": S.normalize_status(docs),
    }
    return {name: conform_schema(df, BASE_TABLES[name][0], REQUIRED_COLUMNS[name])
            for name, df in tables.items()}


def write_quarantine(classified: DataFrame, docs: DataFrame, root: str) -> None:
    """Keep bad responses (with their raw body) and invalid records apart from loaded tables.

    Every processed day is replaced: one that landed again without faults has none left.
    """
    files.replace_days(S.quarantine_from_classified(classified, keep_body=True), classified,
                       f"{root}/quarantine/responses")
    files.replace_days(S.validate_required_fields(docs), classified,
                       f"{root}/quarantine/records")


def parse_once(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify (and parse) every landed response once; return it persisted with the accepted
    documents derived from it, so loading and quarantine share one parse."""
    classified = S.classify_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    return classified, S.accepted_from_classified(classified)


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name: str = "table_name",
            count: str = "row_count") -> DataFrame:
    return spark.createDataFrame(rows, f"{name} string, {count} bigint")


def transform_snapshot(spark: SparkSession, responses: DataFrame, run_date, out: str,
                       currency: str = S.DEFAULT_CURRENCY) -> DataFrame:
    """Parse one listing day, write the four base tables as the current batch, quarantine the
    rest, and return (table_name, row_count) for the four tables."""
    day = responses.where(F.col("ins_date") == F.lit(run_date))
    classified, docs = parse_once(day)
    try:
        write_quarantine(classified, docs, out)
        counts = []
        for name, df in base_tables(docs, currency).items():
            path = f"{out}/current/{name}"
            files.write_batch(df, path)
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        classified.unpersist()
    return _counts(spark, counts)


def default_landing_date(responses: DataFrame):
    """The newest listing day in the landing table."""
    return responses.agg(F.max("ins_date")).first()[0]


def seed_lake(spark: SparkSession, root: str, lake: str) -> None:
    """Lay the flat history tables out as the partitioned lake, once."""
    files.bootstrap_lake(spark, lake, {t: read_history(spark, root, t) for t in TABLE_ORDER})


def append_history(spark: SparkSession, responses: DataFrame, lake: str, run_date,
                   currency: str = S.DEFAULT_CURRENCY) -> None:
    """Replace the lake partitions of ``run_date`` by the day's normalized rows, table by table;
    a table without rows for the day is left unchanged."""
    day = responses.where(F.col("ins_date") == F.lit(run_date))
    docs = S.accepted_documents(day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in base_tables(docs, currency).items():
            files.append_history(df, lake, name)
    finally:
        docs.unpersist()


def declare_lake_tables(spark: SparkSession, lake: str, namespace: str, location: str | None) -> None:
    catalog.create_namespace(spark, namespace, location)
    for name in TABLE_ORDER:
        catalog.register_external(spark, f"{namespace}.{name}", BASE_TABLES[name][0], f"{lake}/{name}",
                                  ["ins_date"])


def register_lake_tables(spark: SparkSession, lake: str, namespace: str = "lake",
                         location: str | None = None) -> DataFrame:
    """Create the namespace and declare the four lake tables; return rows read through each."""
    declare_lake_tables(spark, lake, namespace, location)
    return _counts(spark, [(t, spark.table(f"{namespace}.{t}").count()) for t in TABLE_ORDER])


def publish_models(spark: SparkSession, views: list[str], quotes: DataFrame, warehouse: str,
                   run_ts: dt.datetime, with_history_mart: bool) -> list[str]:
    """Rebuild fact tables and marts from the four staging views; returns the names of all of them."""
    catalog.create_namespace(spark, "facts", f"{warehouse}/facts.db")
    catalog.create_namespace(spark, "marts", f"{warehouse}/marts.db")
    for view, fact in zip(views, FACT_MODELS, strict=True):
        catalog.publish_table(M.stamp_fact_time(spark.table(view), run_ts), f"facts.{fact}",
                              f"{warehouse}/facts/{fact}")
    fg, fq = spark.table("facts.gen_data_h"), spark.table("facts.quotes_data_h")
    catalog.publish_table(M.mart_nominal(fg, fq), "marts.nominal_info",
                          f"{warehouse}/marts/nominal_info")
    catalog.publish_table(M.mart_detail(fg, fq), "marts.det_info", f"{warehouse}/marts/det_info")
    names = views + [f"facts.{f}" for f in FACT_MODELS] + [f"marts.{m}" for m in MART_MODELS]
    if with_history_mart:
        catalog.publish_table(M.mart_detail_history(fg, quotes), "marts.det_info_history",
                              f"{warehouse}/marts/det_info_history")
        names.append("marts.det_info_history")
    return names


def row_counts(spark: SparkSession, names: list[str]) -> dict[str, int]:
    """Rows of each published table and view, by its name without the namespace.

    A fact table is its staging view stamped with a time, so a view that was just built into one has as
    many rows, and its query over the whole history isn't run again.
    """
    built = dict(zip(STAGING_MODELS, FACT_MODELS, strict=True))
    short = {name.split(".")[-1]: name for name in names}
    counts = {s: spark.table(name).count() for s, name in short.items() if s not in built}
    return {s: counts[built.get(s, s)] for s in short}


def build_models(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str,
                 run_ts: dt.datetime, with_history_mart: bool = False) -> dict[str, int]:
    """Publish staging views, rebuild fact tables and marts in their namespaces; return counts.

    ``tables`` can be any DataFrames, so the staging views last as long as the session.
    """
    staged = {
        "general_data": M.stage_general(tables["general"]),
        "platform_data": M.stage_platform(tables["platform"]),
        "quote_data": M.stage_quote(tables["quote"]),
        "statuslog_data": M.stage_status(tables["statuslog"]),
    }
    for name, df in staged.items():
        catalog.publish_view(df, name)
    names = publish_models(spark, STAGING_MODELS, tables["quote"], warehouse, run_ts, with_history_mart)
    return row_counts(spark, names)


def publish_warehouse(spark: SparkSession, lake: str, warehouse: str,
                      run_ts: dt.datetime | None = None) -> list[str]:
    """Declare the lake's tables and build all models over them, for any session to read.

    Returns the fifteen names: lake tables, staging views, facts and marts. ``run_ts`` defaults to the
    start of the newest load's day.
    """
    declare_lake_tables(spark, lake, "lake", f"{warehouse}/lake.db")
    quotes = spark.table("lake.quote")
    if run_ts is None:
        newest = spark.table("lake.general").agg(F.max("ins_date")).first()[0]
        run_ts = M.default_run_ts(newest or dt.date.today())
    views = publish_staging_views(spark, "lake", "staging", f"{warehouse}/staging.db")
    models = publish_models(spark, list(views.values()), quotes, warehouse, run_ts, True)
    return [f"lake.{t}" for t in TABLE_ORDER] + models


def refresh_lake(spark: SparkSession, responses: DataFrame, lake: str, out: str,
                 currency: str = S.DEFAULT_CURRENCY) -> None:
    """Load every landed day into the lake: each day with accepted documents replaces its
    partitions table by table, from all of that day's documents."""
    classified, docs = parse_once(responses)
    try:
        write_quarantine(classified, docs, out)
        for name, df in base_tables(docs, currency).items():
            files.append_history(df, lake, name)
    finally:
        classified.unpersist()


def fill_lake(spark: SparkSession, snapshots: str, lake: str, out: str,
              currency: str = S.DEFAULT_CURRENCY) -> None:
    """Fill a new lake from snapshot files (JSON Lines); an older lake in that place is replaced."""
    classified = S.read_snapshot_files(spark, snapshots, multiline=False).persist(
        StorageLevel.MEMORY_AND_DISK)
    docs = S.accepted_from_classified(classified)
    try:
        write_quarantine(classified, docs, out)
        for name, df in base_tables(docs, currency).items():
            files.rebuild_partitions(df, f"{lake}/{name}", "ins_date")
    finally:
        classified.unpersist()


# --------------------------------------------------------------------------------------------
# Jobs over a table folder
# --------------------------------------------------------------------------------------------

def run_land_snapshots(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land every response of ``root`` in the raw zone and return the zone's rows."""
    out = output_root(spark, root, out_root)
    files.land_snapshots(read_responses(spark, root), f"{out}/raw")
    return files.read_raw_zone(spark, f"{out}/raw")


def run_transform_snapshot(spark: SparkSession, root: str, run_date=None,
                           out_root: str | None = None) -> DataFrame:
    responses = read_responses(spark, root)
    run_date = run_date or default_landing_date(responses)
    out = f"{output_root(spark, root, out_root)}/transform_snapshot"
    return transform_snapshot(spark, responses, run_date, out)


def run_quarantine_bad_responses(spark: SparkSession, root: str,
                                 out_root: str | None = None) -> DataFrame:
    """Write every landed response that isn't loaded in full, with its body; return the list."""
    path = f"{output_root(spark, root, out_root)}/bad_responses"
    responses = read_responses(spark, root)
    files.replace_days(S.quarantine_bad_responses(responses, keep_body=True), responses, path)
    return files.read_days(spark, path).select("response_id", "source_file", "ins_date", "issue")


def run_validate_required_fields(spark: SparkSession, root: str,
                                 out_root: str | None = None) -> DataFrame:
    """Write the records that lack a required field apart from the loaded tables; return them."""
    path = f"{output_root(spark, root, out_root)}/bad_records"
    responses = read_responses(spark, root)
    files.replace_days(S.validate_required_fields(S.accepted_documents(responses)), responses, path)
    return files.read_days(spark, path).select("response_id", "ins_date", "record_index", "id",
                                               "missing_fields")


def run_append_history(spark: SparkSession, root: str, run_date=None,
                       out_root: str | None = None) -> DataFrame:
    responses = read_responses(spark, root)
    run_date = run_date or default_landing_date(responses)
    lake = f"{output_root(spark, root, out_root)}/append_history/lake"
    seed_lake(spark, root, lake)
    append_history(spark, responses, lake, run_date)
    return files.lake_row_counts(spark, lake, TABLE_ORDER)


def run_register_lake_tables(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    out = f"{output_root(spark, root, out_root)}/register_lake_tables"
    seed_lake(spark, root, f"{out}/lake")
    return register_lake_tables(spark, f"{out}/lake", "lake", f"{out}/warehouse/lake.db")


def run_build_models(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                     out_root: str | None = None) -> DataFrame:
    run_ts = run_ts or M.default_run_ts(M.default_run_date(spark, root))
    out = f"{output_root(spark, root, out_root)}/build_models"
    tables = {t: read_history(spark, root, t) for t in TABLE_ORDER}
    counts = build_models(spark, tables, f"{out}/warehouse", run_ts)
    return _counts(spark, list(counts.items()), "model")


def run_refresh_warehouse(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                          out_root: str | None = None) -> DataFrame:
    """The whole daily flow: seed the lake from history (once), load every landed day into it,
    write quarantine, publish staging, facts and marts; return row counts per output."""
    out = f"{output_root(spark, root, out_root)}/refresh_warehouse"
    lake = f"{out}/lake"
    seed_lake(spark, root, lake)
    refresh_lake(spark, read_responses(spark, root), lake, out)
    names = publish_warehouse(spark, lake, f"{out}/warehouse", run_ts)
    return _counts(spark, list(row_counts(spark, names).items()), "name")


def run_deduplicate_quote_history(spark: SparkSession, root: str,
                                  out_root: str | None = None) -> DataFrame:
    """Rebuild the cleaned quote history, partitioned by ins_date, and return it."""
    path = f"{output_root(spark, root, out_root)}/quote_history_clean"
    cleaned = quote_series(read_history(spark, root, "quote"))
    files.rebuild_partitions(cleaned, path, "ins_date")
    return files.read_partitioned(spark, path, {"ins_date": "date"}).select(*QUOTE_COLUMNS)


def run_asset_dimension_scd2(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Write the versioned asset dimension (replacing the previous one) and return it."""
    path = f"{output_root(spark, root, out_root)}/asset_dimension_scd2"
    files.write_batch(asset_versions(read_history(spark, root, "general")), path)
    return spark.read.parquet(path)


def run_asset_dimension_upsert(spark: SparkSession, root: str,
                               out_root: str | None = None) -> DataFrame:
    """Merge new loads into the stored dimension, rewriting only the key buckets they touch.

    The first run builds it from all loads before the latest. Later runs merge the loads that came
    since, in order; without any, the latest is merged again and changes nothing.
    """
    path = f"{output_root(spark, root, out_root)}/asset_dimension"
    rows = load_rows(read_history(spark, root, "general"))
    # One entry per load date.
    loads = sorted(r.ins_date for r in rows.select("ins_date").distinct().collect())
    if not loads:
        return current_state(rows).withColumn("action", F.lit(None).cast("string"))
    table = VersionedTable(spark, path, DIMENSION_SCHEMA)
    part = label(files.key_bucket(["id"], DIMENSION_BUCKETS))
    if not table.exists():
        prior = current_state(rows.where(F.col("ins_date") < F.lit(loads[-1]))).withColumn(
            "action", F.lit(None).cast("string"))
        table.replace(prior, part, [str(i) for i in range(DIMENSION_BUCKETS)])
        pending = loads[-1:]
    else:
        merged = table.read().agg(F.max("last_seen")).first()[0]
        pending = [d for d in loads if merged is None or d > merged] or loads[-1:]
    for load_date in pending:
        load = rows.where(F.col("ins_date") == F.lit(load_date))
        touched = [r[0] for r in load.select(part).distinct().collect()]
        table.replace(merge_load(table.read(touched), load), part, touched)
    # Buckets without an asset of the latest load were left alone: theirs are absent from it.
    gone = F.col("last_seen") < F.lit(loads[-1])
    return table.read().withColumn("action", F.when(gone, "absent").otherwise(F.col("action")))


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def load_relational_copy(spark: SparkSession, responses: DataFrame, run_date, url: str,
                         props: dict[str, str], existing_max: dict[str, int] | None = None,
                         table_prefix: str = "listing_", connections: int = 8) -> DataFrame:
    """Append the day's four base tables to ``<prefix><table>`` with continuing serial ids.

    ``existing_max`` gives the stored maximum row id per table; when omitted it is read from the
    database (0 for an absent table). Returns appended rows and the id range per table. A rerun
    appends again: this copy is a log, not an idempotent load.
    """
    day = responses.where(F.col("ins_date") == F.lit(run_date))
    docs = S.accepted_documents(day).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for name, df in base_tables(docs).items():
            table = f"{table_prefix}{name}"
            start = (existing_max or {}).get(name)
            if start is None:
                start = jdbc.max_row_id(spark, url, table, props)
            n = jdbc.jdbc_append(df, url, table, props, start, connections=connections).count()
            rows.append((name, n, start + 1 if n else None, start + n if n else None))
    finally:
        docs.unpersist()
    return spark.createDataFrame(
        rows, "table_name string, appended_rows bigint, first_row_id bigint, last_row_id bigint")


def run_load_relational_copy(spark: SparkSession, root: str, run_date=None, url: str | None = None,
                             props: dict[str, str] | None = None,
                             existing_max: dict[str, int] | None = None) -> DataFrame:
    """Default target: a new embedded in-memory Derby database, visible to this JVM only, so
    the ids of a default run start at 1. Pass ``url`` to append to a lasting database."""
    responses = read_responses(spark, root)
    run_date = run_date or default_landing_date(responses)
    url = url or f"jdbc:derby:memory:snaplake_{uuid.uuid4().hex};create=true"
    props = props or {"driver": DERBY_DRIVER}
    return load_relational_copy(spark, responses, run_date, url, props, existing_max)
