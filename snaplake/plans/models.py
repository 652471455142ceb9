"""Staging views, fact tables and marts over the lake.

Staging keeps the latest load of each table and adds a deterministic row key; facts stamp the
staged rows with the build time; marts join assets to quotes. Two detail marts exist:

* ``mart_detail`` reproduces the warehouse model as written: newest asset row joined to the newest
  quote of the latest load, *then* nine row-offset price changes. Because history is filtered away
  first, the changes are NULL except between tied rows.
* ``mart_detail_history`` computes the same nine changes over each asset's whole quote history and
  then keeps the newest row - what the model was meant to report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.keys import surrogate_key
from snaplake.operators.joins import join_asset_quotes, join_latest
from snaplake.operators.latest import latest_batch, latest_per_key
from snaplake.operators.sequence import row_offset_differences
from snaplake.operators.topk import positions
from snaplake.plans.quotes import chosen_quotes, quote_series
from snaplake.session import output_root
from snaplake.sources import catalog
from snaplake.sources.tables import read_history

# Row offsets of the detail marts' price changes, named price_change_{n}d.
PRICE_CHANGE_OFFSETS = [1, 3, 7, 14, 30, 60, 90, 180, 365]
PRICE_CHANGE_COLUMNS = {f"price_change_{n}d": n for n in PRICE_CHANGE_OFFSETS}
DETAIL_QUOTE_COLUMNS = [
    "volume_24h", "percent_change_1h", "percent_change_24h", "percent_change_7d",
    "percent_change_30d", "percent_change_60d", "percent_change_90d", "market_cap",
    "market_cap_dominance", "fully_diluted_market_cap", "last_updated",
]


# --------------------------------------------------------------------------------------------
# Staging
# --------------------------------------------------------------------------------------------

def stage_general(general: DataFrame) -> DataFrame:
    """Latest load of ``general``; id renamed gen_id; gen_key = key(id, name, last_updated)."""
    latest = latest_batch(general, "ins_date")
    rest = [c for c in general.columns if c != "id"]
    return latest.select(surrogate_key(latest, ["id", "name", "last_updated"]).alias("gen_key"),
                         F.col("id").alias("gen_id"), *rest)


def stage_platform(platform: DataFrame) -> DataFrame:
    """Latest load of ``platform``; platform_key = key(platform_id, name, ins_date)."""
    latest = latest_batch(platform, "ins_date")
    return latest.select(
        surrogate_key(latest, ["platform_id", "name", "ins_date"]).alias("platform_key"),
        *platform.columns)


def stage_quote(quote: DataFrame) -> DataFrame:
    """Latest load of ``quote``; quote_key = key(quote_id, last_updated)."""
    latest = latest_batch(quote, "ins_date")
    return latest.select(
        surrogate_key(latest, ["quote_id", "last_updated"]).alias("quote_key"), *quote.columns)


STATUS_KEY_FIELDS = ["timestamp", "error_message", "credit_count", "elapsed", "notice"]
STAGED_STATUS_COLUMNS = ["credit_count", "elapsed", "error_message", "notice", "timestamp",
                         "total_count"]


def stage_status(statuslog: DataFrame) -> DataFrame:
    """Newest response by response time (not by load date); ins_date dropped."""
    latest = latest_batch(statuslog, "timestamp")
    return latest.select(surrogate_key(latest, STATUS_KEY_FIELDS).alias("statuslog_key"),
                         *STAGED_STATUS_COLUMNS)


# --------------------------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------------------------

def stamp_fact_time(staged: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Prepend ``fact_date`` = run_ts (a timestamp, the same on every row)."""
    return staged.select(F.lit(run_ts).cast("timestamp").alias("fact_date"), *staged.columns)


def fact_general(general: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact table of the staged assets, stamped with the build time ``run_ts``."""
    return stamp_fact_time(stage_general(general), run_ts)


def fact_platform(platform: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact table of the staged platforms, stamped with the build time ``run_ts``."""
    return stamp_fact_time(stage_platform(platform), run_ts)


def fact_quote(quote: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact table of the staged quotes, stamped with the build time ``run_ts``."""
    return stamp_fact_time(stage_quote(quote), run_ts)


def fact_status(statuslog: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact table of the staged newest response status, stamped with the build time ``run_ts``."""
    return stamp_fact_time(stage_status(statuslog), run_ts)


# --------------------------------------------------------------------------------------------
# Marts
# --------------------------------------------------------------------------------------------

def price_change(n: int, column: str = "price", partition_by: str = "quote_id",
                 order_by: str = "last_updated") -> Column:
    """``column`` minus its value ``n`` rows earlier (rows, not days), as price_change_{n}d."""
    w = Window.partitionBy(F.col(partition_by)).orderBy(F.col(order_by))
    return (F.col(column) - F.lag(F.col(column), n).over(w)).alias(f"price_change_{n}d")


def mart_nominal(assets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Staged/fact assets joined to staged/fact quotes on id alone; every pair is a row."""
    joined = join_asset_quotes(assets, quotes)
    return joined.select(
        surrogate_key(joined, ["a.gen_id", "q.last_updated"]).alias("nominal_info_key"),
        F.col("a.gen_id"), F.col("a.name"), F.col("a.symbol"), F.col("a.date_added"),
        F.col("a.circulating_supply"), F.col("q.price"), F.col("q.volume_24h"))


def _detail_columns(joined: DataFrame, changes: list[str]) -> list:
    return ([surrogate_key(joined, ["a.gen_id", "a.symbol", "q.last_updated"]).alias("delinfo_key"),
             F.col("a.gen_id").alias("gen_id"), F.col("a.symbol").alias("symbol"),
             F.col("q.price").alias("price")]
            + [F.col(c) for c in changes]
            + [F.col(f"q.{c}").alias(c) for c in DETAIL_QUOTE_COLUMNS])


def mart_detail(assets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Newest asset rows joined to newest latest-load quotes, then row-offset price changes."""
    a = latest_per_key(assets, ["gen_id"], "last_updated")
    joined = join_latest(a, quotes, "gen_id", "quote_id", "last_updated")
    # After both "newest" filters an asset keeps only its tied rows, so this window is small.
    lagged = joined.select("*", *[price_change(n, "q.price", "a.gen_id", "q.last_updated")
                                  for n in PRICE_CHANGE_OFFSETS])
    return lagged.select(*_detail_columns(lagged, list(PRICE_CHANGE_COLUMNS)))


def newest_price_changes(prices: DataFrame) -> DataFrame:
    """Per asset, its newest series row's time and nine row-offset price changes.

    Only the newest row's changes are needed, so instead of a window over the whole history this
    keeps the 366 newest rows of each asset (``row_number`` with a limit becomes a per-task
    ``WindowGroupLimit`` before the shuffle) and reads the prices at ranks 1+n. ``prices`` needs
    only quote_id, last_updated and price.
    """
    depth = max(PRICE_CHANGE_OFFSETS) + 1
    rn = F.row_number().over(Window.partitionBy("quote_id").orderBy(F.desc("last_updated")))
    recent = prices.select("quote_id", "last_updated", "price").withColumn("__rn", rn).where(
        F.col("__rn") <= depth)
    newest_price = F.max(F.when(F.col("__rn") == 1, F.col("price")))
    changes = [(newest_price - F.max(F.when(F.col("__rn") == n + 1, F.col("price")))).alias(name)
               for name, n in PRICE_CHANGE_COLUMNS.items()]
    return recent.groupBy("quote_id").agg(F.max("last_updated").alias("last_updated"), *changes)


def newest_quotes(quote_history: DataFrame, newest: DataFrame) -> DataFrame:
    """Each asset's newest series row with all its columns.

    ``newest`` has one row per asset: quote_id, its newest quote time as last_updated, and columns to
    add to the result. Only rows of these times go through the series choice.
    """
    return chosen_quotes(quote_history.join(newest, ["quote_id", "last_updated"]))


def mart_detail_history(assets: DataFrame, quote_history: DataFrame) -> DataFrame:
    """Price changes over each asset's whole quote history, newest row joined to newest asset."""
    changes = newest_price_changes(quote_series(quote_history, []))
    q = newest_quotes(quote_history, changes)
    a = latest_per_key(assets, ["gen_id"], "last_updated")
    joined = join_asset_quotes(a, q)
    return joined.select(*_detail_columns(joined, [f"q.{c}" for c in PRICE_CHANGE_COLUMNS]))


def price_change_series(quote_history: DataFrame) -> DataFrame:
    """Nine row-offset price changes for every series row of every asset."""
    s = quote_series(quote_history, []).select("quote_id", "last_updated", "price")
    return row_offset_differences(s, "quote_id", "last_updated", "price", PRICE_CHANGE_COLUMNS)


def latest_quote_per_asset(quote_history: DataFrame) -> DataFrame:
    """Rows at their asset's greatest non-null quote time; ties and repeats kept."""
    return latest_per_key(quote_history, ["quote_id"], "last_updated")


def listing_slice(general: DataFrame, start: int = 1, limit: int = 20) -> DataFrame:
    """Positions start..start+limit-1 of each load ordered by rank (NULL last), then id."""
    ranked = positions(general, ["ins_date"],
                       [F.asc_nulls_last("cmc_rank"), F.asc("id")], start, limit)
    return ranked.select("ins_date", "position", "id", "cmc_rank", "name", "symbol")


# --------------------------------------------------------------------------------------------
# Jobs over a table folder
# --------------------------------------------------------------------------------------------

def default_run_date(spark: SparkSession, root: str) -> dt.date:
    """The newest load date of the asset history: the day a model run would normally cover."""
    value = read_history(spark, root, "general").agg(F.max("ins_date")).first()[0]
    return value or dt.date(1970, 1, 1)


def default_run_ts(run_date: dt.date) -> dt.datetime:
    """Build time used when none is given: midnight UTC after the run date."""
    return dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(0, 0),
                               tzinfo=dt.timezone.utc)


def _run_ts(spark: SparkSession, root: str, run_ts: dt.datetime | None) -> dt.datetime:
    return run_ts or default_run_ts(default_run_date(spark, root))


def _publish(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Rebuild the table ``<namespace>.<model>`` below the job's output folder and return it."""
    namespace, model = name.split(".")
    folder = f"{output_root(spark, root)}/models"
    catalog.create_namespace(spark, namespace, f"{folder}/{namespace}.db")
    catalog.publish_table(df, name, f"{folder}/{namespace}/{model}")
    return spark.table(name)


def _staged(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    catalog.publish_view(df, name)
    return spark.table(name)


def run_stage_general(spark: SparkSession, root: str) -> DataFrame:
    """Publish the view general_data and return it."""
    return _staged(spark, "general_data", stage_general(read_history(spark, root, "general")))


def run_stage_platform(spark: SparkSession, root: str) -> DataFrame:
    """Publish the view platform_data and return it."""
    return _staged(spark, "platform_data", stage_platform(read_history(spark, root, "platform")))


def run_stage_quote(spark: SparkSession, root: str) -> DataFrame:
    """Publish the view quote_data and return it."""
    return _staged(spark, "quote_data", stage_quote(read_history(spark, root, "quote")))


def run_stage_status(spark: SparkSession, root: str) -> DataFrame:
    """Publish the view statuslog_data and return it."""
    return _staged(spark, "statuslog_data", stage_status(read_history(spark, root, "statuslog")))


def run_fact_general(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Rebuild the table facts.gen_data_h and return it."""
    return _publish(spark, root, "facts.gen_data_h", fact_general(
        read_history(spark, root, "general"), _run_ts(spark, root, run_ts)))


def run_fact_platform(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Rebuild the table facts.pltf_data_h and return it."""
    return _publish(spark, root, "facts.pltf_data_h", fact_platform(
        read_history(spark, root, "platform"), _run_ts(spark, root, run_ts)))


def run_fact_quote(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Rebuild the table facts.quotes_data_h and return it."""
    return _publish(spark, root, "facts.quotes_data_h", fact_quote(
        read_history(spark, root, "quote"), _run_ts(spark, root, run_ts)))


def run_fact_status(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Rebuild the table facts.stlog_data_h and return it."""
    return _publish(spark, root, "facts.stlog_data_h", fact_status(
        read_history(spark, root, "statuslog"), _run_ts(spark, root, run_ts)))


def run_mart_nominal(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the table marts.nominal_info from freshly built facts and return it."""
    return _publish(spark, root, "marts.nominal_info", mart_nominal(
        run_fact_general(spark, root), run_fact_quote(spark, root)))


def run_mart_detail(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the table marts.det_info from freshly built facts and return it."""
    return _publish(spark, root, "marts.det_info", mart_detail(
        run_fact_general(spark, root), run_fact_quote(spark, root)))


def run_mart_detail_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the table marts.det_info_history and return it."""
    return _publish(spark, root, "marts.det_info_history", mart_detail_history(
        run_fact_general(spark, root), read_history(spark, root, "quote")))


def run_price_change_series(spark: SparkSession, root: str) -> DataFrame:
    return price_change_series(read_history(spark, root, "quote"))


def run_latest_quote_per_asset(spark: SparkSession, root: str) -> DataFrame:
    return latest_quote_per_asset(read_history(spark, root, "quote"))


def run_listing_slice(spark: SparkSession, root: str, start: int = 1, limit: int = 20) -> DataFrame:
    return listing_slice(read_history(spark, root, "general"), start, limit)


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their names)
# --------------------------------------------------------------------------------------------

def _key_sql(*parts: str) -> str:
    """DuckDB text of a surrogate key over SQL expressions already rendered as text."""
    null = "'_dbt_utils_surrogate_key_null_'"
    return "md5(concat_ws('-', " + ", ".join(f"coalesce({p}, {null})" for p in parts) + "))"


def _ts_sql(col: str) -> str:
    return f"strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S.%g')"


GENERAL_REST_SQL = ("name, symbol, slug, num_market_pairs, date_added, tags, max_supply, "
                    "circulating_supply, total_supply, infinite_supply, cmc_rank, "
                    "self_reported_circulating_supply, self_reported_market_cap, tvl_ratio, "
                    "last_updated, platform_id, ins_date")
QUOTE_REST_SQL = ("quote_id, price, volume_24h, volume_change_24h, percent_change_1h, "
                  "percent_change_24h, percent_change_7d, percent_change_30d, percent_change_60d, "
                  "percent_change_90d, market_cap, market_cap_dominance, fully_diluted_market_cap, "
                  "tvl, last_updated, ins_date")

STAGE_GENERAL_SQL = f"""
SELECT {_key_sql("CAST(id AS VARCHAR)", "name", _ts_sql("last_updated"))} AS gen_key,
       id AS gen_id, {GENERAL_REST_SQL}
FROM asset_history WHERE ins_date = (SELECT max(ins_date) FROM asset_history)
"""

STAGE_PLATFORM_SQL = f"""
SELECT {_key_sql("CAST(platform_id AS VARCHAR)", "name", "CAST(ins_date AS VARCHAR)")}
         AS platform_key,
       platform_id, name, symbol, slug, token_address, ins_date
FROM platform_history WHERE ins_date = (SELECT max(ins_date) FROM platform_history)
"""

STAGE_QUOTE_SQL = f"""
SELECT {_key_sql("CAST(quote_id AS VARCHAR)", _ts_sql("last_updated"))} AS quote_key,
       {QUOTE_REST_SQL}
FROM quote_history WHERE ins_date = (SELECT max(ins_date) FROM quote_history)
"""

STAGE_STATUS_SQL = f"""
SELECT {_key_sql(_ts_sql('"timestamp"'), "error_message", "CAST(credit_count AS VARCHAR)",
                 "CAST(elapsed AS VARCHAR)", "notice")} AS statuslog_key,
       credit_count, elapsed, error_message, notice, "timestamp", total_count
FROM status_history WHERE "timestamp" = (SELECT max("timestamp") FROM status_history)
"""

# Default build time: midnight UTC after the newest asset load.
RUN_TS_SQL = ("timezone('UTC', CAST((SELECT max(ins_date) FROM asset_history) "
              "+ INTERVAL 1 DAY AS TIMESTAMP))")

FACT_GENERAL_SQL = f"SELECT {RUN_TS_SQL} AS fact_date, * FROM ({STAGE_GENERAL_SQL})"
FACT_PLATFORM_SQL = f"SELECT {RUN_TS_SQL} AS fact_date, * FROM ({STAGE_PLATFORM_SQL})"
FACT_QUOTE_SQL = f"SELECT {RUN_TS_SQL} AS fact_date, * FROM ({STAGE_QUOTE_SQL})"
FACT_STATUS_SQL = f"SELECT {RUN_TS_SQL} AS fact_date, * FROM ({STAGE_STATUS_SQL})"

LATEST_QUOTE_PER_ASSET_SQL = """
SELECT * FROM quote_history q
WHERE q.last_updated = (SELECT max(q2.last_updated) FROM quote_history q2
                        WHERE q2.quote_id = q.quote_id)
"""

LISTING_SLICE_SQL = """
SELECT ins_date, CAST(position AS INTEGER) AS position, id, cmc_rank, name, symbol FROM (
  SELECT *, row_number() OVER (PARTITION BY ins_date ORDER BY cmc_rank ASC NULLS LAST, id ASC)
         AS position
  FROM asset_history)
WHERE position BETWEEN 1 AND 20
"""

MART_NOMINAL_SQL = f"""
WITH a AS ({STAGE_GENERAL_SQL}), q AS ({STAGE_QUOTE_SQL})
SELECT {_key_sql("CAST(a.gen_id AS VARCHAR)", _ts_sql("q.last_updated"))} AS nominal_info_key,
       a.gen_id, a.name, a.symbol, a.date_added, a.circulating_supply, q.price, q.volume_24h
FROM a JOIN q ON a.gen_id = q.quote_id
"""

_CHANGES_SQL = ",\n       ".join(
    f"q.price - lag(q.price, {n}) OVER w AS price_change_{n}d" for n in PRICE_CHANGE_OFFSETS)
_DETAIL_TAIL_SQL = ", ".join(f"q.{c}" for c in DETAIL_QUOTE_COLUMNS)
_KEY_DETAIL_SQL = _key_sql("CAST(a.gen_id AS VARCHAR)", "a.symbol", _ts_sql("q.last_updated"))

MART_DETAIL_SQL = f"""
WITH g AS ({STAGE_GENERAL_SQL}), f AS ({STAGE_QUOTE_SQL}),
a AS (SELECT * FROM g WHERE last_updated = (SELECT max(g2.last_updated) FROM g g2
                                            WHERE g2.gen_id = g.gen_id)),
q AS (SELECT * FROM f WHERE last_updated = (SELECT max(f2.last_updated) FROM f f2
                                            WHERE f2.quote_id = f.quote_id))
SELECT {_KEY_DETAIL_SQL} AS delinfo_key, a.gen_id, a.symbol, q.price,
       {_CHANGES_SQL},
       {_DETAIL_TAIL_SQL}
FROM a JOIN q ON a.gen_id = q.quote_id
WINDOW w AS (PARTITION BY a.gen_id ORDER BY q.last_updated)
"""

def tie_break_sql(exclude: list[str]) -> str:
    """Remaining quote columns, most complete row first: the order ``max(struct(...))`` uses."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in QUOTE_REST_SQL.split(", ")
                     if c not in exclude)


# One quote per (asset, quote time): greatest load date, then greatest price.
QUOTE_SERIES_SQL = f"""
SELECT {QUOTE_REST_SQL} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY quote_id, last_updated
      ORDER BY ins_date DESC, price DESC NULLS LAST,
               {tie_break_sql(["quote_id", "last_updated", "ins_date", "price"])}) AS rn
  FROM quote_history WHERE last_updated IS NOT NULL)
WHERE rn = 1
"""

_SERIES_CHANGES_SQL = ",\n       ".join(
    f"price - lag(price, {n}) OVER w AS price_change_{n}d" for n in PRICE_CHANGE_OFFSETS)

PRICE_CHANGE_SERIES_SQL = f"""
SELECT quote_id, last_updated, price,
       {_SERIES_CHANGES_SQL}
FROM ({QUOTE_SERIES_SQL})
WINDOW w AS (PARTITION BY quote_id ORDER BY last_updated)
"""

_HISTORY_CHANGES_SQL = ", ".join(f"q.price_change_{n}d" for n in PRICE_CHANGE_OFFSETS)

MART_DETAIL_HISTORY_SQL = f"""
WITH s AS (SELECT *, {_SERIES_CHANGES_SQL} FROM ({QUOTE_SERIES_SQL})
           WINDOW w AS (PARTITION BY quote_id ORDER BY last_updated)),
q AS (SELECT * FROM s WHERE last_updated = (SELECT max(s2.last_updated) FROM s s2
                                            WHERE s2.quote_id = s.quote_id)),
g AS ({STAGE_GENERAL_SQL}),
a AS (SELECT * FROM g WHERE last_updated = (SELECT max(g2.last_updated) FROM g g2
                                            WHERE g2.gen_id = g.gen_id))
SELECT {_KEY_DETAIL_SQL} AS delinfo_key, a.gen_id, a.symbol, q.price,
       {_HISTORY_CHANGES_SQL},
       {_DETAIL_TAIL_SQL}
FROM a JOIN q ON a.gen_id = q.quote_id
"""
