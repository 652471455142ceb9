"""When the market moves within a day, and how it moves as a whole from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.timestamps import HOUR_MICROS, utc_date, utc_hour_start
from snaplake.plans.quotes import priced_series
from snaplake.sources.tables import read_history, read_table

FIRST_LEVEL = 100.0


def intraday_return_profile(quotes: DataFrame) -> DataFrame:
    """Mean and spread of hourly returns over all assets and days, per UTC hour of the later close.

    A return needs a close in the hour directly before. An asset has one close per hour, so its window
    is bounded by the time span.
    """
    series = quotes.where(F.col("last_updated").isNotNull()).groupBy("quote_id", "last_updated").agg(
        F.max(F.struct("ins_date", "price")).alias("q")).where(F.col("q.price").isNotNull())
    hour = (F.unix_micros(utc_hour_start("last_updated")) / HOUR_MICROS).cast("long")
    closes = series.groupBy("quote_id", hour.alias("hour")).agg(
        F.max_by("q.price", "last_updated").alias("close"))
    w = Window.partitionBy("quote_id").orderBy("hour")
    pairs = closes.select("*", F.lag("hour").over(w).alias("hour_before"),
                          F.lag("close").over(w).alias("before"))
    returns = pairs.where("hour_before = hour - 1 AND close > 0 AND before > 0").select(
        F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"),
        (F.col("close") / F.col("before") - 1).alias("r"))
    return returns.groupBy("hour_of_day").agg(
        F.count("r").alias("n_returns"), F.avg("r").alias("mean_return"),
        F.stddev_samp("r").alias("stddev_return"))


def market_index_daily(quotes: DataFrame) -> DataFrame:
    """A chained index of the whole market, each asset weighted by its market cap of the day before.

    Only assets with a close on both days count, so listings that come and go don't move it. The days
    in order are as many as the history is long, whatever the number of assets.
    """
    closes = (priced_series(quotes, ["market_cap"]).withColumn("day", utc_date("last_updated"))
              .groupBy("quote_id", "day").agg(F.max_by(F.struct("price", "market_cap"), "last_updated")
                                              .alias("q"))
              .select("quote_id", "day", F.col("q.price").alias("close"), F.col("q.market_cap").alias("cap")))
    by_day = Window.orderBy("day")
    days = closes.select("day").distinct().withColumn("next_day", F.lead("day").over(by_day))
    before = closes.join(F.broadcast(days), "day").select(
        "quote_id", F.col("next_day").alias("day"), F.col("close").alias("old_close"), "cap")
    members = closes.select("quote_id", "day", "close").join(before, ["quote_id", "day"]).where(
        "close > 0 AND old_close > 0 AND cap > 0")
    gain = F.sum(F.col("cap") * (F.col("close") / F.col("old_close") - 1)) / F.sum("cap")
    moves = members.groupBy("day").agg(F.count(F.lit(1)).alias("n_members"), gain.alias("index_return"))
    growth = F.product(1 + F.coalesce("index_return", F.lit(0.0))).over(by_day)
    return days.select("day").join(moves, "day", "left").select(
        "day", F.coalesce("n_members", F.lit(0)).alias("n_members"), "index_return",
        (FIRST_LEVEL * growth).alias("index_level"))


def run_intraday_return_profile(spark: SparkSession, root: str) -> DataFrame:
    return intraday_return_profile(read_table(spark, root, "intraday_quotes"))


def run_market_index_daily(spark: SparkSession, root: str) -> DataFrame:
    return market_index_daily(read_history(spark, root, "quote"))


INTRADAY_RETURN_PROFILE_SQL = """
WITH series AS (
  SELECT quote_id, last_updated, price FROM intraday_quotes WHERE last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quote_id, last_updated
                             ORDER BY ins_date DESC, price DESC NULLS LAST) = 1
), closes AS (
  SELECT quote_id, epoch_us(last_updated) // 3600000000 AS hour, arg_max(price, last_updated) AS close
  FROM series WHERE price IS NOT NULL GROUP BY ALL
), returns AS (
  SELECT (b.hour % 24)::INT AS hour_of_day, b.close / a.close - 1 AS r
  FROM closes a JOIN closes b ON a.quote_id = b.quote_id AND b.hour = a.hour + 1
  WHERE a.close > 0 AND b.close > 0
)
SELECT hour_of_day, count(*) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS stddev_return
FROM returns GROUP BY hour_of_day
"""

MARKET_INDEX_DAILY_SQL = """
WITH series AS (
  SELECT quote_id, last_updated, price, market_cap FROM quote_history WHERE last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quote_id, last_updated ORDER BY ins_date DESC,
                             price DESC NULLS LAST, market_cap DESC NULLS LAST) = 1
), closes AS (
  SELECT quote_id, timezone('UTC', last_updated)::DATE AS day, price AS close, market_cap AS cap
  FROM series WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quote_id, day ORDER BY last_updated DESC) = 1
), days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM closes)
), moves AS (
  SELECT d.day, count(p.cap) AS n_members,
         sum(p.cap * (c.close / p.close - 1)) / sum(p.cap) AS index_return
  FROM days d JOIN closes c ON c.day = d.day
  LEFT JOIN closes p ON p.quote_id = c.quote_id AND p.day = d.before
       AND p.close > 0 AND p.cap > 0 AND c.close > 0
  GROUP BY d.day
)
SELECT day, n_members, index_return,
       100 * exp(sum(ln(1 + coalesce(index_return, 0))) OVER (ORDER BY day)) AS index_level
FROM moves
"""
