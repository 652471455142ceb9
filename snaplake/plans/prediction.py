"""What past prices say about later ones: portfolios by past change, and ranges for next week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.plans.quotes import daily_closes
from snaplake.sources.tables import read_history

PORTFOLIOS = 5

HORIZON_DAYS = 7
CONFIDENCE = 0.8
MIN_EARLIER_CLOSES = 60
VOLATILITY_CLOSES = 60
# Moves count as outcomes once an asset's volatility rests on this many changes.
MIN_EARLIER_CHANGES = 20
MEMORY_MONTHS = 12
# Outcomes are counted in steps of this many standard deviations.
STEP = 0.02
# Half the width, in standard deviations, of a normal distribution's middle 80%: used until there are
# past outcomes to go by.
NORMAL_WIDTH = 1.2816


def positive_closes(quotes: DataFrame) -> DataFrame:
    """Daily closes above zero: quote_id, day, close."""
    return daily_closes(quotes).where("close > 0").select("quote_id", "day", "close")


def momentum_portfolios(quotes: DataFrame, portfolios: int = PORTFOLIOS) -> DataFrame:
    """Mean past and next month's return of assets grouped by their past month's return.

    Per month, assets with a month-end price in this, the previous and the next month are ranked by past
    return and cut into ``portfolios`` groups of equal size, the last holding the winners. An asset has one
    row per month, so a window holds an asset's months or a month's assets, however often they are quoted.
    """
    ends = positive_closes(quotes).groupBy("quote_id", F.trunc("day", "month").alias("month")).agg(
        F.max_by("close", "day").alias("price"))
    asset = Window.partitionBy("quote_id").orderBy("month")
    around = ends.select("*", *[f(c).over(asset).alias(f"{side}_{c}") for side, f in
                                (("past", F.lag), ("next", F.lead)) for c in ("month", "price")])
    returns = around.where((F.col("past_month") == F.add_months("month", -1))
                           & (F.col("next_month") == F.add_months("month", 1))).select(
        "quote_id", "month", (F.col("price") / F.col("past_price") - 1).alias("past_return"),
        (F.col("next_price") / F.col("price") - 1).alias("next_return"))
    month = Window.partitionBy("month")
    rank = F.row_number().over(month.orderBy("past_return", "quote_id"))
    group = F.floor(portfolios * (rank - 1) / F.count(F.lit(1)).over(month)) + 1
    return returns.withColumn("group_no", group.cast("int")).groupBy("month", "group_no").agg(
        F.count(F.lit(1)).alias("n_assets"), F.avg("past_return").alias("mean_past_return"),
        F.avg("next_return").alias("mean_next_return"))


def weekly_moves(quotes: DataFrame) -> DataFrame:
    """Every close with its asset's volatility of the time and the close ``HORIZON_DAYS`` later.

    ``sigma`` is the standard deviation of the log price change over that horizon, taken from up to
    ``VOLATILITY_CLOSES`` changes before; ``earlier`` counts the closes before. ``actual`` is null if the
    asset has no close on ``target_day``.
    """
    at = F.unix_date("day")
    asset = Window.partitionBy("quote_id").orderBy("at")
    gap, change = F.col("at") - F.lag("at").over(asset), F.ln(F.col("close") / F.lag("close").over(asset))
    changes = positive_closes(quotes).withColumn("at", at).withColumn("daily", change * change / gap)
    variance = F.avg("daily").over(asset.rowsBetween(1 - VOLATILITY_CLOSES, 0))
    return changes.select(
        "quote_id", F.col("day").alias("as_of"), F.date_add("day", HORIZON_DAYS).alias("target_day"), "close",
        F.sqrt(variance * HORIZON_DAYS).alias("sigma"), (F.row_number().over(asset) - 1).alias("earlier"),
        F.max("close").over(asset.rangeBetween(HORIZON_DAYS, HORIZON_DAYS)).alias("actual"))


def outcome_tails(moves: DataFrame) -> DataFrame:
    """Per month: the moves, in standard deviations, between which the middle of the outcomes lay that were
    known when it began: low_z and high_z.

    Outcomes of all assets are first counted per month and step. What is left has a bounded number of rows
    per month, and each month's counts serve the ``MEMORY_MONTHS`` after it.
    """
    z = F.ln(F.col("actual") / F.col("close")) / F.col("sigma")
    outcomes = moves.where(f"actual IS NOT NULL AND sigma > 0 AND earlier >= {MIN_EARLIER_CHANGES}").groupBy(
        F.trunc("target_day", "month").alias("known"), F.floor(z / STEP).alias("step")).agg(
        F.count(F.lit(1)).alias("n"))
    later = F.sequence(F.lit(1), F.lit(MEMORY_MONTHS))
    pooled = outcomes.select("step", "n", "known", F.explode(later).alias("later")).groupBy(
        F.expr("add_months(known, later)").alias("month"), "step").agg(F.sum("n").alias("n"))
    month = Window.partitionBy("month")
    share = F.sum("n").over(month.orderBy("step")) / F.sum("n").over(month)
    tail, middle = (1 - CONFIDENCE) / 2, (F.col("step") + 0.5) * STEP
    return pooled.withColumn("share", share).groupBy("month").agg(
        F.min(F.when(F.col("share") >= tail, middle)).alias("low_z"),
        F.min(F.when(F.col("share") >= 1 - tail, middle)).alias("high_z"))


def price_range_forecast(quotes: DataFrame) -> DataFrame:
    """The range in which each asset's close a week later is expected with a probability of 80%.

    An asset's recent volatility gives the scale; how far prices of all assets went in the year before the
    month gives the width. So a forecast rests on closes up to its own day alone. Closes with fewer than
    ``MIN_EARLIER_CLOSES`` before them get none. A price that never moved is expected to stay.
    """
    moves = weekly_moves(quotes)
    # One row per month.
    tails = F.broadcast(outcome_tails(moves))
    forecasts = moves.where(F.col("earlier") >= MIN_EARLIER_CLOSES).withColumn("month", F.trunc("as_of", "month"))

    def bound(z: str, default: float) -> Column:
        return F.col("close") * F.exp(F.col("sigma") * F.coalesce(F.col(z), F.lit(default)))

    return forecasts.join(tails, "month", "left").select(
        "quote_id", "as_of", "target_day", bound("low_z", -NORMAL_WIDTH).alias("low"),
        bound("high_z", NORMAL_WIDTH).alias("high"), "actual")


def run_momentum_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return momentum_portfolios(read_history(spark, root, "quote"))


def run_price_range_forecast(spark: SparkSession, root: str) -> DataFrame:
    return price_range_forecast(read_history(spark, root, "quote"))


MOMENTUM_PORTFOLIOS_SQL = """
WITH series AS (
  SELECT quote_id, last_updated, price, timezone('UTC', last_updated)::DATE AS day FROM quote_history
  WHERE last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quote_id, last_updated
                             ORDER BY ins_date DESC, price DESC NULLS LAST) = 1
), closes AS (
  SELECT quote_id, day, arg_max(price, last_updated) AS close FROM series
  WHERE price IS NOT NULL GROUP BY ALL
), ends AS (
  SELECT quote_id, date_trunc('month', day)::DATE AS month, arg_max(close, day) AS price
  FROM closes WHERE close > 0 GROUP BY ALL
), returns AS (
  SELECT e.quote_id, e.month, e.price / p.price - 1 AS past_return, n.price / e.price - 1 AS next_return
  FROM ends e
  JOIN ends p ON p.quote_id = e.quote_id AND p.month = e.month - INTERVAL 1 MONTH
  JOIN ends n ON n.quote_id = e.quote_id AND n.month = e.month + INTERVAL 1 MONTH
), grouped AS (
  SELECT *, (5 * (row_number() OVER (PARTITION BY month ORDER BY past_return, quote_id) - 1)
             // count(*) OVER (PARTITION BY month) + 1)::INT AS group_no
  FROM returns
)
SELECT month, group_no, count(*) AS n_assets, avg(past_return) AS mean_past_return,
       avg(next_return) AS mean_next_return
FROM grouped GROUP BY ALL
"""
