"""Market analytics over quote history: bars, returns, risk, trends and whole-market totals.

Intraday work (series, bars, all-time highs) is grouped aggregation, partially aggregated before
the shuffle. Per-asset windows (returns, moving averages, drawdowns, volatility) run over *daily*
series, which hold at most one row per asset and calendar day, so a window partition is bounded by
the length of the history however often an asset is quoted. Per-day totals are one row per load
date and are broadcast back, a table bounded by the number of days in the history.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.functions.timestamps import utc_date, utc_hour_start, utc_month_start
from snaplake.operators.latest import latest_batch
from snaplake.operators.topk import top_k
from snaplake.plans.models import QUOTE_REST_SQL, QUOTE_SERIES_SQL, tie_break_sql
from snaplake.plans.quotes import (
    SQRT_YEAR,
    daily_close,
    daily_closes,
    daily_returns,
    load_quotes,
    priced_series,
    quote_series,
)
from snaplake.sources.tables import read_history


def _ohlc() -> list:
    first = F.min(F.struct("last_updated", "price"))
    last = F.max(F.struct("last_updated", "price"))
    return [first["price"].alias("open"), F.max("price").alias("high"),
            F.min("price").alias("low"), last["price"].alias("close"),
            F.count(F.lit(1)).alias("n_quotes")]


def daily_ohlc(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close and quote count per asset and UTC day."""
    s = priced_series(quotes, []).withColumn("day", utc_date("last_updated"))
    return s.groupBy("quote_id", "day").agg(*_ohlc())


def hourly_bars(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close, quote count and mean 24h volume per asset and UTC hour."""
    s = priced_series(quotes, ["volume_24h"]).withColumn(
        "hour_start", utc_hour_start("last_updated"))
    return s.groupBy("quote_id", "hour_start").agg(
        *_ohlc(), F.avg("volume_24h").alias("avg_volume_24h"))


def _by_asset_day(rows_back: int | None = None, rows_end: int = 0) -> Window:
    w = Window.partitionBy("quote_id").orderBy("day")
    if rows_back is None:
        return w.rowsBetween(Window.unboundedPreceding, rows_end)
    return w.rowsBetween(-rows_back, rows_end)


def rolling_volatility(quotes: DataFrame, window: int = 30) -> DataFrame:
    """Sample standard deviation of the last ``window`` daily log returns, raw and annualized."""
    r = daily_returns(quotes).where(F.col("log_return").isNotNull())
    w = _by_asset_day(window - 1)
    stats = r.select("quote_id", "day", F.count("log_return").over(w).alias("__n"),
                     F.stddev_samp("log_return").over(w).alias("vol_30"))
    return (stats.where(F.col("__n") == window)
            .select("quote_id", "day", "vol_30",
                    (F.col("vol_30") * F.lit(SQRT_YEAR)).alias("vol_30_annual")))


def moving_averages(quotes: DataFrame) -> DataFrame:
    """Means of the last 7 and 30 observed daily closes, and whether the close is above the 30."""
    c = daily_closes(quotes)
    w7, w30 = _by_asset_day(6), _by_asset_day(29)
    sma7 = F.when(F.count("close").over(w7) == 7, F.avg("close").over(w7))
    sma30 = F.when(F.count("close").over(w30) == 30, F.avg("close").over(w30))
    out = c.select("quote_id", "day", "close", sma7.alias("sma_7"), sma30.alias("sma_30"))
    return out.withColumn("above_sma_30", F.col("close") > F.col("sma_30"))


def drawdown_from_peak(quotes: DataFrame) -> DataFrame:
    """Running peak of the daily close, drawdown from it and the worst drawdown so far."""
    c = daily_closes(quotes)
    w = _by_asset_day()
    peaked = c.select("quote_id", "day", "close", F.max("close").over(w).alias("running_peak"))
    dd = F.when(F.col("running_peak") > 0, F.col("close") / F.col("running_peak") - 1)
    with_dd = peaked.withColumn("drawdown", dd)
    return with_dd.withColumn("max_drawdown", F.min("drawdown").over(w))


def all_time_high(quotes: DataFrame) -> DataFrame:
    """Highest price, its first time, and the newest price's distance below it, per asset."""
    s = priced_series(quotes, [])
    ath = F.min(F.struct((-F.col("price")).alias("neg_price"), F.col("last_updated")))
    newest = F.max(F.struct("last_updated", "price"))
    agg = s.groupBy("quote_id").agg(ath.alias("__ath"), newest.alias("__new"))
    ath_price = -F.col("__ath.neg_price")
    return agg.select(
        "quote_id", ath_price.alias("ath_price"), F.col("__ath.last_updated").alias("ath_time"),
        F.col("__new.price").alias("latest_price"),
        F.col("__new.last_updated").alias("latest_time"),
        F.when(ath_price > 0, F.col("__new.price") / ath_price - 1).alias("pct_below_ath"))


CALENDAR_OFFSETS = [1, 7, 30, 365]


def price_change_calendar(quotes: DataFrame) -> DataFrame:
    """Close minus the last close on or before 1, 7, 30 and 365 calendar days earlier."""
    c = daily_closes(quotes).withColumn("__d", F.unix_date("day"))
    changes = []
    for n in CALENDAR_OFFSETS:
        w = (Window.partitionBy("quote_id").orderBy("__d")
             .rangeBetween(Window.unboundedPreceding, -n))
        changes.append((F.col("close") - F.last("close").over(w)).alias(f"change_{n}d"))
    return c.select("quote_id", "day", "close", *changes)


def price_anomalies(quotes: DataFrame, lookback: int = 30, threshold: float = 4.0) -> DataFrame:
    """Daily log returns more than ``threshold`` standard deviations from the previous 30."""
    r = daily_returns(quotes).where(F.col("log_return").isNotNull())
    w = _by_asset_day(lookback, -1)
    stats = r.select("quote_id", "day", "log_return",
                     F.count("log_return").over(w).alias("__n"),
                     F.avg("log_return").over(w).alias("__mean"),
                     F.stddev_samp("log_return").over(w).alias("__sd"))
    z = (F.col("log_return") - F.col("__mean")) / F.col("__sd")
    return (stats.where((F.col("__n") == lookback) & (F.col("__sd") > 0))
            .select("quote_id", "day", "log_return", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def market_totals_daily(quotes: DataFrame) -> DataFrame:
    """Per load day: assets quoted, total market cap and volume, leading asset and its share."""
    lq = load_quotes(quotes)
    mc = F.col("market_cap")
    top = F.max(F.when(mc.isNotNull(), F.struct(mc.alias("mc"), (-F.col("quote_id")).alias("nid"))))
    agg = lq.groupBy("ins_date").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.coalesce(F.sum(mc), F.lit(0.0)).alias("total_market_cap"),
        F.coalesce(F.sum("volume_24h"), F.lit(0.0)).alias("total_volume_24h"),
        top.alias("__top"))
    return agg.select(
        "ins_date", "n_assets", "total_market_cap", "total_volume_24h",
        (-F.col("__top.nid")).cast("int").alias("top_id"),
        F.try_divide(F.col("__top.mc"), F.col("total_market_cap")).alias("top_share"))


def _per_day_totals(df: DataFrame, column: str, name: str) -> DataFrame:
    # One row per load date: bounded by the length of the history, safe to broadcast.
    return F.broadcast(df.groupBy("ins_date").agg(F.sum(column).alias(name)))


def dominance_recomputed(quotes: DataFrame) -> DataFrame:
    """Each asset's share of the day's total market cap next to the reported dominance."""
    lq = load_quotes(quotes).where(F.col("market_cap").isNotNull())
    totals = _per_day_totals(lq, "market_cap", "__total")
    share = F.try_divide(100 * F.col("market_cap"), F.col("__total"))
    return (lq.join(totals, "ins_date")
            .select("ins_date", "quote_id", "market_cap", share.alias("share_pct"),
                    F.col("market_cap_dominance").alias("reported_pct"))
            .withColumn("diff_pct", F.col("share_pct") - F.col("reported_pct")))


def top_movers_daily(quotes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest gainers and losers of each load day by reported 24h percent change."""
    lq = load_quotes(quotes).where(F.col("percent_change_24h").isNotNull())
    cols = ["ins_date", "direction", "position", "quote_id", "percent_change_24h", "price"]
    gain = top_k(lq, ["ins_date"], [F.desc("percent_change_24h"), F.asc("quote_id")], k)
    lose = top_k(lq, ["ins_date"], [F.asc("percent_change_24h"), F.asc("quote_id")], k)
    return (gain.withColumn("direction", F.lit("gainer")).select(*cols)
            .unionByName(lose.withColumn("direction", F.lit("loser")).select(*cols)))


def volume_leaders(quotes: DataFrame, k: int = 20) -> DataFrame:
    """The k highest 24h volumes of each load day with their share of the day's volume."""
    lq = load_quotes(quotes).where(F.col("volume_24h").isNotNull())
    totals = _per_day_totals(lq, "volume_24h", "__total")
    top = top_k(lq, ["ins_date"], [F.desc("volume_24h"), F.asc("quote_id")], k)
    return (top.join(totals, "ins_date")
            .select("ins_date", "position", "quote_id", "volume_24h",
                    F.try_divide(F.col("volume_24h"), F.col("__total")).alias("volume_share")))


def market_breadth_daily(quotes: DataFrame) -> DataFrame:
    """Per load day: assets up, down and flat over 24 hours, and the advance/decline ratio.

    Breadth shows whether a move of the total market cap is broad or carried by a few leaders.
    Load quotes without a reported 24h change are left out; the ratio is NULL without decliners.
    """
    lq = load_quotes(quotes).where(F.col("percent_change_24h").isNotNull())
    pct = F.col("percent_change_24h")
    agg = lq.groupBy("ins_date").agg(F.count_if(pct > 0).alias("advancers"),
                                     F.count_if(pct < 0).alias("decliners"),
                                     F.count_if(pct == 0).alias("unchanged"))
    return agg.withColumn("advance_decline_ratio",
                          F.try_divide(F.col("advancers"), F.col("decliners")).cast("double"))


def volume_concentration_daily(quotes: DataFrame) -> DataFrame:
    """Per load day: how concentrated 24h volume is across assets.

    ``hhi`` is the Herfindahl index (sum of squared volume shares, 1 when one asset has all the
    volume) and ``effective_assets`` its inverse, the number of equal-volume assets that would
    give the same concentration. One partially aggregated pass: sum(v^2) / sum(v)^2.
    """
    lq = load_quotes(quotes).where(F.col("volume_24h") > 0)
    v = F.col("volume_24h")
    agg = lq.groupBy("ins_date").agg(F.count(F.lit(1)).alias("n_assets"),
                                     F.sum(v * v).alias("__sq"), F.sum(v).alias("__total"))
    hhi = F.col("__sq") / (F.col("__total") * F.col("__total"))
    return agg.select("ins_date", "n_assets", hhi.alias("hhi"), (1 / hhi).alias("effective_assets"))


def monthly_asset_summary(quotes: DataFrame) -> DataFrame:
    """Per asset and UTC month: first, last, lowest and highest close, days, and the return."""
    c = daily_closes(quotes).withColumn("month", utc_month_start("day"))
    agg = c.groupBy("quote_id", "month").agg(
        F.min(F.struct("day", "close")).alias("__first"),
        F.max(F.struct("day", "close")).alias("__last"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.count(F.lit(1)).alias("days"))
    first, last = F.col("__first.close"), F.col("__last.close")
    return agg.select("quote_id", "month", first.alias("first_close"), last.alias("last_close"),
                      "min_close", "max_close", "days",
                      F.when(first > 0, last / first - 1).alias("month_return"))


def fully_diluted_ratio(quotes: DataFrame) -> DataFrame:
    """Market cap over fully diluted market cap per asset in the latest load."""
    lq = load_quotes(latest_batch(quotes, "ins_date"))
    return (lq.where(F.col("market_cap").isNotNull() & (F.col("fully_diluted_market_cap") > 0))
            .select("quote_id", "market_cap", "fully_diluted_market_cap",
                    (F.col("market_cap") / F.col("fully_diluted_market_cap")).alias("ratio")))


def return_correlation_top(quotes: DataFrame, k: int = 20, min_days: int = 20) -> DataFrame:
    """Pearson correlation of daily log returns for every pair of the k largest assets."""
    lq = load_quotes(latest_batch(quotes, "ins_date")).where(F.col("market_cap").isNotNull())
    # A global top-k keeps k rows per task before one small merge; the set (at most k ids) and
    # its pair list are bounded and broadcast.
    top = F.broadcast(lq.orderBy(F.desc("market_cap"), F.asc("quote_id")).limit(k)
                      .select("quote_id"))
    ids = top.agg(F.array_sort(F.collect_list("quote_id")).alias("ids"))
    pairs = ids.select(F.inline(F.flatten(F.transform(
        "ids", lambda a: F.transform(F.filter("ids", lambda b: b > a),
                                     lambda b: F.struct(a.alias("id_a"), b.alias("id_b")))))))
    # Restrict to the top set before any per-asset work, so only k assets are processed.
    r = (daily_returns(quotes.join(top, "quote_id", "left_semi"))
         .where(F.col("log_return").isNotNull()).select("quote_id", "day", "log_return"))
    ra, rb = r.alias("ra"), r.alias("rb")
    joined = ra.join(rb, (F.col("ra.day") == F.col("rb.day"))
                     & (F.col("ra.quote_id") < F.col("rb.quote_id")))
    x, y = F.col("ra.log_return"), F.col("rb.log_return")
    stats = joined.groupBy(F.col("ra.quote_id").alias("id_a"), F.col("rb.quote_id").alias("id_b")) \
        .agg(F.count(F.lit(1)).alias("n_days"), F.corr(x, y).alias("__corr"),
             F.var_samp(x).alias("__vx"), F.var_samp(y).alias("__vy"))
    out = F.broadcast(pairs).join(stats, ["id_a", "id_b"], "left")
    ok = (F.col("n_days") >= min_days) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return out.select("id_a", "id_b", F.coalesce("n_days", F.lit(0)).alias("n_days"),
                      F.when(ok, F.col("__corr")).alias("corr"))


def log_price_trend(quotes: DataFrame, min_days: int = 30) -> DataFrame:
    """Least-squares growth of ln(daily close) over time, its fit and the implied annual rate."""
    c = daily_closes(quotes).where(F.col("close") > 0)
    x, y = F.unix_date("day").cast("double"), F.ln("close")
    agg = c.groupBy("quote_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_samp(x, y).alias("__cxy"),
        F.var_samp(x).alias("__vx"), F.var_samp(y).alias("__vy"), F.corr(x, y).alias("__r"))
    slope = F.try_divide(F.col("__cxy"), F.col("__vx"))
    return (agg.where(F.col("n_days") >= min_days)
            .select("quote_id", "n_days", slope.alias("slope_per_day"),
                    F.when(F.col("__vy") > 0, F.col("__r") * F.col("__r")).alias("r2"))
            .withColumn("annual_growth", F.exp(365 * F.col("slope_per_day")) - 1))


EWMA_SPAN = 20
EWMA_SCHEMA = T.StructType([
    T.StructField("quote_id", T.IntegerType()), T.StructField("day", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("ewma", T.DoubleType()),
])


def ewma_price(quotes: DataFrame, span: int = EWMA_SPAN) -> DataFrame:
    """Recursive exponentially weighted average of the daily close (span 20, alpha 2/21).

    The recursion has no built-in Spark form, so each asset's daily series - at most one row per
    day of history - is processed with Arrow-batched pandas per asset. The per-group function is
    a closure so it ships by value and workers need no copy of this package.
    """
    alpha = 2.0 / (span + 1)

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        pdf["ewma"] = pdf["close"].ewm(alpha=alpha, adjust=False).mean()
        return pdf[["quote_id", "day", "close", "ewma"]]

    c = daily_closes(quotes).select("quote_id", "day", "close")
    return c.groupBy("quote_id").applyInPandas(smooth, EWMA_SCHEMA)


def stale_quotes(quotes: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Distinct quotes loaded more than ``max_lag_days`` after their own quote day."""
    lag = F.datediff("ins_date", utc_date("last_updated"))
    return (quotes.where(F.col("last_updated").isNotNull())
            .select("quote_id", "ins_date", "last_updated", lag.cast("int").alias("lag_days"))
            .where(F.col("lag_days") > max_lag_days).distinct())


def percent_change_reconciliation(quotes: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Reported 24h percent change against the change between consecutive daily closes."""
    c = daily_close(quotes)
    w = Window.partitionBy("quote_id").orderBy("day")
    prev = c.select("quote_id", "day", "close", F.col("__reported_24h").alias("reported"),
                    F.lag("day").over(w).alias("__pday"), F.lag("close").over(w).alias("__pclose"))
    positive = (F.col("close") > 0) & (F.col("__pclose") > 0)
    computed = F.when(positive, 100 * (F.col("close") / F.col("__pclose") - 1))
    return (prev.where(F.datediff("day", "__pday") == 1)
            .select("quote_id", "day", "reported", computed.alias("computed"))
            .where(F.col("reported").isNotNull() & F.col("computed").isNotNull())
            .withColumn("diff", F.col("reported") - F.col("computed"))
            .where(F.abs(F.col("diff")) > tolerance))


def deduplicate_quote_history(quotes: DataFrame) -> DataFrame:
    """One row per asset and quote time (see ``quote_series``)."""
    return quote_series(quotes)


# --------------------------------------------------------------------------------------------
# Jobs over a table folder
# --------------------------------------------------------------------------------------------

def _q(spark: SparkSession, root: str) -> DataFrame:
    return read_history(spark, root, "quote")


def run_daily_close(spark, root):
    return daily_closes(_q(spark, root))


def run_daily_ohlc(spark, root):
    return daily_ohlc(_q(spark, root))


def run_hourly_bars(spark, root):
    return hourly_bars(_q(spark, root))


def run_daily_returns(spark, root):
    return daily_returns(_q(spark, root))


def run_rolling_volatility(spark, root):
    return rolling_volatility(_q(spark, root))


def run_moving_averages(spark, root):
    return moving_averages(_q(spark, root))


def run_drawdown_from_peak(spark, root):
    return drawdown_from_peak(_q(spark, root))


def run_all_time_high(spark, root):
    return all_time_high(_q(spark, root))


def run_price_change_calendar(spark, root):
    return price_change_calendar(_q(spark, root))


def run_price_anomalies(spark, root):
    return price_anomalies(_q(spark, root))


def run_market_totals_daily(spark, root):
    return market_totals_daily(_q(spark, root))


def run_dominance_recomputed(spark, root):
    return dominance_recomputed(_q(spark, root))


def run_top_movers_daily(spark, root):
    return top_movers_daily(_q(spark, root))


def run_volume_leaders(spark, root):
    return volume_leaders(_q(spark, root))


def run_market_breadth_daily(spark, root):
    return market_breadth_daily(_q(spark, root))


def run_volume_concentration_daily(spark, root):
    return volume_concentration_daily(_q(spark, root))


def run_monthly_asset_summary(spark, root):
    return monthly_asset_summary(_q(spark, root))


def run_fully_diluted_ratio(spark, root):
    return fully_diluted_ratio(_q(spark, root))


def run_return_correlation_top(spark, root):
    return return_correlation_top(_q(spark, root))


def run_log_price_trend(spark, root):
    return log_price_trend(_q(spark, root))


def run_ewma_price(spark, root):
    return ewma_price(_q(spark, root))


def run_stale_quotes(spark, root):
    return stale_quotes(_q(spark, root))


def run_percent_change_reconciliation(spark, root):
    return percent_change_reconciliation(_q(spark, root))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their names)
# --------------------------------------------------------------------------------------------

UTC_DAY_SQL = "CAST(timezone('UTC', last_updated) AS DATE)"

# One quote per (asset, load date): newest quote time, then greatest price.
LOAD_QUOTES_SQL = f"""
SELECT {QUOTE_REST_SQL} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY quote_id, ins_date
      ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
               {tie_break_sql(["quote_id", "ins_date", "last_updated", "price"])}) AS rn
  FROM quote_history)
WHERE rn = 1
"""

DAILY_CLOSE_SQL = f"""
SELECT quote_id, {UTC_DAY_SQL} AS day, arg_max(price, last_updated) AS close,
       max(last_updated) AS close_time, count(*) AS n_quotes
FROM ({QUOTE_SERIES_SQL}) WHERE price IS NOT NULL
GROUP BY quote_id, {UTC_DAY_SQL}
"""

DAILY_OHLC_SQL = f"""
SELECT quote_id, {UTC_DAY_SQL} AS day, arg_min(price, last_updated) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, last_updated) AS close, count(*) AS n_quotes
FROM ({QUOTE_SERIES_SQL}) WHERE price IS NOT NULL
GROUP BY quote_id, {UTC_DAY_SQL}
"""

HOURLY_BARS_SQL = f"""
SELECT quote_id, timezone('UTC', date_trunc('hour', timezone('UTC', last_updated))) AS hour_start,
       arg_min(price, last_updated) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, last_updated) AS close, count(*) AS n_quotes,
       avg(volume_24h) AS avg_volume_24h
FROM ({QUOTE_SERIES_SQL}) WHERE price IS NOT NULL
GROUP BY 1, 2
"""

DAILY_RETURNS_SQL = f"""
SELECT quote_id, day, prev_day, CAST(day - prev_day AS INTEGER) AS gap_days,
       CASE WHEN close > 0 AND prev_close > 0 THEN close / prev_close - 1 END AS simple_return,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return
FROM (SELECT quote_id, day, close,
             lag(day) OVER (PARTITION BY quote_id ORDER BY day) AS prev_day,
             lag(close) OVER (PARTITION BY quote_id ORDER BY day) AS prev_close
      FROM ({DAILY_CLOSE_SQL}))
WHERE prev_day IS NOT NULL
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT quote_id, day, vol_30, vol_30 * sqrt(365) AS vol_30_annual FROM (
  SELECT quote_id, day,
         count(log_return) OVER w AS n, stddev_samp(log_return) OVER w AS vol_30
  FROM ({DAILY_RETURNS_SQL}) WHERE log_return IS NOT NULL
  WINDOW w AS (PARTITION BY quote_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
WHERE n = 30
"""

MOVING_AVERAGES_SQL = f"""
SELECT quote_id, day, close, sma_7, sma_30, close > sma_30 AS above_sma_30 FROM (
  SELECT quote_id, day, close,
         CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS sma_7,
         CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma_30
  FROM ({DAILY_CLOSE_SQL})
  WINDOW w7 AS (PARTITION BY quote_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY quote_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
"""

DRAWDOWN_FROM_PEAK_SQL = f"""
SELECT quote_id, day, close, running_peak, drawdown,
       min(drawdown) OVER (PARTITION BY quote_id ORDER BY day
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown
FROM (SELECT quote_id, day, close, running_peak,
             CASE WHEN running_peak > 0 THEN close / running_peak - 1 END AS drawdown
      FROM (SELECT quote_id, day, close,
                   max(close) OVER (PARTITION BY quote_id ORDER BY day
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                     AS running_peak
            FROM ({DAILY_CLOSE_SQL})))
"""

ALL_TIME_HIGH_SQL = f"""
SELECT quote_id, max(price) AS ath_price,
       first(last_updated ORDER BY price DESC, last_updated ASC) AS ath_time,
       arg_max(price, last_updated) AS latest_price, max(last_updated) AS latest_time,
       CASE WHEN max(price) > 0 THEN arg_max(price, last_updated) / max(price) - 1 END
         AS pct_below_ath
FROM ({QUOTE_SERIES_SQL}) WHERE price IS NOT NULL
GROUP BY quote_id
"""

PRICE_CHANGE_CALENDAR_SQL = f"""
WITH c AS ({DAILY_CLOSE_SQL})
SELECT c.quote_id, c.day, c.close,
       c.close - (SELECT p.close FROM c p WHERE p.quote_id = c.quote_id
                  AND p.day <= c.day - INTERVAL 1 DAY ORDER BY p.day DESC LIMIT 1) AS change_1d,
       c.close - (SELECT p.close FROM c p WHERE p.quote_id = c.quote_id
                  AND p.day <= c.day - INTERVAL 7 DAY ORDER BY p.day DESC LIMIT 1) AS change_7d,
       c.close - (SELECT p.close FROM c p WHERE p.quote_id = c.quote_id
                  AND p.day <= c.day - INTERVAL 30 DAY ORDER BY p.day DESC LIMIT 1) AS change_30d,
       c.close - (SELECT p.close FROM c p WHERE p.quote_id = c.quote_id
                  AND p.day <= c.day - INTERVAL 365 DAY ORDER BY p.day DESC LIMIT 1) AS change_365d
FROM c
"""

PRICE_ANOMALIES_SQL = f"""
SELECT quote_id, day, log_return, z FROM (
  SELECT quote_id, day, log_return, (log_return - m) / sd AS z, n, sd FROM (
    SELECT quote_id, day, log_return, count(log_return) OVER w AS n, avg(log_return) OVER w AS m,
           stddev_samp(log_return) OVER w AS sd
    FROM ({DAILY_RETURNS_SQL}) WHERE log_return IS NOT NULL
    WINDOW w AS (PARTITION BY quote_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)))
WHERE n = 30 AND sd > 0 AND abs(z) > 4
"""

MARKET_TOTALS_DAILY_SQL = f"""
SELECT ins_date, count(*) AS n_assets, coalesce(sum(market_cap), 0) AS total_market_cap,
       coalesce(sum(volume_24h), 0) AS total_volume_24h,
       first(quote_id ORDER BY market_cap DESC, quote_id ASC)
         FILTER (WHERE market_cap IS NOT NULL) AS top_id,
       max(market_cap) / coalesce(sum(market_cap), 0) AS top_share
FROM ({LOAD_QUOTES_SQL}) GROUP BY ins_date
"""

DOMINANCE_RECOMPUTED_SQL = f"""
SELECT ins_date, quote_id, market_cap,
       100 * market_cap / sum(market_cap) OVER (PARTITION BY ins_date) AS share_pct,
       market_cap_dominance AS reported_pct,
       100 * market_cap / sum(market_cap) OVER (PARTITION BY ins_date) - market_cap_dominance
         AS diff_pct
FROM ({LOAD_QUOTES_SQL}) WHERE market_cap IS NOT NULL
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH l AS (SELECT * FROM ({LOAD_QUOTES_SQL}) WHERE percent_change_24h IS NOT NULL)
SELECT ins_date, 'gainer' AS direction, CAST(position AS INTEGER) AS position, quote_id,
       percent_change_24h, price
FROM (SELECT *, row_number() OVER (PARTITION BY ins_date
                                   ORDER BY percent_change_24h DESC, quote_id) AS position FROM l)
WHERE position <= 10
UNION ALL
SELECT ins_date, 'loser', CAST(position AS INTEGER), quote_id, percent_change_24h, price
FROM (SELECT *, row_number() OVER (PARTITION BY ins_date
                                   ORDER BY percent_change_24h ASC, quote_id) AS position FROM l)
WHERE position <= 10
"""

VOLUME_LEADERS_SQL = f"""
SELECT ins_date, CAST(position AS INTEGER) AS position, quote_id, volume_24h, volume_share FROM (
  SELECT *, row_number() OVER (PARTITION BY ins_date ORDER BY volume_24h DESC, quote_id)
              AS position,
            volume_24h / sum(volume_24h) OVER (PARTITION BY ins_date) AS volume_share
  FROM ({LOAD_QUOTES_SQL}) WHERE volume_24h IS NOT NULL)
WHERE position <= 20
"""

MONTHLY_ASSET_SUMMARY_SQL = f"""
SELECT quote_id, CAST(date_trunc('month', day) AS DATE) AS month, arg_min(close, day) AS first_close,
       arg_max(close, day) AS last_close, min(close) AS min_close, max(close) AS max_close,
       count(*) AS days,
       CASE WHEN arg_min(close, day) > 0 THEN arg_max(close, day) / arg_min(close, day) - 1 END
         AS month_return
FROM ({DAILY_CLOSE_SQL}) GROUP BY quote_id, date_trunc('month', day)
"""

FULLY_DILUTED_RATIO_SQL = f"""
SELECT quote_id, market_cap, fully_diluted_market_cap,
       market_cap / fully_diluted_market_cap AS ratio
FROM ({LOAD_QUOTES_SQL})
WHERE ins_date = (SELECT max(ins_date) FROM quote_history)
  AND market_cap IS NOT NULL AND fully_diluted_market_cap > 0
"""

LOG_PRICE_TREND_SQL = f"""
SELECT quote_id, n_days, slope_per_day, r2, exp(365 * slope_per_day) - 1 AS annual_growth FROM (
  SELECT quote_id, count(*) AS n_days,
         regr_slope(ln(close), CAST(day - DATE '1970-01-01' AS DOUBLE)) AS slope_per_day,
         CASE WHEN var_samp(ln(close)) > 0
              THEN pow(corr(CAST(day - DATE '1970-01-01' AS DOUBLE), ln(close)), 2) END AS r2
  FROM ({DAILY_CLOSE_SQL}) WHERE close > 0 GROUP BY quote_id)
WHERE n_days >= 30
"""

STALE_QUOTES_SQL = f"""
SELECT DISTINCT quote_id, ins_date, last_updated,
       CAST(ins_date - {UTC_DAY_SQL} AS INTEGER) AS lag_days
FROM quote_history
WHERE last_updated IS NOT NULL AND ins_date - {UTC_DAY_SQL} > 1
"""

PERCENT_CHANGE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT * FROM ({QUOTE_SERIES_SQL}) WHERE price IS NOT NULL),
c AS (SELECT quote_id, {UTC_DAY_SQL} AS day, arg_max(price, last_updated) AS close,
             arg_max_null(percent_change_24h, last_updated) AS reported
      FROM s GROUP BY 1, 2),
r AS (SELECT quote_id, day, reported, close,
             lag(day) OVER (PARTITION BY quote_id ORDER BY day) AS pday,
             lag(close) OVER (PARTITION BY quote_id ORDER BY day) AS pclose FROM c)
SELECT quote_id, day, reported, computed, reported - computed AS diff FROM (
  SELECT quote_id, day, reported,
         CASE WHEN close > 0 AND pclose > 0 THEN 100 * (close / pclose - 1) END AS computed
  FROM r WHERE day - pday = 1)
WHERE reported IS NOT NULL AND computed IS NOT NULL AND abs(reported - computed) > 1
"""

DEDUPLICATE_QUOTE_HISTORY_SQL = QUOTE_SERIES_SQL

RETURN_CORRELATION_TOP_SQL = f"""
WITH top AS (SELECT quote_id, row_number() OVER (ORDER BY market_cap DESC, quote_id) AS pos
             FROM ({LOAD_QUOTES_SQL})
             WHERE ins_date = (SELECT max(ins_date) FROM quote_history)
               AND market_cap IS NOT NULL
             QUALIFY pos <= 20),
r AS (SELECT quote_id, day, log_return FROM ({DAILY_RETURNS_SQL})
      WHERE log_return IS NOT NULL AND quote_id IN (SELECT quote_id FROM top)),
pairs AS (SELECT a.quote_id AS id_a, b.quote_id AS id_b FROM top a JOIN top b
          ON a.quote_id < b.quote_id),
stats AS (SELECT ra.quote_id AS id_a, rb.quote_id AS id_b, count(*) AS n_days,
                 corr(ra.log_return, rb.log_return) AS c, var_samp(ra.log_return) AS vx,
                 var_samp(rb.log_return) AS vy
          FROM r ra JOIN r rb ON ra.day = rb.day AND ra.quote_id < rb.quote_id
          GROUP BY 1, 2)
SELECT p.id_a, p.id_b, coalesce(s.n_days, 0) AS n_days,
       CASE WHEN s.n_days >= 20 AND s.vx > 0 AND s.vy > 0 THEN s.c END AS corr
FROM pairs p LEFT JOIN stats s USING (id_a, id_b)
"""

MARKET_BREADTH_DAILY_SQL = f"""
SELECT ins_date, count(*) FILTER (WHERE percent_change_24h > 0) AS advancers,
       count(*) FILTER (WHERE percent_change_24h < 0) AS decliners,
       count(*) FILTER (WHERE percent_change_24h = 0) AS unchanged,
       CASE WHEN count(*) FILTER (WHERE percent_change_24h < 0) > 0
            THEN count(*) FILTER (WHERE percent_change_24h > 0)
                 / count(*) FILTER (WHERE percent_change_24h < 0) END AS advance_decline_ratio
FROM ({LOAD_QUOTES_SQL}) WHERE percent_change_24h IS NOT NULL
GROUP BY ins_date
"""

VOLUME_CONCENTRATION_DAILY_SQL = f"""
SELECT ins_date, count(*) AS n_assets,
       sum(volume_24h * volume_24h) / (sum(volume_24h) * sum(volume_24h)) AS hhi,
       (sum(volume_24h) * sum(volume_24h)) / sum(volume_24h * volume_24h) AS effective_assets
FROM ({LOAD_QUOTES_SQL}) WHERE volume_24h > 0
GROUP BY ins_date
"""

