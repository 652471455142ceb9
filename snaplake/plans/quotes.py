"""Cleaned views of quote history shared by the marts and the market analytics.

* **Series**: one row per (asset, quote time) - reloads and reruns collapse to the row with the
  greatest load date, then the greatest price (NULL last). Rows without a quote time are dropped.
* **Load quotes**: one row per (asset, load date) - the newest quote of that load, then the
  greatest price. This reduces the leading asset's intraday quotes to one per load.
* **Daily closes**: per (asset, UTC day of the quote time) the price of the day's last series row.

Each is a grouped ``max`` over a struct whose leading fields are the ordering, so it aggregates
partially before the shuffle and a key's many rows never gather in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.timestamps import utc_date
from snaplake.schemas import QUOTE_COLUMNS

# Volatility is annualized over calendar days: the market trades every day.
ANNUALIZE_DAYS = 365
SQRT_YEAR = math.sqrt(ANNUALIZE_DAYS)


def _pick_max(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row greatest by ``order`` (NULL sorts lowest), then by the remaining columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in order + rest])


SERIES_KEYS = ["quote_id", "last_updated", "ins_date", "price"]


def quote_series(quotes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One quote per (quote_id, last_updated): greatest ins_date, then greatest price.

    With ``columns``, only those measures are carried (plus the four series keys). The choice of
    row depends on load date and price first, so the kept price is the same either way, and the
    scan reads only the columns asked for.
    """
    keep = QUOTE_COLUMNS if columns is None else SERIES_KEYS + [
        c for c in columns if c not in SERIES_KEYS]
    picked = _pick_max(quotes.select(*keep).where(F.col("last_updated").isNotNull()),
                       ["quote_id", "last_updated"], ["ins_date", "price"])
    return picked.select(*[c for c in QUOTE_COLUMNS if c in keep])


def chosen_quotes(quotes: DataFrame) -> DataFrame:
    """The rows that ``quote_series`` chooses, with all columns of ``quotes``."""
    return _pick_max(quotes, ["quote_id", "last_updated"], ["ins_date", "price"])


def load_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (quote_id, ins_date): greatest last_updated, then greatest price."""
    picked = _pick_max(quotes, ["quote_id", "ins_date"], ["last_updated", "price"])
    return picked.select(*QUOTE_COLUMNS)


def priced_series(quotes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Series rows with a price (carrying only ``columns`` when given)."""
    return quote_series(quotes, columns).where(F.col("price").isNotNull())


def daily_close(quotes: DataFrame) -> DataFrame:
    """Per (quote_id, UTC day): the last price of the day, its time and the day's quote count."""
    s = priced_series(quotes, ["percent_change_24h"]).withColumn("day", utc_date("last_updated"))
    return (s.groupBy("quote_id", "day")
            .agg(F.max(F.struct("last_updated", "price", "percent_change_24h")).alias("__last"),
                 F.count(F.lit(1)).alias("n_quotes"))
            .select("quote_id", "day", F.col("__last.price").alias("close"),
                    F.col("__last.last_updated").alias("close_time"), "n_quotes",
                    F.col("__last.percent_change_24h").alias("__reported_24h")))


def daily_closes(quotes: DataFrame) -> DataFrame:
    """``daily_close`` with its public columns only, reading only the series keys."""
    s = priced_series(quotes, []).withColumn("day", utc_date("last_updated"))
    return (s.groupBy("quote_id", "day")
            .agg(F.max(F.struct("last_updated", "price")).alias("__last"),
                 F.count(F.lit(1)).alias("n_quotes"))
            .select("quote_id", "day", F.col("__last.price").alias("close"),
                    F.col("__last.last_updated").alias("close_time"), "n_quotes"))


def daily_returns(quotes: DataFrame, closes: DataFrame | None = None) -> DataFrame:
    """Close-to-close simple and log returns between consecutive observed days of an asset.

    A daily series has at most one row per calendar day per asset, so its window per asset is
    bounded by the length of the history, not by how often the asset is quoted.
    """
    c = daily_closes(quotes) if closes is None else closes
    w = Window.partitionBy("quote_id").orderBy("day")
    prev = c.select("quote_id", "day", "close",
                    F.lag("day").over(w).alias("prev_day"),
                    F.lag("close").over(w).alias("prev_close"))
    positive = (F.col("close") > 0) & (F.col("prev_close") > 0)
    ratio = F.col("close") / F.col("prev_close")
    return (prev.where(F.col("prev_day").isNotNull())
            .select("quote_id", "day", "prev_day",
                    F.datediff("day", "prev_day").cast("int").alias("gap_days"),
                    F.when(positive, ratio - 1).alias("simple_return"),
                    F.when(positive, F.ln(ratio)).alias("log_return")))
