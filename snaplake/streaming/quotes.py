"""Continuously maintained quote tables over a stream of quote rows.

Quote rows arrive in any order and may repeat (reruns) or come late (a quote loaded days after
its time). Each job keeps a keyed Parquet table and merges every micro-batch into it with
``foreachBatch``: only the partitions the batch touches are read, reduced per key and written anew.
A change takes effect at once or not at all, and a merge keeps the greatest row per key, so a batch
replayed after a failure gives the same table. The checkpoint makes a restart skip files already
processed.

* latest quotes  - key quote_id; newest quote time, then load date, then price.
* deduplicated   - key (quote_id, last_updated); greatest load date, then price.
* hourly bars    - rebuilt for every touched quote day from the deduplicated table, so late quotes
                   update their hour and a bar whose quotes were withdrawn is gone.
* price alerts   - rebuilt likewise: one per deduplicated quote, corrected or withdrawn with it.
* market totals  - per load day, recomputed from one quote per (asset, load day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.timestamps import utc_date
from snaplake.plans.market import hourly_bars, market_totals_daily
from snaplake.schemas import QUOTE_SCHEMA
from snaplake.session import output_root
from snaplake.sources import files
from snaplake.sources.versioned import VersionedTable, label, upsert

LATEST_BUCKETS = 32
ALERT_THRESHOLD = 5.0


def quote_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(QUOTE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def latest_table(spark: SparkSession, path: str) -> VersionedTable:
    """Each asset's newest quote."""
    return VersionedTable(spark, path, QUOTE_SCHEMA)


def series_table(spark: SparkSession, path: str) -> VersionedTable:
    """One quote per asset and quote time, or per asset and load date."""
    return VersionedTable(spark, path, QUOTE_SCHEMA)


def bars_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "quote_id int, hour_start timestamp, open double, high double, "
                          "low double, close double, n_quotes bigint, avg_volume_24h double")


def alerts_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "quote_id int, last_updated timestamp, price double, "
                          "percent_change_1h double, direction string")


def totals_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "ins_date date, n_assets bigint, total_market_cap double, "
                          "total_volume_24h double, top_id int, top_share double")


def merge_latest_quotes(batch: DataFrame, latest: VersionedTable) -> None:
    rows = batch.where(F.col("last_updated").isNotNull())
    upsert(latest, rows, ["quote_id"], ["last_updated", "ins_date", "price"],
           files.key_bucket(["quote_id"], LATEST_BUCKETS))


def merge_series(batch: DataFrame, series: VersionedTable) -> list[str]:
    """Merge quotes into the deduplicated series, held by quote day; returns the days touched."""
    rows = batch.where(F.col("last_updated").isNotNull())
    return upsert(series, rows, ["quote_id", "last_updated"], ["ins_date", "price"],
                  utc_date("last_updated"))


def stream_latest_quotes(spark: SparkSession, source: str, path: str, checkpoint: str, **kw):
    latest = latest_table(spark, path)
    return _start(quote_stream(spark, source, kw.get("max_files_per_trigger")),
                  lambda b, e: merge_latest_quotes(b, latest), checkpoint)


def stream_dedup_quotes(spark: SparkSession, source: str, path: str, checkpoint: str, **kw):
    series = series_table(spark, path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        merge_series(batch, series)

    return _start(quote_stream(spark, source, kw.get("max_files_per_trigger")), process, checkpoint)


def stream_hourly_bars(spark: SparkSession, source: str, path: str, checkpoint: str, **kw):
    series, bars = series_table(spark, f"{path}_series"), bars_table(spark, path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        days = merge_series(batch, series)
        bars.replace(hourly_bars(series.read(days)), label(utc_date("hour_start")), days)

    return _start(quote_stream(spark, source, kw.get("max_files_per_trigger")), process,
                  checkpoint)


def price_alerts(series: DataFrame) -> DataFrame:
    """Quotes whose reported one-hour move reaches the threshold either way."""
    moved = series.where(F.abs(F.col("percent_change_1h")) >= ALERT_THRESHOLD)
    return moved.select(
        "quote_id", "last_updated", "price", "percent_change_1h",
        F.when(F.col("percent_change_1h") > 0, "up").otherwise("down").alias("direction"))


def stream_price_alerts(spark: SparkSession, source: str, path: str, checkpoint: str, **kw):
    series, alerts = series_table(spark, f"{path}_series"), alerts_table(spark, path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        days = merge_series(batch, series)
        alerts.replace(price_alerts(series.read(days)), label(utc_date("last_updated")), days)

    return _start(quote_stream(spark, source, kw.get("max_files_per_trigger")), process,
                  checkpoint)


def stream_daily_market_totals(spark: SparkSession, source: str, path: str, checkpoint: str,
                               **kw):
    loads, totals = series_table(spark, f"{path}_load_quotes"), totals_table(spark, path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        days = upsert(loads, batch, ["quote_id", "ins_date"], ["last_updated", "price"], F.col("ins_date"))
        totals.replace(market_totals_daily(loads.read(days)), label(F.col("ins_date")), days)

    return _start(quote_stream(spark, source, kw.get("max_files_per_trigger")), process,
                  checkpoint)


# --------------------------------------------------------------------------------------------
# Jobs over a table folder
# --------------------------------------------------------------------------------------------

def quote_source(root: str) -> str:
    """Quote files landing in ``root``: ``<root>/quote_history*.parquet``."""
    return f"{root.rstrip('/')}/quote_history*.parquet"


def _run(spark: SparkSession, root: str, name: str, starter, out_root: str | None,
         max_files_per_trigger: int | None) -> str:
    out = f"{output_root(spark, root, out_root)}/{name}"
    query = starter(spark, quote_source(root), f"{out}/table", f"{out}/checkpoint",
                    max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return f"{out}/table"


def run_stream_latest_quotes(spark, root, out_root=None, max_files_per_trigger=None):
    """Run the latest-quote stream over ``root`` to the end of its files; return the table."""
    path = _run(spark, root, "stream_latest_quotes", stream_latest_quotes, out_root,
                max_files_per_trigger)
    return latest_table(spark, path).read()


def run_stream_dedup_quotes(spark, root, out_root=None, max_files_per_trigger=None):
    """Run the deduplicating stream over ``root``; return (quote_id, last_updated, price, ins_date)."""
    path = _run(spark, root, "stream_dedup_quotes", stream_dedup_quotes, out_root,
                max_files_per_trigger)
    return series_table(spark, path).read().select("quote_id", "last_updated", "price", "ins_date")


def run_stream_hourly_bars(spark, root, out_root=None, max_files_per_trigger=None):
    """Run the hourly-bar stream over ``root``; return the bars table."""
    path = _run(spark, root, "stream_hourly_bars", stream_hourly_bars, out_root,
                max_files_per_trigger)
    return bars_table(spark, path).read()


def run_stream_price_alerts(spark, root, out_root=None, max_files_per_trigger=None):
    """Run the price-alert stream over ``root``; return the alerts that stand."""
    path = _run(spark, root, "stream_price_alerts", stream_price_alerts, out_root,
                max_files_per_trigger)
    return alerts_table(spark, path).read()


def run_stream_daily_market_totals(spark, root, out_root=None, max_files_per_trigger=None):
    """Run the market-totals stream over ``root``; return the per-day totals."""
    path = _run(spark, root, "stream_daily_market_totals", stream_daily_market_totals, out_root,
                max_files_per_trigger)
    return totals_table(spark, path).read()
