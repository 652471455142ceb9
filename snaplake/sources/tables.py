"""Reading the input tables: landed responses, flat history tables and the partitioned lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.session import table_path

# Base table -> name of its flat accumulated history table.
HISTORY_TABLES = {
    "general": "asset_history",
    "platform": "platform_history",
    "quote": "quote_history",
    "statuslog": "status_history",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; projections and filters push into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed listing responses: response_id, source_file, ins_date, landed_at, body."""
    return read_table(spark, root, "listing_responses")


def read_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Flat history of base table ``table`` (general, platform, quote or statuslog)."""
    return read_table(spark, root, HISTORY_TABLES[table])
