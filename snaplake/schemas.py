"""Explicit schemas: the listing envelope as landed, and the four base tables.

Listing documents are never schema-inferred: inference changes with each day's data (an all-null
``platform`` becomes a string, whole-number supplies become longs). Numeric fields the service
sends either as numbers or text (``max_supply``, ``tvl_ratio``, ``tvl``) are read as strings, which
keeps a JSON number's own digits.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATUS_STRUCT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("elapsed", T.IntegerType()),
    T.StructField("credit_count", T.IntegerType()),
    T.StructField("notice", T.StringType()),
    T.StructField("total_count", T.IntegerType()),
])

PLATFORM_STRUCT = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("token_address", T.StringType()),
])

# The twelve double measures of a currency entry, in table order.
QUOTE_MEASURES = [
    "price", "volume_24h", "volume_change_24h", "percent_change_1h", "percent_change_24h",
    "percent_change_7d", "percent_change_30d", "percent_change_60d", "percent_change_90d",
    "market_cap", "market_cap_dominance", "fully_diluted_market_cap",
]

QUOTE_ENTRY_STRUCT = T.StructType(
    [T.StructField(m, T.DoubleType()) for m in QUOTE_MEASURES]
    + [T.StructField("tvl", T.StringType()), T.StructField("last_updated", T.StringType())]
)

RECORD_STRUCT = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("num_market_pairs", T.IntegerType()),
    T.StructField("date_added", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("max_supply", T.StringType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("total_supply", T.DoubleType()),
    T.StructField("infinite_supply", T.BooleanType()),
    T.StructField("cmc_rank", T.IntegerType()),
    T.StructField("self_reported_circulating_supply", T.DoubleType()),
    T.StructField("self_reported_market_cap", T.DoubleType()),
    T.StructField("tvl_ratio", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("platform", PLATFORM_STRUCT),
    T.StructField("quote", T.MapType(T.StringType(), QUOTE_ENTRY_STRUCT)),
])

# One landed listing document.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("status", STATUS_STRUCT),
    T.StructField("data", T.ArrayType(RECORD_STRUCT)),
])


def with_text_values(dtype: T.DataType) -> T.DataType:
    """The same nesting with every single value read as text."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, with_text_values(f.dataType)) for f in dtype])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(with_text_values(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(T.StringType(), with_text_values(dtype.valueType))
    return T.StringType()

GENERAL_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("num_market_pairs", T.IntegerType()),
    T.StructField("date_added", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("max_supply", T.StringType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("total_supply", T.DoubleType()),
    T.StructField("infinite_supply", T.BooleanType()),
    T.StructField("cmc_rank", T.IntegerType()),
    T.StructField("self_reported_circulating_supply", T.DoubleType()),
    T.StructField("self_reported_market_cap", T.DoubleType()),
    T.StructField("tvl_ratio", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("ins_date", T.DateType()),
])

PLATFORM_SCHEMA = T.StructType([
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("token_address", T.StringType()),
    T.StructField("ins_date", T.DateType()),
])

QUOTE_SCHEMA = T.StructType(
    [T.StructField("quote_id", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in QUOTE_MEASURES]
    + [T.StructField("tvl", T.StringType()),
       T.StructField("last_updated", T.TimestampType()),
       T.StructField("ins_date", T.DateType())]
)

STATUS_SCHEMA = T.StructType([
    T.StructField("credit_count", T.IntegerType()),
    T.StructField("elapsed", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("notice", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("total_count", T.IntegerType()),
    T.StructField("ins_date", T.DateType()),
])

# Base table name -> (schema, name of the accumulated history table it is appended to).
BASE_TABLES = {
    "general": (GENERAL_SCHEMA, "asset_history"),
    "platform": (PLATFORM_SCHEMA, "platform_history"),
    "quote": (QUOTE_SCHEMA, "quote_history"),
    "statuslog": (STATUS_SCHEMA, "status_history"),
}

QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]
GENERAL_COLUMNS = [f.name for f in GENERAL_SCHEMA.fields]
PLATFORM_COLUMNS = [f.name for f in PLATFORM_SCHEMA.fields]
STATUS_COLUMNS = [f.name for f in STATUS_SCHEMA.fields]
