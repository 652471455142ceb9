"""Deterministic surrogate keys for model rows.

A key is the lower-case hex MD5 of its fields' text joined by ``-``: integers in decimal, dates as
``yyyy-MM-dd``, timestamps as UTC ``yyyy-MM-dd HH:mm:ss.SSS``, strings unchanged, and NULL written as
the sentinel below. Fields are coalesced before joining, since ``concat_ws`` would skip NULLs and
make ``(NULL, 'a')`` and ``('a', NULL)`` collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.functions.timestamps import utc_text

# Text standing in for a NULL field; the same value the warehouse's key macro uses.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def key_text(column: Column, dtype: T.DataType) -> Column:
    """The text a field contributes to a key."""
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        text = utc_text(column) if isinstance(dtype, T.TimestampType) else F.date_format(
            column, "yyyy-MM-dd HH:mm:ss.SSS")
    elif isinstance(dtype, T.StringType):
        text = column
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(NULL_SENTINEL))


def surrogate_key(df: DataFrame, columns: list[str]) -> Column:
    """MD5 key over ``columns`` of ``df`` (names may be qualified, e.g. ``q.last_updated``)."""
    parts = [key_text(df[c], df.select(c).schema.fields[0].dataType) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def add_surrogate_key(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Prepend key column ``name`` built from ``columns``."""
    return df.select(surrogate_key(df, columns).alias(name), *df.columns)
