""""Latest" filters and high-water marks.

* ``latest_batch``: rows whose column equals the *table-wide* maximum (ties and repeats kept). The
  maximum is a scalar subquery, so on a table partitioned by that column the filter prunes
  partitions at run time.
* ``latest_per_key``: rows whose time equals *their key's* maximum (ties kept, NULL keys and times
  dropped). It aggregates the maximum per key (partial aggregation before the shuffle) and keeps
  matching rows with a semi join on (key, time). The join's shuffle hashes both columns, so a key
  holding a large share of the rows still spreads over many tasks, unlike a window partitioned by
  the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the greatest non-null value of ``column`` (NULL on empty input)."""
    return df.select(F.max(column)).scalar()


def latest_batch(df: DataFrame, column: str = "ins_date") -> DataFrame:
    """Rows whose ``column`` equals the table-wide maximum; empty or all-NULL input gives none."""
    return df.where(F.col(column) == high_water_mark(df, column))


def high_water_mark_by_key(df: DataFrame, keys: list[str], column: str,
                           alias: str | None = None) -> DataFrame:
    """Greatest ``column`` per key combination, NULL keys and values ignored."""
    cond = F.col(column).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.max(column).alias(alias or column))


def latest_per_key(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Rows whose ``column`` equals the greatest of their key; ties and repeats kept."""
    marks = high_water_mark_by_key(df, keys, column, "__hwm")
    cond = [df[k] == marks[k] for k in keys] + [df[column] == marks["__hwm"]]
    return df.join(marks, on=cond, how="left_semi")
