"""Top-k and positional slices within groups.

``row_number() <= k`` over a window lets Spark insert a ``WindowGroupLimit`` before the shuffle, so
each map task keeps at most k rows per group and a large group never ships whole to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, group: list[str], order: list[Column], start: int, limit: int,
              name: str = "position") -> DataFrame:
    """Rows numbered from 1 within each group by ``order``; positions start..start+limit-1."""
    if start < 1 or limit < 0:
        raise ValueError("start must be >= 1 and limit >= 0")
    last = start + limit - 1
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ranked = df.withColumn(name, rn).where(F.col(name) <= last)
    if start > 1:
        ranked = ranked.where(F.col(name) >= start)
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1."""
    return positions(df, group, order, 1, k, name)
