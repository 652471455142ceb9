"""The marts' joins of assets to quotes.

* ``join_asset_quotes``: inner equi-join on the asset id alone; repeated ids multiply.
* ``join_latest``: each left row joined to the *newest* right rows of its key. Written in SQL as a
  correlated ``max`` inside ``JOIN ... ON``, which Spark does not decorrelate; here the newest
  rows per key are found first (aggregate + semi join, ties kept) and then equi-joined. The left
  side's own time plays no part, so this is not an as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.latest import latest_per_key


def join_asset_quotes(assets: DataFrame, quotes: DataFrame, asset_key: str = "gen_id",
                      quote_key: str = "quote_id") -> DataFrame:
    """``assets`` aliased ``a`` joined to ``quotes`` aliased ``q`` on the id alone."""
    a, q = assets.alias("a"), quotes.alias("q")
    return a.join(q, F.col(f"a.{asset_key}") == F.col(f"q.{quote_key}"), "inner")


def join_latest(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                right_time: str) -> DataFrame:
    """``left`` (alias ``a``) joined to the newest rows of ``right`` per key (alias ``q``)."""
    newest = latest_per_key(right, [right_key], right_time)
    return join_asset_quotes(left, newest, left_key, right_key)
