"""Row-offset differences over long ordered series, safe for very large keys.

``value - lag(value, n)`` over ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task. When one key holds a large share of the data (a leading asset quoted all day long),
that task holds it all. This operator computes the same result with bounded groups:

1. **Position.** Rows are numbered within ``(key, block)`` where ``block`` is a time bucket (one
   UTC hour by default). Block sizes are counted (partial aggregation) and turned into
   starting offsets on that small per-block table, then joined back on ``(key, block)``, giving
   each row its 0-based position in its key's series.
2. **Chunks with a halo.** Positions are cut into chunks of ``chunk_rows`` rows. The last ``h``
   rows of every chunk (``h`` = largest offset) are dealt to the next chunk as well, as read-only
   context, so each ``(key, chunk)`` window sees every row it needs.
3. **Lag.** ``lag`` runs over ``(key, chunk)`` windows ordered by position; halo rows are dropped.

Every shuffle is keyed by (key, block) or (key, chunk), so no task receives more than one block or
one chunk plus its halo, however the rows are spread over keys. The result equals the plain
window exactly; ``order`` must be unique within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.timestamps import utc_hour_start

DEFAULT_CHUNK_ROWS = 1 << 16


def series_positions(df: DataFrame, key: str, order: str, block: Column | None = None,
                     name: str = "__pos") -> DataFrame:
    """Add ``name``: 0-based position of each row within its key, ordered by ``order``."""
    block = utc_hour_start(order) if block is None else block
    blocked = df.withColumn("__block", block)
    sizes = blocked.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select(key, "__block",
                          F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy(key, "__block").orderBy(order)) - 1
    return (blocked.join(starts, on=[key, "__block"], how="inner")
            .withColumn(name, (F.col("__start") + within).cast("long"))
            .drop("__block", "__start"))


def row_offset_differences(df: DataFrame, key: str, order: str, value: str,
                           offsets: dict[str, int], block: Column | None = None,
                           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add one column per ``offsets`` entry: ``value`` minus ``value`` that many rows earlier in
    the key's series ordered by ``order``; NULL when there is no such row or either is NULL."""
    if not offsets:
        return df
    if min(offsets.values()) < 1:
        raise ValueError("offsets must be positive")
    halo_rows = max(offsets.values())
    chunk = max(int(chunk_rows), halo_rows)
    own = F.floor(F.col("__pos") / chunk)
    near_end = F.col("__pos") % chunk >= chunk - halo_rows
    dealt = series_positions(df, key, order, block).withColumn(
        "__chunk", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
    w = Window.partitionBy(key, "__chunk").orderBy("__pos")
    diffs = [(F.col(value) - F.lag(value, n).over(w)).alias(name) for name, n in offsets.items()]
    return (dealt.select(*df.columns, (F.col("__chunk") == own).alias("__own"), *diffs)
            .where("__own").drop("__own"))
