"""Reusable DataFrame operators built from Spark's own joins, aggregates and windows."""

from snaplake.operators.latest import (
    high_water_mark,
    high_water_mark_by_key,
    latest_batch,
    latest_per_key,
)
from snaplake.operators.sequence import row_offset_differences, series_positions
from snaplake.operators.topk import positions, top_k

__all__ = [
    "high_water_mark", "high_water_mark_by_key", "latest_batch", "latest_per_key",
    "row_offset_differences", "series_positions", "positions", "top_k",
]
