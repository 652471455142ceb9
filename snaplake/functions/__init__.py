"""Column-expression builders; all evaluate inside the JVM (no Python UDFs)."""

from snaplake.functions.keys import NULL_SENTINEL, add_surrogate_key, surrogate_key
from snaplake.functions.timestamps import (
    is_unparseable_instant,
    parse_instant,
    utc_date,
    utc_hour_start,
    utc_month_start,
    utc_text,
)

__all__ = [
    "NULL_SENTINEL", "add_surrogate_key", "surrogate_key", "is_unparseable_instant",
    "parse_instant", "utc_date", "utc_hour_start", "utc_month_start", "utc_text",
]
