"""Time text parsing and UTC calendar helpers.

The listing service writes instants as ``yyyy-MM-ddTHH:mm:ss``, an optional fraction of one to
three digits, then ``Z`` or an offset ``+HH:MM``. Anything else - missing seconds, a space instead
of ``T``, ``n/a``, empty text, impossible dates - is not a time and becomes NULL. The result is an
instant, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a time text; the calendar check is left to the parser.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$"
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Parse listing time text to a timestamp; NULL for anything not of the accepted shape."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(t, F.lit(_PARSE_FORMAT)))


def is_unparseable_instant(text: Column | str) -> Column:
    """True for non-null text that is not a valid instant (empty text included)."""
    t = _col(text)
    return t.isNotNull() & parse_instant(t).isNull()


def _start_of(ts: Column | str, micros: int) -> Column:
    """Microseconds since 1970 at which the instant's period of length ``micros`` began.

    Counted on the instant itself: local wall time repeats an hour when clocks go back.
    """
    since_epoch = F.unix_micros(_col(ts))
    return since_epoch - F.pmod(since_epoch, F.lit(micros))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    seconds = (F.unix_micros(_col(ts)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date((_start_of(ts, DAY_MICROS) / DAY_MICROS).cast("int"))


def utc_month_start(ts_or_date: Column | str) -> Column:
    """First day of the UTC month of an instant or a date."""
    return F.trunc(_col(ts_or_date), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(_start_of(ts, HOUR_MICROS))


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format an instant as UTC text (milliseconds kept, e.g. ``2024-01-04 00:00:00.120``)."""
    return F.date_format(utc_wall_clock(ts), fmt)
