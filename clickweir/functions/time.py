"""Event-time arithmetic in UTC.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration.days} days {duration.seconds} seconds {duration.microseconds} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide an integer column. The result is exact over the full bigint range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to the timestamp ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(duration))


def time_diff(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of units from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), micros(unit))


def window_start(ts: Column | str, size: timedelta = HOUR) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``ts``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(size))))


def window_end(ts: Column | str, size: timedelta = HOUR) -> Column:
    """Return the tumbling window's exclusive end: the next UTC midnight for a one-day window."""
    return add_duration(window_start(ts, size), size)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), micros(DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(floor_div(F.unix_micros(ts), micros(HOUR)), F.lit(24)).cast("int")


def window_day(end: Column | str = "window_end") -> Column:
    """Return the UTC date of a window's last instant. A midnight end maps to the previous day."""
    return utc_day(add_duration(end, -MICROSECOND))


def utc_text(ts: Column | str) -> Column:
    """Format ``ts`` in UTC with at least one fractional digit, e.g. ``2025-03-30 02:00:00.0``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    text = (epoch + F.lit(MICROSECOND) * F.unix_micros(ts)).cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
