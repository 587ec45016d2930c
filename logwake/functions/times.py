"""Time arithmetic in UTC.

All functions operate on epoch seconds, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def period_index(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the epoch-aligned period containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to ``timestamp``."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)
