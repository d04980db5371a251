"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first and last epoch second of the years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to whole seconds.

    Return null outside the years 1-9999.
    """
    seconds = F.call_function("div", millis, F.lit(1000))
    return F.timestamp_seconds(
        F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the timestamp's period index since the epoch; ``duration`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its period of length ``duration``."""
    return F.timestamp_seconds(
        period_number(timestamp, duration) * int(duration.total_seconds())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week of a timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by `micros_between`."""
    return duration // timedelta(microseconds=1)


def dates_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of all dates in the inclusive range, or null if the range is empty."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))
