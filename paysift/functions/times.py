"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_timestamp`` and similar functions first convert to the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid time zone conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, substring_index, trunc

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros(span: timedelta) -> int:
    """Convert ``span`` to microseconds."""
    return span // timedelta(microseconds=1)


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(count: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_epoch_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * count


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide an integer, including negative values, without casting to double."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the window of length ``period`` containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(to_epoch_micros(timestamp), micros(period))


def truncate_to_period(timestamp: Column, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its second, hour or other ``period``."""
    return from_epoch_micros(period_index(timestamp, period) * micros(period))


def truncate_to_day(timestamp: Column) -> Column:
    """Return the calendar day as a date."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(truncate_to_day(timestamp), "month")


def format_month(month: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(month.cast("string"), "-", 2)
