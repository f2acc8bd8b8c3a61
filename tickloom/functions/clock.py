"""Time helpers that use epoch milliseconds to keep results independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_from_unix_date, lit, pmod

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_millis(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, avoiding the precision loss of floating-point division."""
    return call_function("div", dividend, lit(divisor))


def floor_to(millis: Column | str, interval_ms: int) -> Column:
    """Round ``millis`` down to the start of its epoch-aligned interval of length ``interval_ms``."""
    millis = col(millis) if isinstance(millis, str) else millis
    return millis - pmod(millis, lit(interval_ms))


def utc_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(integer_divide(floor_to(millis, DAY), DAY).cast("int"))
