"""Date and time arithmetic that doesn't depend on the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, month, trunc, unix_micros, year

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(EPOCH) + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the tumbling window of ``period_seconds`` that contains a ``timestamp_ntz``."""
    return floor(
        (timestamp - timestamp_ntz_lit(datetime.min)).cast("bigint") / period_seconds
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential calendar month index, so that differences ignore the day of the month."""
    return year(date) * 12 + month(date)
