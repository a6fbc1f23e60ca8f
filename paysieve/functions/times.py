"""Epoch-based time arithmetic, so that results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MILLIS = 1_000
MICROS = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_millis(timestamp: datetime) -> int:
    """Convert ``timestamp``, which must be timezone-aware, to whole epoch milliseconds."""
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


MIN_EPOCH_SECOND = epoch_millis(datetime.min.replace(tzinfo=UTC)) // MILLIS
_MAX_EPOCH_SECOND = epoch_millis(datetime.max.replace(tzinfo=UTC)) // MILLIS
_YEAR_9999_MILLIS = epoch_millis(datetime(9999, 1, 1, tzinfo=UTC))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity; never overflows."""
    return _div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward positive infinity; never overflows."""
    return _div(dividend, divisor) + (dividend % divisor > 0).cast("long")


def event_time(millis: Column) -> Column:
    """Truncate epoch millis toward zero to a whole-second timestamp; null outside years 1-9999."""
    seconds = _div(millis, MILLIS)
    return F.timestamp_seconds(
        F.when(seconds.between(MIN_EPOCH_SECOND, _MAX_EPOCH_SECOND), seconds)
    )


def is_plausible_timestamp(millis: Column) -> Column:
    """Check whether a timestamp is in years 1970-9998, where windows around it are also valid."""
    return (millis >= 0) & (millis < _YEAR_9999_MILLIS)


def seconds_before(timestamp: Column, seconds: int) -> Column:
    """Subtract elapsed ``seconds`` from ``timestamp``, regardless of clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) - seconds * MICROS)


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` from the epoch to ``timestamp``."""
    return floor_div(F.unix_seconds(timestamp), seconds)


def period_start(timestamp: Column, seconds: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def epoch_day(millis: Column) -> Column:
    """Convert epoch milliseconds to whole UTC days since the epoch."""
    return floor_div(millis, DAY * MILLIS)


def hour_of_day(millis: Column) -> Column:
    """Return the UTC hour, 0 to 23, of a timestamp in epoch milliseconds."""
    return _div(F.pmod(millis, F.lit(DAY * MILLIS)), HOUR * MILLIS)
