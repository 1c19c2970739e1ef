"""Arithmetic on epoch seconds. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

# The hour in which the year 2100 begins.
_MAX_HOUR = 1_139_568
# The seconds in which the year 1 begins and the year 9999 ends.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_WATERMARK_OFFSET_SECONDS = 40_000_000 * DAY


def floor_to(value: Column, step: int) -> Column:
    """The greatest multiple of ``step`` that is not above the integer ``value``."""
    return value - F.pmod(value, step)


def ceil_to(value: Column, step: int) -> Column:
    """The smallest multiple of ``step`` that is not below the integer ``value``."""
    return value + F.pmod(-value, step)


def hour_number(seconds: Column) -> Column:
    """Whole hours since 1970, to partition by. Absurd times share the first and the last hour."""
    return F.greatest(F.lit(0), F.least(F.floor(seconds / HOUR), F.lit(_MAX_HOUR)))


def to_watermark_timestamp(seconds: Column) -> Column:
    """A time as a timestamp for watermarks, moved into the future by a fixed number of days.

    A watermark starts at 1970, so any time before that would be late from the start. Times more
    than 100,000 years away are clamped, where an overflow would stop a stream.
    """
    clamped = F.greatest(
        F.lit(1 - _WATERMARK_OFFSET_SECONDS),
        F.least(seconds, F.lit(_WATERMARK_OFFSET_SECONDS)),
    )
    return F.timestamp_seconds(clamped + _WATERMARK_OFFSET_SECONDS)


def _clamp_to_calendar_range(seconds: Column) -> Column:
    return F.greatest(F.lit(_FIRST_SECOND), F.least(seconds, F.lit(_LAST_SECOND)))


def utc_day(seconds: Column) -> Column:
    """The UTC day of a time, such as ``2025-03-29``. Absurd times get the first or the last day."""
    return F.date_from_unix_date(
        F.floor(_clamp_to_calendar_range(seconds) / DAY).cast("int")
    ).cast("string")


def utc_hour(seconds: Column) -> Column:
    """The UTC hour of a time, such as ``2025-03-29T21``."""
    hour = F.floor(F.pmod(_clamp_to_calendar_range(seconds), DAY) / HOUR).cast("string")
    return F.concat(utc_day(seconds), F.lit("T"), F.lpad(hour, 2, "0"))
