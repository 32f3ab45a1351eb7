"""UTC timestamp and date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    least,
    lit,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from plugtrace.functions.evaluation import reusable

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_DATETIME_TZ_PATTERN = _DATETIME_PATTERN + r"(Z|[+-]\d\d(:?\d\d)?)\z"
_DATETIME_NTZ_PATTERN = _DATETIME_PATTERN + r"\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds, defaulting to UTC. Return null if invalid."""
    text_with_tz = when(text.rlike(_DATETIME_TZ_PATTERN), text).when(
        text.rlike(_DATETIME_NTZ_PATTERN), concat(text, lit("Z"))
    )
    return text_with_tz.try_cast("timestamp")


@reusable
def format_time(time: Column | str) -> Column:
    """Format as ``2026-03-25T10:00:00+00:00``, including six-digit microseconds if nonzero."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(time), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    text = date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return replace(text, lit(".000000"), lit(""))


@reusable
def period_number(time: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the epoch."""
    return floor(unix_seconds(time) / seconds)


def day_number_to_date(epoch_day: Column) -> Column:
    """Convert a daily ``period_number`` (days since the epoch) to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


@reusable
def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_number_to_date(period_number(time, SECONDS_PER_DAY))


def format_day(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_format(date, "yyyy-MM-dd")


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def add_seconds(time: Column | str, seconds: float) -> Column:
    """Add elapsed seconds, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(time) + round(seconds * MICROS_PER_SECOND))


@reusable
def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def seconds_in_period(
    start: str, end: str, period_index: Column, seconds: int
) -> Column:
    """Return the overlap in seconds between an interval and a period, assuming they intersect."""
    period_start = timestamp_seconds(period_index * seconds)
    return seconds_between(
        greatest(start, period_start), least(end, add_seconds(period_start, seconds))
    )


def last_period_before(end: Column | str, seconds: int) -> Column:
    """Return the index of the last period overlapping an interval with an exclusive ``end``."""
    return period_number(add_seconds(end, -1 / MICROS_PER_SECOND), seconds)
