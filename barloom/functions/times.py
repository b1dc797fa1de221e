"""UTC calendar arithmetic on epoch offsets, so that no result depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds of the first instant of year 1 and of the last second of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(dt))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_time(day: Column | str, seconds: int = 0) -> Column:
    """Return the timestamp ``seconds`` after 00:00 UTC on ``day``."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY + seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval of length ``seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    second_of_day = pmod(unix_seconds(timestamp), lit(DAY))
    time_str = format_string(
        " %02d:%02d:%02d",
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return concat(utc_day(timestamp).cast("string"), time_str)


def format_compact_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYYMMDDTHHMMSSZ``."""
    return concat(translate(format_utc(timestamp), " -:", "T"), lit("Z"))


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def from_epoch(seconds: Column) -> Column:
    """Convert whole epoch seconds to a timestamp; null outside years 1 to 9999, e.g. for epoch milliseconds."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def parse_any_time(text: Column) -> Column:
    """Parse a UTC timestamp from ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or up to ten digits of epoch seconds."""
    return (
        when(
            text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
            concat(text, lit("Z")).try_cast("timestamp"),
        )
        .when(text.rlike(r"\A\d{1,10}\z"), timestamp_seconds(text.try_cast("bigint")))
        .otherwise(utc_time(parse_day(text)))
    )
