"""Timestamp parsing and date arithmetic in UTC, independent of the host or session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp formats sent by devices. Most digit validation is left to the cast.
_COMMON_ISO_PATTERN = (
    r"\A....-..-..[T ]..:..:\d\d(?:(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d))?\z"
)
_ZONELESS_LENGTH = len("yyyy-mm-dd hh:mm:ss")
_GENERAL_ISO_PATTERN = r"\A\s*(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)\s*\z"
# (pattern, suffix) pairs that fill in a missing time, missing seconds and a missing UTC offset.
_ISO_COMPLETION_RULES = (
    (r"\A.{10}\z", "T00:00"),
    (r"\A.{16}(?!:)", ":00"),
    (r"\A.{19}[.\d]*\z", "Z"),
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def parse_time(text: Column) -> Column:
    """Parse ISO-8601 text as a timestamp, or null if invalid. The time defaults to midnight and the offset to UTC.

    A plain cast would use the session time zone for text without an offset and accept invalid input such as ``2025``
    or ``12:30``, so the text is validated and normalized first. Common formats take a fast path that skips the rewrites.
    """
    normalized = regexp_extract(text, _GENERAL_ISO_PATTERN, 1)
    for pattern, suffix in _ISO_COMPLETION_RULES:
        normalized = regexp_replace(normalized, pattern, f"$0{suffix}")
    fast_path = when(
        octet_length(text) == _ZONELESS_LENGTH, concat(text, lit("Z"))
    ).otherwise(text)
    return (
        when(text.rlike(_COMMON_ISO_PATTERN), fast_path)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the period index since the Unix epoch (negative before it). ``duration`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / (duration // SECOND))


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return timestamp_micros(period_index * to_micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its period of length ``duration``."""
    return period_start(period_number(timestamp, duration), duration)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), 24).cast("int")


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the hour of day in ``time_zone``, accounting for daylight saving time."""
    return utc_hour(from_utc_timestamp(timestamp, time_zone))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))


def is_weekend(timestamp: Column | str) -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with second precision and no offset, e.g. ``2025-04-03 08:05:00``."""
    return timestamp_add("SECOND", unix_seconds(timestamp), _epoch_ntz()).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with microsecond precision, e.g. ``2025-04-03T08:00:05.250000Z``."""
    fraction = lpad(
        pmod(unix_micros(timestamp), to_micros(SECOND)).cast("string"), 6, "0"
    )
    return concat(
        replace(format_utc(timestamp), lit(" "), lit("T")), lit("."), fraction, lit("Z")
    )


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
