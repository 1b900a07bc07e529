"""Timestamp parsing, bucketing and formatting, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_WITH_OFFSET_PATTERN = rf"\A{_DATETIME_PATTERN}(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_WITHOUT_OFFSET_PATTERN = rf"\A(?:{_DATETIME_PATTERN}|\d{{4}}(?:-\d\d){{0,2}})\z"
_YEAR_START_TEMPLATE = "0000-01-01T00:00:00"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp; return null for any other input.

    Strings without an offset are treated as UTC, and a bare date, month or year resolves to the
    start of that period. The format is validated first because a plain cast would use the session
    time zone and interpret ``10:30`` as a time on the current date.
    """
    trimmed = F.trim(text)
    default_suffix = F.substr(F.lit(_YEAR_START_TEMPLATE), F.length(trimmed) + 1)
    normalized = (
        F.when(_matches_producer_format(text), text)
        .when(trimmed.rlike(_WITH_OFFSET_PATTERN), trimmed)
        .when(
            trimmed.rlike(_WITHOUT_OFFSET_PATTERN),
            F.concat(trimmed, default_suffix, F.lit("Z")),
        )
    )
    return normalized.try_cast("timestamp_ltz")


def _matches_producer_format(text: Column) -> Column:
    """Check for the format ``2026-03-05T18:04:09.250317+00:00`` much more cheaply than a regex.

    If these five checks pass, the cast succeeds only when the rest of the string is valid too.
    """
    raw_bytes = text.cast("binary")
    return (
        (F.length(raw_bytes) == 32)
        & text.endswith("+00:00")
        & (F.substring(raw_bytes, 5, 1) == b"-")
        & (F.substring(raw_bytes, 20, 1) == b".")
        & F.substring(raw_bytes, 26, 1).between(b"0", b"9")
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(period: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_number`."""
    return F.timestamp_seconds(period * period_seconds)


def to_local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    return F.date_from_unix_date(
        period_number(_to_local_time(timestamp, time_zone), DAY)
    )


def format_timestamp(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in a time zone, truncated to whole seconds."""
    seconds = F.unix_seconds(_to_local_time(timestamp, time_zone))
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def report_timestamp(report_time: datetime | None = None) -> Column:
    """Return ``report_time`` as a column, defaulting to the current processing time."""
    return F.current_timestamp() if report_time is None else F.lit(report_time)


def _to_local_time(timestamp: Column | str, time_zone: str) -> Column | str:
    return (
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )
