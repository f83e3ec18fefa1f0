"""Helpers for parsing, rounding and bucketing event timestamps.

All functions operate on instants and UTC dates, regardless of the session time zone. Column
arguments are column names or SQL expressions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from fleetvitals.functions.text import quote

TimestampLike = datetime | str

# Durations in seconds, and the number of microseconds per second.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The default report window. Timestamps outside it indicate a clock error and are treated as null.
MIN_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)
MAX_TIMESTAMP = datetime(2099, 12, 31, tzinfo=UTC)

# Server timestamp format, e.g. 2024-01-31T23:59:59.999Z
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"


def as_utc(value: TimestampLike) -> datetime:
    """Convert a datetime or ISO 8601 string to UTC. Naive values are assumed to be UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(value: TimestampLike) -> Column:
    """Return ``value`` as a timestamp literal."""
    return expr(f"TIMESTAMP '{as_utc(value).isoformat()}'")


def parse_timestamp(text: str) -> Column:
    """Parse ``text`` in the server timestamp format; return null for any other input."""
    pattern = quote(rf"\A{_TIMESTAMP_PATTERN}\z")
    return expr(f"try_cast(regexp_extract({text}, {pattern}, 0) AS timestamp)")


def extract_event_timestamp(event_data: str = "event_data") -> Column:
    """Extract the timestamp after an event's first ``timestamp="`` without parsing the XML."""
    pattern = quote(f'timestamp="({_TIMESTAMP_PATTERN})?')
    return expr(f"try_cast(regexp_extract({event_data}, {pattern}, 1) AS timestamp)")


def resolve_event_ts() -> Column:
    """Return ``event_ts``, falling back to the XML timestamp; null if missing or out of range."""
    timestamp = coalesce("event_ts", extract_event_timestamp())
    return when(
        timestamp.between(
            timestamp_literal(MIN_TIMESTAMP), timestamp_literal(MAX_TIMESTAMP)
        ),
        timestamp,
    )


def round_event_time(timestamp: str = "event_ts") -> Column:
    """Round to the nearest minute as the servers do: 29.998 seconds rounds down, 29.999 up."""
    return floor_time(f"{timestamp} + INTERVAL 30001 MILLISECONDS", MINUTE)


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, counted from the Unix epoch."""
    return expr(_block(timestamp, bucket_seconds))


def floor_time(timestamp: str, bucket_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its bucket of ``bucket_seconds`` seconds."""
    return expr(
        f"timestamp_seconds({_block(timestamp, bucket_seconds)} * {bucket_seconds})"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return expr(f"date_from_unix_date(int({_block(timestamp, DAY)}))")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of day of ``timestamp``."""
    return expr(f"tinyint(pmod({_block(timestamp, HOUR)}, 24))")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def _block(timestamp: str, bucket_seconds: int) -> str:
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"
