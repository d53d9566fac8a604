"""Parsing and formatting of ISO-8601 event timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_MINUTE_SECOND_PATTERN = r"[0-5]\d"
_ZONE_PATTERN = rf"(?:Z|[+-]{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN})"

# 2025-06-12, optionally followed by a time such as T12:30, " 12:30:05.25Z" or T12:30:05+05:45.
_EXTENDED_ISO_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}(?::{_MINUTE_SECOND_PATTERN}(?:\.\d+)?)?{_ZONE_PATTERN}?)?\z"

# 20250612T123005
_COMPACT_ISO_PATTERN = rf"^(?!0000)\d{{8}}T{_HOUR_PATTERN}{_MINUTE_SECOND_PATTERN}{_MINUTE_SECOND_PATTERN}\z"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string to a UTC timestamp truncated to milliseconds, or null if it is invalid.

    Spark's built-in cast accepts invalid input (a bare year, a bare time, padding) and rejects valid input
    (a zone directly after the minutes, offsets beyond 18 hours). The format is therefore validated first,
    and the zone offset is stripped and applied separately.
    """
    sign = F.substring(text, -6, 1)
    has_offset = (F.length(text) > 16) & sign.isin("+", "-")
    offset_minutes = F.substring(text, -5, 2).cast("long") * 60 + F.substring(
        text, -2, 2
    ).cast("long")
    offset_millis = F.when(
        has_offset, offset_minutes * F.when(sign == "-", -60_000).otherwise(60_000)
    ).otherwise(0)
    local_time = F.when(has_offset, F.left(text, F.length(text) - 6)).otherwise(
        F.rtrim(text, F.lit("Z"))
    )
    extended = F.timestamp_millis(
        F.unix_millis(local_time.try_cast("timestamp")) - offset_millis
    )
    compact = F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss"))
    return F.when(text.rlike(_EXTENDED_ISO_PATTERN), extended).when(
        text.rlike(_COMPACT_ISO_PATTERN), compact
    )


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 UTC string with microseconds and no zone suffix."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
