"""UTC time arithmetic on epoch seconds, which is cheaper per row than calendar truncation."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC. Defaults to the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def floor_to_minute(dt: datetime) -> datetime:
    """Truncate a datetime to the minute."""
    return dt.replace(second=0, microsecond=0)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (to_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that does not depend on the local time zone."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of the given length that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the inclusive start of the epoch-aligned period that contains the timestamp."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def period_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned period that contains the timestamp."""
    return F.timestamp_seconds((period_index(timestamp, seconds) + 1) * seconds)


def alias_with_watermark(
    df: DataFrame, event_time_col: str, timestamp: Column, name: str
) -> Column:
    """Alias a derived timestamp and propagate the watermark of ``event_time_col`` to it, if there is one.

    A streaming aggregation on the result then evicts each group's state once the watermark passes it. Spark
    records the watermark in column metadata and only propagates it automatically through its built-in ``window``.
    Select the result before grouping by it, or the metadata is lost.
    """
    return timestamp.alias(name, metadata=df.schema[event_time_col].metadata)


def clamp_to_epoch(timestamp: Column) -> Column:
    """Clamp a timestamp to just after the epoch. Watermarks start at the epoch and would drop logs from a reset clock."""
    return F.greatest(timestamp, F.timestamp_seconds(F.lit(1)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def collect_utc_dates(timestamp: Column | str) -> Column:
    """Aggregate timestamps into an array of distinct UTC dates, as ISO strings."""
    return F.collect_set(utc_date(timestamp)).cast("array<string>")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day (0 to 23) of a timestamp."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")
