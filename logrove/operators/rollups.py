"""Log aggregations for charts and status pages.

All of them use map-side partial aggregation, so a skewed service that writes a third of all logs
adds no extra load on a reducer. The unsorted aggregations also support streaming DataFrames.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.functions.clock import (
    HOUR,
    MINUTE,
    to_utc,
    timestamp_literal,
    alias_with_watermark,
    period_index,
    period_start,
    utc_date,
)
from logrove.functions.numbers import ERROR_COUNT_BANDS, ERROR_RATE_BANDS, percentage
from logrove.operators.ranking import top_k
from logrove.operators.search import filter_lookback, filter_service
from logrove.operators.time_ranges import filter_before
from logrove.settings import DEFAULT_LOOKBACK_HOURS, HEALTH_TIMEOUT_SECONDS

# Log levels are free text. Only these exact values are recognized.
ERROR, WARN, INFO, DEBUG = STANDARD_LEVELS = ("ERROR", "WARN", "INFO", "DEBUG")

TOP_ERRORS_LIMIT = 20


def is_error() -> Column:
    """Return a predicate that matches rows whose level is exactly ``ERROR``."""
    return F.col("level") == ERROR


def list_services(logs: DataFrame) -> DataFrame:
    """Return the distinct service names in sorted order."""
    return logs.select("service").distinct().orderBy("service")


def count_by_hour(
    logs: DataFrame, *group_cols: str, name: str = "log_count"
) -> DataFrame:
    """Count rows grouped by clock hour and ``group_cols``."""
    hour_start = alias_with_watermark(
        logs, "timestamp", period_start("timestamp", HOUR), "hour_start"
    )
    return (
        logs.select("*", hour_start)
        .groupBy("hour_start", *group_cols)
        .agg(F.count("*").alias(name))
    )


def hourly_level_counts(
    logs: DataFrame,
    *,
    service: str | None = None,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Count rows per hour and level over the last ``hours``, newest hour first."""
    recent_logs = filter_service(filter_lookback(logs, hours, now), service)
    return count_by_hour(recent_logs, "level").orderBy(F.desc("hour_start"), "level")


def pivot_level_counts(level_counts: DataFrame) -> DataFrame:
    """Pivot hourly counts into one column per standard level.

    Other levels are not counted, but an hour that contains only those still gets a row of zeros.
    """
    level_aggs = [
        F.sum(F.when(F.col("level") == level, F.col("log_count")).otherwise(0)).alias(
            f"{level.lower()}_count"
        )
        for level in STANDARD_LEVELS
    ]
    return level_counts.groupBy("hour_start").agg(*level_aggs)


def count_by_minute(logs: DataFrame) -> DataFrame:
    """Compute ``volume`` and ``error_count`` per clock minute and service."""
    minute_start = alias_with_watermark(
        logs, "timestamp", period_start("timestamp", MINUTE), "minute_start"
    )
    return (
        logs.select("*", minute_start)
        .groupBy("minute_start", "service")
        .agg(F.count("*").alias("volume"), F.count_if(is_error()).alias("error_count"))
    )


def with_error_rate(counts: DataFrame) -> DataFrame:
    """Add ``error_rate`` to per-minute counts, as a percentage rounded to two decimals."""
    return counts.withColumn(
        "error_rate", percentage(F.col("error_count"), F.col("volume"), 2)
    )


def volume_per_minute(logs: DataFrame) -> DataFrame:
    """Compute log volume per minute and service, oldest minute first."""
    return count_by_minute(logs).drop("error_count").orderBy("minute_start", "service")


def error_rate_per_minute(logs: DataFrame) -> DataFrame:
    """Compute the error rate and its colour band per minute and service, oldest minute first."""
    band = ERROR_RATE_BANDS.of(F.col("error_rate")).alias("band")
    rates = with_error_rate(count_by_minute(logs)).select(
        "minute_start", "service", "error_rate", band
    )
    return rates.orderBy("minute_start", "service")


def error_ranking_order() -> list[Column | str]:
    """Return the sort keys for error rankings: count descending, then service and message."""
    return [F.desc("error_count"), "service", "message"]


def top_error_messages(logs: DataFrame, k: int = TOP_ERRORS_LIMIT) -> DataFrame:
    """Return the ``k`` most frequent (service, error message) pairs with their colour band."""
    counts = (
        logs.filter(is_error())
        .groupBy("service", "message")
        .agg(F.count("*").alias("error_count"))
    )
    return top_k(counts, error_ranking_order(), k).withColumn(
        "band", ERROR_COUNT_BANDS.of(F.col("error_count"))
    )


def compute_service_health(
    logs: DataFrame, now: datetime | None = None, *, include_silent: bool = True
) -> DataFrame:
    """Mark each service ``UP`` if it logged in the five minutes before ``now``, otherwise ``DOWN``.

    If ``include_silent`` is false, only those five minutes are scanned and services that are down are omitted.
    """
    now = to_utc(now)
    timeout = timedelta(seconds=HEALTH_TIMEOUT_SECONDS)
    is_recent = F.col("timestamp") >= timestamp_literal(now - timeout)
    is_up = F.col("recent_logs") > 0
    return (
        filter_before(logs, now, None if include_silent else timeout)
        .groupBy("service")
        .agg(
            F.count_if(is_recent).alias("recent_logs"),
            F.max("timestamp").alias("last_seen"),
        )
        .select(
            "service",
            "recent_logs",
            is_up.cast("int").alias("is_up"),
            F.when(is_up, "UP").otherwise("DOWN").alias("status"),
            "last_seen",
        )
    )


def service_uptime(logs: DataFrame) -> DataFrame:
    """Count the minute boundaries at which the health check would have passed, per service and day."""
    minute = F.col("minute")
    return (
        logs.select("service", period_index("timestamp", MINUTE).alias("minute"))
        .distinct()
        .select(
            "service",
            F.explode(
                F.sequence(minute + 1, minute + HEALTH_TIMEOUT_SECONDS // MINUTE)
            ).alias("minute"),
        )
        .select("service", F.timestamp_seconds(minute * MINUTE).alias("checked_at"))
        .groupBy("service", utc_date("checked_at").alias("event_date"))
        .agg(
            F.count_distinct("checked_at").cast("int").alias("up_minutes"),
            F.min("checked_at").alias("first_up_at"),
            F.max("checked_at").alias("last_up_at"),
        )
    )
