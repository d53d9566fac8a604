"""Approximate reports that use sketches to keep shuffle size independent of the logs' cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.functions.clock import utc_date
from logrove.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    hash_columns,
    merge_sketches,
)
from logrove.operators.rollups import is_error

# With this many counters, a message's estimated count is off by less than 0.4% of its service's error count.
_MAX_TRACKED_MESSAGES = 1000
_COUNT_MARGIN = 0.005


def service_variety(logs: DataFrame) -> DataFrame:
    """Estimate distinct hosts, messages, traces and users per service, by day and overall (period ``all``).

    The logs are scanned once: the overall estimates come from merging the daily sketches.
    """
    metrics = {
        "unique_hosts": "host",
        "unique_messages": "message",
        "unique_traces": "trace_id",
        "unique_users": "user_id",
    }
    cleaned = logs.withColumns(
        {name: F.nullif(name, F.lit("")) for name in ("trace_id", "user_id")}
    )
    by_day = hash_columns(cleaned, *metrics.values()).groupBy(
        "service", utc_date("timestamp").alias("day")
    )
    daily = by_day.agg(
        F.count("*").alias("log_count"),
        *(distinct_sketch(metrics[name]).alias(name) for name in metrics),
    )
    log_count = F.sum("log_count")
    return (
        daily.withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("service", "period")
        .agg(
            log_count.alias("log_count"),
            *(
                estimate_distinct_count(merge_sketches(name), log_count).alias(name)
                for name in metrics
            ),
        )
    )


def estimate_frequent_errors(logs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Return messages that account for at least ``min_share`` of their service's errors, with estimated counts.

    There are no false negatives. Messages up to one percentage point below ``min_share`` may also be included.
    """
    if not 2 * _COUNT_MARGIN <= min_share <= 1:
        raise ValueError(f"min_share must be between {2 * _COUNT_MARGIN} and 1")
    threshold = min_share - _COUNT_MARGIN
    top_messages = F.expr(
        f"approx_top_k(message, {_MAX_TRACKED_MESSAGES}, {_MAX_TRACKED_MESSAGES})"
    )
    return (
        logs.filter(is_error())
        .groupBy("service")
        .agg(F.count("*").alias("service_errors"), top_messages.alias("frequent"))
        .select(
            "service",
            F.inline("frequent").alias("message", "estimated_count"),
            "service_errors",
        )
        .filter(F.col("estimated_count") >= F.col("service_errors") * threshold)
    )
