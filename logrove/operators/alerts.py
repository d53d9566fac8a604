"""Views of the alert table: statistics, incident types, episodes and log context."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrove import schemas
from logrove.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    alias_with_watermark,
    period_index,
    period_start,
    add_seconds,
    utc_date,
)
from logrove.functions.numbers import CONFIDENCE_BANDS, SEVERITY_BANDS, round_half_even
from logrove.operators.intervals import IntervalGrid
from logrove.operators.rollups import is_error
from logrove.operators.search import filter_lookback, get_latest_rows
from logrove.settings import DEFAULT_LOOKBACK_HOURS, DEFAULT_ROW_LIMIT

EPISODE_GAP_SECONDS = 120


def _stored_error_ratio() -> Column:
    """Return the error ratio at its stored float32 precision, cast to double. A stored 0.4 thus compares above 0.4."""
    return F.col("error_ratio").cast("float").cast("double")


def incident_type() -> Column:
    """Classify an alert by its log volume and error ratio. The first matching rule applies."""
    error_ratio = _stored_error_ratio()
    total_logs = F.col("total_logs")
    return (
        F.when((total_logs > 50) & (error_ratio < 0.1), "volume_storm")
        .when(error_ratio > 0.4, "error_spike")
        .when(error_ratio > 0.15, "high_error_ratio")
        .when(total_logs == 0, "silence")
        .otherwise("anomaly")
    )


def classify_incidents(alerts: DataFrame) -> DataFrame:
    """Return each alert with its incident type and the severity bands of its confidence and error ratio."""
    return alerts.select(
        "detected_at",
        "service",
        "total_logs",
        "error_ratio",
        incident_type().alias("incident_type"),
        SEVERITY_BANDS.of(F.col("confidence")).alias("confidence_band"),
        SEVERITY_BANDS.of(_stored_error_ratio() * 100).alias("error_band"),
    )


def incident_timeline(alerts: DataFrame, limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Return the latest alerts with their incident type and metrics rounded for display."""
    return get_latest_rows(alerts, schemas.ALERT_SCHEMA.names, limit).select(
        "row_no",
        "detected_at",
        "service",
        round_half_even(F.col("confidence"), 1).alias("confidence"),
        "error_count",
        "warn_count",
        "total_logs",
        round_half_even(_stored_error_ratio() * 100, 1).alias("error_pct"),
        incident_type().alias("incident_type"),
    )


def confidence_series(alerts: DataFrame) -> DataFrame:
    """Return each alert's confidence and colour band, oldest first."""
    band = CONFIDENCE_BANDS.of(F.col("confidence")).alias("band")
    return alerts.select("detected_at", "service", "confidence", band).orderBy(
        "detected_at", "service"
    )


def hourly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Aggregate alert count and mean confidence by clock hour and service. Also supports streaming input."""
    hour_start = alias_with_watermark(
        alerts, "detected_at", period_start("detected_at", HOUR), "hour_start"
    )
    return (
        alerts.select("*", hour_start)
        .groupBy("hour_start", "service")
        .agg(
            F.count("*").alias("anomaly_count"),
            round_half_even(F.avg("confidence"), 1).alias("avg_confidence"),
        )
    )


def hourly_anomaly_stats(
    alerts: DataFrame,
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Return ``hourly_alert_counts`` for the last ``lookback_hours``, latest hour first."""
    recent_alerts = filter_lookback(alerts, lookback_hours, now, "detected_at")
    return hourly_alert_counts(recent_alerts).orderBy(F.desc("hour_start"), "service")


def anomaly_summary(hourly_stats: DataFrame) -> DataFrame:
    """Return one row with the total alert count and the unweighted mean of hourly means, rounded half up to an int."""
    sum_tenths = F.sum(F.rint(F.col("avg_confidence") * 10))
    row_count = F.count("*")
    rounded_mean = F.floor(F.try_divide(sum_tenths + row_count * 5, row_count * 10))
    return hourly_stats.agg(
        F.coalesce(F.sum("anomaly_count"), F.lit(0)).alias("total_anomalies"),
        F.coalesce(rounded_mean, F.lit(0)).cast("int").alias("avg_confidence"),
    )


def sessionize_alerts(
    alerts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each service's alerts into episodes, starting a new one after a gap of more than ``gap_seconds``.

    This avoids sorting all of a service's alerts in one task. Alerts in the same ``gap_seconds`` bucket always
    belong to one episode, so they are pre-aggregated. Buckets are then merged within each day, and only the
    partial episodes near midnight are merged across days.
    """
    single_alert_episodes = alerts.select(
        "service",
        F.col("detected_at").alias("started_at"),
        F.col("detected_at").alias("ended_at"),
        F.lit(1).alias("alert_count"),
        F.col("confidence").alias("max_confidence"),
        F.col("raw_score").alias("min_raw_score"),
    )
    bucket_episodes = _aggregate_episodes(
        single_alert_episodes.withColumn(
            "scope", period_index("started_at", gap_seconds)
        ),
        "scope",
    )
    daily_episodes = _merge_adjacent_episodes(
        bucket_episodes, utc_date("started_at"), gap_seconds
    )
    is_complete = utc_date(add_seconds("started_at", -gap_seconds)) == utc_date(
        add_seconds("ended_at", gap_seconds)
    )
    return _merge_adjacent_episodes(
        daily_episodes, F.when(is_complete, F.col("started_at")), gap_seconds
    )


def _merge_adjacent_episodes(
    episodes: DataFrame, partition_key: Column, gap_seconds: int
) -> DataFrame:
    """Merge partial episodes with the same service and ``partition_key`` that are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("service", "scope").orderBy("started_at")
    is_continuation = F.col("started_at") <= add_seconds(
        F.lag("ended_at").over(window), gap_seconds
    )
    with_episode_ids = (
        episodes.withColumn("scope", partition_key)
        .withColumn("opens", F.when(is_continuation, 0).otherwise(1))
        .withColumn("episode", F.sum("opens").over(window))
    )
    return _aggregate_episodes(with_episode_ids, "scope", "episode")


def _aggregate_episodes(episodes: DataFrame, *group_cols: str) -> DataFrame:
    return (
        episodes.groupBy("service", *group_cols)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("alert_count").alias("alert_count"),
            F.max("max_confidence").alias("max_confidence"),
            F.min("min_raw_score").alias("min_raw_score"),
        )
        .drop(*group_cols)
    )


def alert_log_context(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Return log counts and the most frequent error per service and alert minute, including the preceding minute."""
    alert_minutes = alerts.groupBy(
        "service", period_index("detected_at", MINUTE).alias("alert_minute")
    ).agg(F.count("*").alias("alert_count"))
    context_minutes = alert_minutes.selectExpr(
        "service",
        "alert_minute",
        "explode(array(alert_minute - 1, alert_minute)) AS minute",
    )
    logs = _filter_logs_near_alerts(alert_minutes, logs)
    error_message = F.when(is_error(), F.col("message")).alias("error_message")
    message_counts = (
        logs.groupBy(
            "service", period_index("timestamp", MINUTE).alias("minute"), error_message
        )
        .count()
        .join(context_minutes, ["service", "minute"])
        .groupBy("service", "alert_minute", "error_message")
        .agg(F.sum("count").alias("logs"))
    )
    error_count = F.when(F.isnotnull("error_message"), F.col("logs")).otherwise(0)
    # Use a union instead of a left join from the alerts, where Spark could not split skewed partitions on the log side.
    return (
        message_counts.unionByName(alert_minutes, allowMissingColumns=True)
        .groupBy(
            "service",
            F.timestamp_seconds(F.col("alert_minute") * MINUTE).alias("minute_start"),
        )
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.coalesce(F.sum("logs"), F.lit(0)).alias("log_count"),
            F.sum(error_count).alias("error_count"),
            F.min(F.struct(-error_count, "error_message"))["error_message"].alias(
                "top_message"
            ),
            F.max(error_count).alias("top_count"),
        )
    )


def _filter_logs_near_alerts(alert_minutes: DataFrame, logs: DataFrame) -> DataFrame:
    """Prune logs outside the alert intervals before any shuffle. Pruning is exact if the intervals can be broadcast."""
    intervals = alert_minutes.selectExpr(
        "service AS alerted_service",
        f"(alert_minute - 1) * {MINUTE * MICROS_PER_SECOND} AS from_micros",
        f"(alert_minute + 1) * {MINUTE * MICROS_PER_SECOND} AS until_micros",
    )
    grid = IntervalGrid.measure(intervals, MINUTE, "from_micros")
    if not grid.fits_broadcast:
        return grid.in_reach(logs, "timestamp")
    return grid.join(
        logs,
        "timestamp",
        grid.spread(intervals),
        F.expr("service = alerted_service"),
        "left_semi",
    )
