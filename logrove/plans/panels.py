"""Plans for the dashboard panels and the alert feed's summary metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logrove.jobs.dashboard import union_plot_points, refresh_dashboard
from logrove.operators import alerts, rollups
from logrove.operators.time_ranges import between
from logrove.plans.moments import NOW
from logrove.settings import MAX_LOOKBACK_HOURS
from logrove.sources.dataset import load
from logrove.sources.workspace import create_scratch_workspace

# An inclusive start or end bound of a panel's time range. None means unbounded.
_TimeBound = datetime | None


def _load_logs(
    spark: SparkSession, data_dir: str, start: _TimeBound, end: _TimeBound
) -> DataFrame:
    return between(load(spark, data_dir, "service_logs"), start, end)


def _load_alerts(
    spark: SparkSession, data_dir: str, start: _TimeBound, end: _TimeBound
) -> DataFrame:
    return between(load(spark, data_dir, "anomalies"), start, end, "detected_at")


def volume_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    start: _TimeBound = None,
    end: _TimeBound = None
) -> DataFrame:
    """Count logs per minute and service."""
    return rollups.volume_per_minute(_load_logs(spark, data_dir, start, end))


def error_rate_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    start: _TimeBound = None,
    end: _TimeBound = None
) -> DataFrame:
    """Compute the error percentage per minute and service."""
    return rollups.error_rate_per_minute(_load_logs(spark, data_dir, start, end))


def confidence_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: _TimeBound = None,
    end: _TimeBound = None
) -> DataFrame:
    """Return alert confidence as a time series."""
    return alerts.confidence_series(_load_alerts(spark, data_dir, start, end))


def service_health(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the up/down status of each known service."""
    return rollups.compute_service_health(load(spark, data_dir, "service_logs"), now)


def top_error_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = rollups.TOP_ERRORS_LIMIT,
    start: _TimeBound = None,
    end: _TimeBound = None
) -> DataFrame:
    """Return the ``k`` most frequent error messages."""
    return rollups.top_error_messages(_load_logs(spark, data_dir, start, end), k)


def incident_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: _TimeBound = None,
    end: _TimeBound = None
) -> DataFrame:
    """Return the latest alerts with their incident type."""
    return alerts.incident_timeline(_load_alerts(spark, data_dir, start, end))


def classify_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every alert by incident type and severity."""
    return alerts.classify_incidents(load(spark, data_dir, "anomalies"))


def level_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = MAX_LOOKBACK_HOURS,
    now: datetime = NOW
) -> DataFrame:
    """Pivot hourly counts into one column for each of the four standard log levels."""
    return rollups.pivot_level_counts(
        rollups.hourly_level_counts(
            load(spark, data_dir, "service_logs"), hours=hours, now=now
        )
    )


def anomaly_summary(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the alert count and average confidence for the last day."""
    return alerts.anomaly_summary(
        alerts.hourly_anomaly_stats(load(spark, data_dir, "anomalies"), now=now)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Publish all six panels for the last hour and return their data points."""
    logs = load(spark, data_dir, "service_logs")
    stored_alerts = load(spark, data_dir, "anomalies")
    return union_plot_points(
        refresh_dashboard(
            logs, stored_alerts, create_scratch_workspace(spark, "dashboard").root, now
        )
    )
