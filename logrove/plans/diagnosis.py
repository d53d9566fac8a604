"""Diagnostic queries for investigating an alert or a service."""

from pyspark.sql import DataFrame, SparkSession

from logrove.operators import alerts, estimates, rollups, traces
from logrove.sources.dataset import load


def alert_episodes(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = alerts.EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize repeated alerts into one episode per incident."""
    return alerts.sessionize_alerts(load(spark, data_dir, "anomalies"), gap_seconds)


def alert_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the logs in each alerted minute, including the most frequent error."""
    return alerts.alert_log_context(
        load(spark, data_dir, "anomalies"), load(spark, data_dir, "service_logs")
    )


def failed_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace that contains an error, including where it first failed."""
    return traces.failed_traces(load(spark, data_dir, "service_logs"))


def cascade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the services that failed together in each hour and the first to fail in each group."""
    return traces.find_cascade_groups(load(spark, data_dir, "service_logs"))


def service_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime in minutes for each service."""
    return rollups.service_uptime(load(spark, data_dir, "service_logs"))


def approx_service_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of hosts, messages, traces and users per service, by day and overall."""
    return estimates.service_variety(load(spark, data_dir, "service_logs"))


def approx_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's most frequent error messages without counting every distinct message."""
    return estimates.estimate_frequent_errors(load(spark, data_dir, "service_logs"))
