"""Plans for the query service: log search, statistics and the alert feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logrove.jobs.reports import report_problems
from logrove.operators import alerts, calls, rollups, search
from logrove.plans.moments import NOW
from logrove.settings import DEFAULT_LOOKBACK_HOURS, DEFAULT_ROW_LIMIT
from logrove.sources.dataset import load
from logrove.sources.workspace import create_scratch_workspace


def search_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "edge-gateway",
    level: str = "info",
    text: str = "WARM Cache",
    start: datetime = NOW - timedelta(days=7),
    end: datetime = NOW,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return the latest logs for a service and level whose message contains ``text``."""
    logs = load(spark, data_dir, "service_logs")
    return search.search_logs(
        logs, service=service, level=level, text=text, start=start, end=end, limit=limit
    )


def filter_messages(
    spark: SparkSession, data_dir: str, *, text: str = "Lock_Wait"
) -> DataFrame:
    """Return all logs whose message contains ``text``, across all services and dates."""
    return search.filter_message(load(spark, data_dir, "service_logs"), text)


def lookup_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    trace_id: str = "00000000feedf00d",
    user_id: str = "probe-0",
) -> DataFrame:
    """Return all logs for ``trace_id`` and all logs for ``user_id``."""
    return search.lookup_logs(
        load(spark, data_dir, "service_logs"), trace_id=trace_id, user_id=user_id
    )


def list_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct services that have logs."""
    return rollups.list_services(load(spark, data_dir, "service_logs"))


def hourly_level_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "",
    hours: int = DEFAULT_LOOKBACK_HOURS,
    now: datetime = NOW,
) -> DataFrame:
    """Count logs per hour and level within the lookback window."""
    return rollups.hourly_level_counts(
        load(spark, data_dir, "service_logs"), service=service, hours=hours, now=now
    )


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "",
    hours: int = DEFAULT_LOOKBACK_HOURS,
    limit: int = DEFAULT_ROW_LIMIT,
    now: datetime = NOW,
) -> DataFrame:
    """Return the latest alerts within the lookback window."""
    stored_alerts = load(spark, data_dir, "anomalies")
    return search.get_recent_anomalies(
        stored_alerts, service=service, hours=hours, limit=limit, now=now
    )


def hourly_anomaly_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    now: datetime = NOW,
) -> DataFrame:
    """Compute the alert count and mean confidence per hour and service within the lookback window."""
    return alerts.hourly_anomaly_stats(load(spark, data_dir, "anomalies"), hours, now)


def refused_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded API calls that the query service rejects, with the reason for each."""
    return calls.refused_calls(
        load(spark, data_dir, "api_calls"), calls.LOGS, calls.STATS, calls.ANOMALIES
    )


def _load_validated_calls(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    api_calls = load(spark, data_dir, "api_calls")
    report_problems(
        calls.refused_calls(api_calls, endpoint),
        create_scratch_workspace(spark, "calls") / "refused_calls",
    )
    return api_calls


def answer_log_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all recorded log search calls and report the rejected ones."""
    api_calls = _load_validated_calls(spark, data_dir, calls.LOGS)
    return calls.answer_log_searches(api_calls, load(spark, data_dir, "service_logs"))


def answer_stats_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all recorded statistics calls and report the rejected ones."""
    api_calls = _load_validated_calls(spark, data_dir, calls.STATS)
    return calls.answer_stats_calls(api_calls, load(spark, data_dir, "service_logs"))


def answer_anomaly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all recorded alert feed calls and report the rejected ones."""
    api_calls = _load_validated_calls(spark, data_dir, calls.ANOMALIES)
    return calls.answer_anomaly_calls(api_calls, load(spark, data_dir, "anomalies"))
