"""Correlate errors across services by trace ID.

Logs are first aggregated to one row per trace and service to limit skew: even a trace with a third
of all logs contributes at most one row per service to later stages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrove.functions.clock import HOUR, period_index
from logrove.operators.components import connected_components
from logrove.operators.rollups import is_error


def failed_traces(logs: DataFrame) -> DataFrame:
    """Return the log, error and service counts, time range and first error of each trace that has an error."""
    error_struct = F.when(is_error(), F.struct("timestamp", "service", "message"))
    trace_service_stats = (
        logs.filter("trace_id != ''")
        .select("trace_id", "service", "timestamp", error_struct.alias("error"))
        .groupBy("trace_id", "service")
        .agg(
            F.count("*").alias("log_count"),
            F.count("error").alias("error_count"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.min("error").alias("error"),
        )
    )
    traces = trace_service_stats.groupBy("trace_id").agg(
        F.sum("log_count").alias("log_count"),
        F.sum("error_count").alias("error_count"),
        F.count("*").alias("service_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("error")["service"].alias("first_error_service"),
        F.min("error")["message"].alias("first_error_message"),
    )
    return traces.filter("error_count > 0")


def find_cascade_groups(logs: DataFrame) -> DataFrame:
    """Group services whose errors share traces within an hour, and identify the first to fail in each group.

    Each service in a trace gets an edge to that trace's alphabetically first service. This yields the
    same connected components as linking every pair, with only one edge per service.
    """
    errors = logs.filter(is_error() & (F.col("trace_id") != "")).withColumn(
        "hour", period_index("timestamp", HOUR)
    )
    hub_service = F.min("service").over(Window.partitionBy("hour", "trace_id"))
    trace_services = errors.select("hour", "trace_id", "service").distinct()
    edges = trace_services.select(
        "hour", hub_service.alias("a"), F.col("service").alias("b")
    )
    components = connected_components(edges, "hour").withColumnRenamed(
        "node", "service"
    )
    component_window = Window.partitionBy("hour", "component")
    return (
        errors.groupBy("hour", "service")
        .agg(F.min("timestamp").alias("first_error_at"))
        .join(components, ["hour", "service"], "left")
        .withColumn("component", F.coalesce("component", "service"))
        .select(
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "service",
            "first_error_at",
            F.min(F.struct("first_error_at", "service"))
            .over(component_window)["service"]
            .alias("origin_service"),
            F.count("*").over(component_window).alias("group_size"),
        )
    )
