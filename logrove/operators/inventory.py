"""Reconciliation summaries of the log table, to verify that a load or maintenance job lost or duplicated no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.execution import spread
from logrove.schemas import LOG_SCHEMA

# Counting distinct rows holds each full row in task memory, so limit the rows per task.
_ROWS_PER_TASK = 400_000


def _message_chars() -> Column:
    return F.sum(F.length("message")).alias("message_chars")


def summarize_by_level(logs: DataFrame) -> DataFrame:
    """Return the row count, time range and total message length per day, service and level."""
    return logs.groupBy("event_date", "service", "level").agg(
        F.count("*").alias("log_count"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        _message_chars(),
    )


def summarize_by_service(logs: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and total message length per day and service."""
    repartitioned = spread(logs, logs.count() // _ROWS_PER_TASK, *LOG_SCHEMA.names)
    return repartitioned.groupBy("event_date", "service").agg(
        F.count("*").alias("log_count"),
        F.count_distinct(*LOG_SCHEMA.names).alias("distinct_lines"),
        _message_chars(),
    )


def summarize_by_day(logs: DataFrame) -> DataFrame:
    """Return the row count and earliest timestamp per day."""
    return logs.groupBy("event_date").agg(
        F.count("*").alias("log_count"), F.min("timestamp").alias("first_at")
    )


def diff_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``summarize_by_day`` results and report the rows retained and expired per day."""
    retained = after.selectExpr(
        "event_date", "log_count AS rows_kept", "first_at AS oldest_kept"
    )
    joined = before.selectExpr("event_date", "log_count AS rows_before").join(
        retained, "event_date", "left"
    )
    return joined.fillna(0, ["rows_kept"]).selectExpr(
        "event_date",
        "rows_before",
        "rows_kept",
        "rows_before - rows_kept AS rows_expired",
        "oldest_kept",
    )


def summarize_files_by_day(logs: DataFrame) -> DataFrame:
    """Count ``rows``, ``files``, ``bytes`` and distinct ``writes`` per day. Requires a table read from its files."""
    files = logs.groupBy(
        "event_date", "_metadata.file_name", "_metadata.file_size"
    ).count()
    # Spark file names contain the task number followed by the write job's UUID.
    write_id = F.regexp_extract("file_name", r"^part-\d+-(.{36})|", 1)
    return files.groupBy("event_date").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.count_distinct(F.coalesce(F.nullif(write_id, F.lit("")), "file_name")).alias(
            "writes"
        ),
    )
