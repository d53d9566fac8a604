"""Log search and the alert feed. Filters use untransformed columns to allow predicate pushdown."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove import schemas
from logrove.functions.clock import to_utc
from logrove.functions.text import contains_text
from logrove.operators.ranking import top_k
from logrove.operators.time_ranges import filter_before, between
from logrove.settings import (
    DEFAULT_LOOKBACK_HOURS,
    DEFAULT_ROW_LIMIT,
    MAX_LOOKBACK_HOURS,
    MAX_ROW_LIMIT,
)

SEARCH_COLUMNS = [
    "timestamp",
    "level",
    "service",
    "host",
    "message",
    "trace_id",
    "user_id",
]


def newest_first_order(columns: list[str]) -> list[Column | str]:
    """Return sort keys with the leading time column descending and the rest as deterministic tie-breakers."""
    return [F.desc(columns[0]), *columns[1:]]


def filter_service(df: DataFrame, service: str | None) -> DataFrame:
    """Filter rows by exact service name. ``None`` or an empty string matches all services."""
    return df.filter(F.col("service") == service) if service else df


def filter_level(logs: DataFrame, level: str | None) -> DataFrame:
    """Keep logs whose stored level equals the upper-cased ``level``, if one is given."""
    return logs.filter(F.col("level") == level.upper()) if level else logs


def filter_message(logs: DataFrame, text: str | None) -> DataFrame:
    """Keep logs whose message contains ``text``, if given, ignoring ASCII case."""
    return logs.filter(contains_text("message", text)) if text else logs


def filter_lookback(
    df: DataFrame, hours: int, now: datetime | None = None, time_col: str = "timestamp"
) -> DataFrame:
    """Keep rows from the last ``hours`` before ``now`` (exclusive)."""
    if hours > MAX_LOOKBACK_HOURS:
        raise ValueError(
            f"the look-back may be at most {MAX_LOOKBACK_HOURS} hours, not {hours}"
        )
    return filter_before(df, now, timedelta(hours=max(hours, 0)), time_col)


def get_latest_rows(df: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """Return the given columns of the latest ``limit`` rows, numbered by ``row_no``."""
    if not 0 <= limit <= MAX_ROW_LIMIT:
        raise ValueError(
            f"the limit must be between 0 and {MAX_ROW_LIMIT}, not {limit}"
        )
    return top_k(df.select(columns), newest_first_order(columns), limit)


def search_logs(
    logs: DataFrame,
    *,
    service: str | None = None,
    level: str | None = None,
    text: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = DEFAULT_ROW_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest logs that match all given filters. ``start`` defaults to an hour before ``now``."""
    logs_in_range = between(logs, start or to_utc(now) - timedelta(hours=1), end)
    return get_latest_rows(
        filter_message(
            filter_level(filter_service(logs_in_range, service), level), text
        ),
        SEARCH_COLUMNS,
        limit,
    )


def lookup_logs(
    logs: DataFrame, *, trace_id: str | None = None, user_id: str | None = None
) -> DataFrame:
    """Look up logs by trace ID, user ID or both in a single scan. A row appears once per key that it matches."""
    lookup_keys = {"trace_id": trace_id, "user_id": user_id}
    predicates = {
        column: F.col(column) == value
        for column, value in lookup_keys.items()
        if value is not None
    }
    if not predicates:
        raise ValueError("name a trace_id, a user_id or both")
    matched_by = F.explode(
        F.array_compact(
            F.array(
                *(F.when(predicate, column) for column, predicate in predicates.items())
            )
        )
    )
    return logs.filter(reduce(or_, predicates.values())).select(
        matched_by.alias("matched_by"), *schemas.LOG_SCHEMA.names
    )


def get_recent_anomalies(
    alerts: DataFrame,
    *,
    service: str | None = None,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    limit: int = DEFAULT_ROW_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest alerts from the last ``hours`` for the alert feed."""
    recent_alerts = filter_lookback(alerts, hours, now, "detected_at")
    return get_latest_rows(
        filter_service(recent_alerts, service), schemas.ALERT_SCHEMA.names, limit
    )
