"""Streaming rollups for charts and counts, updated incrementally as rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import cached
from logrove.operators import rollups
from logrove.operators.alerts import hourly_alert_counts
from logrove.operators.ranking import top_per_group
from logrove.schemas import INT, LONG, STRING, TIMESTAMP, struct
from logrove.sources.location import Location
from logrove.streaming.live_tables import (
    LiveTable,
    register_table,
    start_upsert_stream,
    make_batch_writer,
)
from logrove.streaming.runner import Run

_RANKING_SCHEMA = struct(
    hour_start=TIMESTAMP, row_no=INT, service=STRING, message=STRING, error_count=LONG
)


def start_minute_rollups(logs: DataFrame, table: Location, run: Run) -> LiveTable:
    """Start a stream that maintains log volume, error count and error rate per minute and service."""
    return start_upsert_stream(
        rollups.with_error_rate(rollups.count_by_minute(logs)),
        ["minute_start", "service"],
        table,
        run,
    )


def start_level_counts(logs: DataFrame, table: Location, run: Run) -> LiveTable:
    """Start a stream that maintains log counts per hour, service and level."""
    return start_upsert_stream(
        rollups.count_by_hour(logs, "service", "level"),
        ["hour_start", "service", "level"],
        table,
        run,
    )


def start_anomaly_stats(alerts: DataFrame, table: Location, run: Run) -> LiveTable:
    """Start a stream that maintains alert counts and mean confidence per hour and service."""
    return start_upsert_stream(
        hourly_alert_counts(alerts), ["hour_start", "service"], table, run
    )


def start_top_errors(
    logs: DataFrame, table: Location, run: Run, k: int = rollups.TOP_ERRORS_LIMIT
) -> LiveTable:
    """Start a stream that maintains the ``k`` most frequent error messages per hour, with exact counts.

    Counts only increase, so a message can enter the top k only in a batch that updates its count. It is
    therefore enough to rank the updated counts together with the previous top k for the same hours.
    """
    journal = register_table(table, _RANKING_SCHEMA, ["hour_start", "row_no"])

    def get_ranking_updates(updates_df: DataFrame, batch_id: int) -> DataFrame:
        updated_hours = (
            updates_df.select(F.unix_seconds("hour_start")).distinct().collect()
        )
        hour_filter = f"hour_start IN ({''.join(f'timestamp_seconds({hour}), ' for (hour,) in updated_hours)}NULL)"
        previous_df = journal.read(before=batch_id).filter(hour_filter)
        previous_df = previous_df.selectExpr(
            "*", "row_no AS old_row_no", "error_count AS old_count"
        )
        candidates_df = (
            updates_df.unionByName(previous_df, allowMissingColumns=True)
            .groupBy("hour_start", "service", "message")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("error_count", "old_count", "old_row_no")
                )
            )
        )
        ranked_df = top_per_group(
            candidates_df, ["hour_start"], rollups.error_ranking_order(), k
        )
        return ranked_df.filter(
            "NOT (row_no <=> old_row_no AND error_count <=> old_count)"
        )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            make_batch_writer(journal)(
                get_ranking_updates(updates_df, batch_id), batch_id
            )

    counts_df = rollups.count_by_hour(
        logs.filter(rollups.is_error()), "service", "message", name="error_count"
    )
    return LiveTable(run.start(counts_df, upsert_batch, "update"), journal)
