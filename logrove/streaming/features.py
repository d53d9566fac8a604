"""Streaming feature vectors, either emitted once when their window closes or upserted as late logs arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.operators import features
from logrove.operators.entries import decode_entries, effective_arrival_time
from logrove.sources.location import Location
from logrove.streaming.clocks import ARRIVAL_COLUMN, stream_clock
from logrove.streaming.combining import pre_aggregate
from logrove.streaming.live_tables import LiveTable, start_upsert_stream
from logrove.streaming.runner import Run
from logrove.streaming.windows import WatermarkedWindows

NO_LATENESS = "0 seconds"

_WINDOW_KEY = ["service", "window_end"]


def build_feature_windows(
    logs: DataFrame,
    slide_seconds: int = features.WINDOW_SECONDS,
    lateness: str = NO_LATENESS,
    clock: str | None = None,
) -> WatermarkedWindows:
    """Build exact per-service feature windows, one per minute by default, emitted once the ``stream_clock`` passes them."""
    timestamped_df = logs.withColumns(
        {"clock": stream_clock(logs, clock), "known_at": F.col("timestamp")}
    )
    return WatermarkedWindows(timestamped_df, slide_seconds, lateness)


def build_live_feature_windows(
    entries: DataFrame,
    slide_seconds: int = features.LIVE_SLIDE_SECONDS,
    lateness: str = NO_LATENESS,
    after: datetime | None = None,
) -> WatermarkedWindows:
    """Build point-in-time, one-minute sliding windows per service from queue entries, starting ``after`` a time if given.

    The stream clock is the arrival time. A log is counted only in windows that end after it arrived, and a
    future-dated log is buffered until its windows close without causing other logs to be treated as late.
    """
    window_columns = {
        "service": F.when(F.col("is_ok"), F.col("service")),
        "clock": F.col(ARRIVAL_COLUMN),
        "known_at": effective_arrival_time(after),
    }
    return WatermarkedWindows(
        decode_entries(entries).withColumns(window_columns), slide_seconds, lateness
    )


def start_live_features(entries: DataFrame, table: Location, run: Run) -> LiveTable:
    """Append the vectors from ``build_live_feature_windows`` to a table as their windows close."""
    return build_live_feature_windows(entries).keep_appending(table, run)


def start_minute_features(logs: DataFrame, table: Location, run: Run) -> LiveTable:
    """Continuously upsert exact per-minute feature vectors. A late row updates its window, however old.

    The state holds a fingerprint of each distinct host and message per minute, so only the first
    occurrence is aggregated. ``start_estimated_features`` needs far less state.
    """
    facts_df = features.facts(features.with_minute_window_end(logs), *_WINDOW_KEY)
    deduplicated_df = pre_aggregate(
        facts_df.filter(features.IS_DISTINCT_FACT), facts_df.columns
    ).dropDuplicates()
    counts_df = (
        facts_df.filter(f"NOT {features.IS_DISTINCT_FACT}")
        .unionByName(deduplicated_df)
        .withColumn("n", F.lit(1))
    )
    return start_upsert_stream(
        features.aggregate_facts(counts_df, *_WINDOW_KEY), _WINDOW_KEY, table, run
    )


def start_estimated_features(logs: DataFrame, table: Location, run: Run) -> LiveTable:
    """Upsert per-minute vectors with approximate distinct counts, so high message cardinality cannot inflate the state."""
    return start_upsert_stream(
        features.estimated_minute_features(logs), _WINDOW_KEY, table, run
    )
