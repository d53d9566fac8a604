"""Service health monitoring: emit an event whenever a service stops or resumes logging."""

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logrove.execution import cached
from logrove.functions.clock import (
    MICROS_PER_SECOND,
    clamp_to_epoch,
    alias_with_watermark,
    period_index,
)
from logrove.schemas import LONG, STRING, struct
from logrove.settings import HEALTH_TIMEOUT_SECONDS
from logrove.sources.journal import Journal
from logrove.sources.location import Location
from logrove.streaming.clocks import stream_clock
from logrove.streaming.combining import pre_aggregate
from logrove.streaming.live_tables import LiveTable, register_table, make_batch_writer
from logrove.streaming.runner import Run

log = logging.getLogger(__name__)

_HEALTH_TIMEOUT_MICROS = HEALTH_TIMEOUT_SECONDS * MICROS_PER_SECOND

# Close to the maximum timestamp that pandas can represent.
_FAR_FUTURE_SECONDS = 9 * 10**9

_STATE_SCHEMA = struct(last_micros=LONG)
_EVENT_SCHEMA = struct(service=STRING, micros=LONG, status=STRING, late_logs=LONG)


def start_health_watch(
    logs: DataFrame, table: Location, run: Run, clock: str | None = None
) -> LiveTable:
    """Append an ``UP`` event when a service starts or resumes logging, and ``DOWN`` after five minutes of inactivity.

    ``DOWN`` is emitted as soon as the ``stream_clock`` passes the timeout. Logs that arrive later cannot
    change events already emitted, and are counted in the journal returned by ``get_late_counts_journal``.
    """
    events_df = _detect_health_events(logs, clock).withColumn(
        "changed_at", F.timestamp_micros("micros")
    )
    journal = register_table(
        table, events_df.select("service", "changed_at", "status").schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            make_batch_writer(journal)(batch_df.where("late_logs = 0"), batch_id)
            if late_count := batch_df.agg(F.sum("late_logs")).first()[0]:
                get_late_counts_journal(run).write(
                    batch_df.where("late_logs > 0"), batch_id
                )
                log.warning(
                    "%d logs came too late for the health watch, see %s",
                    late_count,
                    get_late_counts_journal(run).location.path,
                )

    return LiveTable(run.start(events_df, write_batch), journal)


def get_late_counts_journal(run: Run) -> Journal:
    """Return the journal of late log counts per service for each batch of a health query."""
    return register_table(
        run.checkpoint / "late", struct(service=STRING, late_logs=LONG)
    )


def _detect_health_events(logs: DataFrame, clock: str | None) -> DataFrame:
    """Detect status changes. Logs are pre-aggregated into activity spans, so a busy service shuffles few rows."""
    timestamps_df = logs.select(
        "service",
        period_index("timestamp", HEALTH_TIMEOUT_SECONDS).alias("slot"),
        F.unix_micros("timestamp").alias("micros"),
        F.unix_micros(clamp_to_epoch(stream_clock(logs, clock))).alias("clock"),
    )
    spans_df = pre_aggregate(
        timestamps_df, ["service", "slot"], extremes_of=["micros", "clock"]
    )
    spans_df = spans_df.withColumn(
        "clock", F.timestamp_micros("clock_max")
    ).withWatermark("clock", "1 millisecond")
    # Spark would silently drop spans behind the watermark. A far-future event time lets them all through.
    far_future_event_time = alias_with_watermark(
        spans_df, "clock", F.timestamp_seconds(F.lit(_FAR_FUTURE_SECONDS)), "due"
    )
    return (
        spans_df.select(
            "service", "micros_min", "micros_max", "micros_count", far_future_event_time
        )
        .groupBy("service")
        .applyInPandasWithState(
            _update_health_state,
            _EVENT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _update_health_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a service's state and emit its events. The state is its last log time and exists only while it is up."""
    (service,), up_times, down_times, late_count = key, [], [], 0
    if state.hasTimedOut:
        down_times = [state.get[0] + _HEALTH_TIMEOUT_MICROS]
        state.remove()
    else:
        timestamps, late_count = _compute_slot_bounds(
            frames, state.getCurrentWatermarkMs()
        )
        if service is None:
            return
        if state.exists:
            timestamps = np.r_[state.get, timestamps[timestamps > state.get[0]]]
        gap_start_indices = np.flatnonzero(np.diff(timestamps) > _HEALTH_TIMEOUT_MICROS)
        up_times = [
            *([] if state.exists else timestamps[:1]),
            *timestamps[gap_start_indices + 1],
        ]
        down_times = timestamps[gap_start_indices] + _HEALTH_TIMEOUT_MICROS
        if len(timestamps):
            last_micros = int(timestamps[-1])
            state.update((last_micros,))
            # A timeout fires once it is earlier than the watermark, which lags the clock by one millisecond.
            state.setTimeoutTimestamp(
                max(
                    (last_micros + _HEALTH_TIMEOUT_MICROS) // 1000 - 1,
                    state.getCurrentWatermarkMs(),
                    1000,
                )
            )
    transitions = [
        (service, micros, status, 0)
        for status, times in (("UP", up_times), ("DOWN", down_times))
        for micros in times
    ]
    if events := transitions + [(service, 0, None, late_count)] * bool(late_count):
        yield pd.DataFrame(events, columns=_EVENT_SCHEMA.names)


def _compute_slot_bounds(
    frames: Iterator[pd.DataFrame], watermark_millis: int
) -> tuple[np.ndarray, int]:
    """Return the sorted first and last log times of each five-minute slot, and the number of logs excluded as late.

    A gap within a slot cannot exceed the timeout, so the timestamps in between are not needed.
    """
    timestamps, late_count = np.empty(0, np.int64), 0
    for pdf in frames:
        is_late = (
            pdf["micros_max"] + _HEALTH_TIMEOUT_MICROS < watermark_millis * 1000
        ) & (watermark_millis > 1000)
        late_count += int(pdf["micros_count"][is_late].sum())
        timestamps = np.union1d(timestamps, pdf[~is_late][["micros_min", "micros_max"]])
        slots = timestamps // _HEALTH_TIMEOUT_MICROS
        timestamps = np.delete(timestamps, np.flatnonzero(slots[:-2] == slots[2:]) + 1)
    return timestamps, late_count
