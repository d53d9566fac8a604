"""Compute sliding-window feature vectors from a log stream, emitting each one once when its window closes.

A streaming aggregation would keep a log in state once per window it falls in, and silently drop late logs.
Instead, each log is hashed once and carried over as a single narrow row until its last window closes. Each batch
runs the regular feature operator on those rows, and late logs that missed a window are written to a separate table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logrove.functions.clock import period_index
from logrove.operators.features import (
    LOG_COLUMNS,
    sliding_features,
    windows_per_log,
    hash_host_and_message,
)
from logrove.schemas import LOG_SCHEMA
from logrove.sources.journal import Journal
from logrove.sources.location import Location
from logrove.streaming.carried import CarryoverStore
from logrove.streaming.live_tables import LiveTable, register_table, make_batch_writer
from logrove.streaming.runner import BatchHandler, Run

log = logging.getLogger(__name__)

# A window's index is its end time divided by the slide interval. This value precedes every window index.
_INITIAL_WATERMARK = -(2**62)


def late_logs(run: Run) -> Journal:
    """Return the run's journal of unmodified logs that arrived after one of their windows had closed."""
    return register_table(run.checkpoint / "late", LOG_SCHEMA)


@dataclass(frozen=True)
class WatermarkedWindows:
    """One-minute windows that slide every ``slide_seconds`` and close once ``clock`` is ``lateness`` past their end.

    ``logs`` must have the ``LOG_COLUMNS`` plus ``clock`` and ``known_at``. A log counts only in windows that end
    after its ``known_at``. A row with a null service is a heartbeat that only advances the watermark.
    """

    logs: DataFrame
    slide_seconds: int
    lateness: str

    def start(self, run: Run, handler: BatchHandler) -> StreamingQuery:
        """Pass the vectors of any windows a batch closes to the handler. A retried batch emits the same vectors."""
        state_store = CarryoverStore(
            run.checkpoint / "open", self._narrow(self.logs, _INITIAL_WATERMARK).schema
        )

        def emit_closed_windows(batch_df: DataFrame, batch_id: int) -> None:
            prev_state_df = state_store.read(before=batch_id)
            (prev_watermark,) = prev_state_df.agg(
                F.coalesce(F.max("closes"), F.lit(_INITIAL_WATERMARK))
            ).first()
            pending_df = prev_state_df.filter(F.col("last") > prev_watermark).drop(
                "late"
            )
            watermark_df = prev_state_df.sparkSession.range(1, numPartitions=1).select(
                F.lit(prev_watermark).alias("closes")
            )
            state_df = (
                self._narrow(batch_df, prev_watermark)
                .unionByName(pending_df, True)
                .unionByName(watermark_df, True)
            )
            state_df = state_store.write(state_df, batch_id)
            watermark, first_window, late_count = state_df.agg(
                F.max("closes"), F.min("first"), F.count("late.service")
            ).first()
            if late_count:
                late_logs(run).write(
                    state_df.filter("late IS NOT NULL").select("late.*"), batch_id
                )
                log.warning(
                    "%d logs missed a closed window, listed in %s",
                    late_count,
                    late_logs(run).location.path,
                )
            if (
                first_window is not None
                and max(first_window, prev_watermark + 1) <= watermark
            ):
                features_df = sliding_features(
                    state_df.filter(F.col("first") <= watermark),
                    self.slide_seconds,
                    "known_at",
                )
                window_index = period_index("window_end", self.slide_seconds)
                handler(
                    features_df.filter(
                        window_index.between(prev_watermark + 1, watermark)
                    ),
                    batch_id,
                )

        return run.start(self.logs, emit_closed_windows)

    def keep_appending(self, location: Location, run: Run) -> LiveTable:
        """Start a stream that appends each feature vector to a table exactly once."""
        journal = register_table(
            location, sliding_features(self.logs, self.slide_seconds).schema
        )
        return LiveTable(self.start(run, make_batch_writer(journal)), journal)

    def _narrow(self, logs: DataFrame, watermark: int) -> DataFrame:
        """Project logs to state rows with their ``first`` and ``last`` window, if any, and the last window each ``closes``."""
        event_period = period_index("timestamp", self.slide_seconds)
        first_window = (
            F.greatest(event_period, period_index("known_at", self.slide_seconds)) + 1
        )
        last_window = event_period + windows_per_log(self.slide_seconds)
        has_window = F.isnotnull("service") & (first_window <= last_window)
        raw_columns = (
            name if name in logs.columns else F.lit(None).cast("string").alias(name)
            for name in LOG_SCHEMA.names
        )
        window_columns = {
            "first": F.when(has_window, first_window),
            "last": F.when(has_window, last_window),
            "closes": period_index(
                F.col("clock") - F.lit(self.lateness).cast("interval"),
                self.slide_seconds,
            ),
            "late": F.when(
                has_window & (first_window <= watermark), F.struct(*raw_columns)
            ),
        }
        return hash_host_and_message(logs.withColumns(window_columns)).select(
            *LOG_COLUMNS, "known_at", *window_columns
        )
