"""Minute roll-ups that can run forever: old minutes close, and rows that miss their minute are set aside.

A watermark would bound the state just as well, but it drops late rows without a trace. Here every
row ends up in exactly one place: a closed minute, an open one or the table of late rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logrove.execution import cached, run_concurrently
from logrove.functions.clock import MINUTE, period_start
from logrove.operators.rollups import count_by_minute, with_error_rate
from logrove.schemas import LOG_SCHEMA, LONG, STRING, TIMESTAMP, struct
from logrove.sources.journal import Journal
from logrove.sources.location import Location
from logrove.streaming.carried import CarryoverStore
from logrove.streaming.clocks import stream_clock
from logrove.streaming.runner import Run

_ROLLUP_KEY = ["minute_start", "service"]
_ROLLUP_COLUMN_TYPES = {
    "minute_start": TIMESTAMP,
    "service": STRING,
    "volume": LONG,
    "error_count": LONG,
}


class WatermarkedRollups:
    """A minute closes once the ``stream_clock`` is more than ``lateness_minutes`` past it.

    The only state is the counts of the open minutes. A log stamped in the future waits in a minute of its own.
    """

    def __init__(self, folder: Location, lateness_minutes: int = 10) -> None:
        if lateness_minutes < 0:
            raise ValueError("the allowed lateness cannot be negative")
        self._lateness_seconds = lateness_minutes * MINUTE
        self._open = CarryoverStore(
            folder / "open", struct(**_ROLLUP_COLUMN_TYPES, closed_before=LONG)
        )
        self._closed = Journal(folder / "closed", struct(**_ROLLUP_COLUMN_TYPES))
        self._late = Journal(folder / "late", LOG_SCHEMA)

    def start(
        self, logs: DataFrame, run: Run, clock: str | None = None
    ) -> StreamingQuery:
        """Follow a log stream. If it comes in the order of its clock, the result does not depend on its batches."""
        reached = (
            F.unix_seconds(period_start(stream_clock(logs, clock), MINUTE))
            - self._lateness_seconds
        )
        return run.start(
            logs.select(*LOG_SCHEMA.names, reached.alias("reached")), self._add_batch
        )

    def late_rows(self) -> DataFrame:
        """The logs that came after their minute had closed, unchanged."""
        return self._late.read()

    def read(self) -> DataFrame:
        """Per minute and service, the counted rows, whether the minute is ``closed`` and its ``late_count``."""
        counts = (
            self._closed.read()
            .selectExpr(*_ROLLUP_COLUMN_TYPES, "true AS closed", "0L AS late_count")
            .union(
                self._open.read()
                .filter("service IS NOT NULL")
                .selectExpr(*_ROLLUP_COLUMN_TYPES, "false", "0L")
            )
            .union(
                count_by_minute(self.late_rows()).selectExpr(
                    *_ROLLUP_KEY, "0L", "0L", "true", "volume"
                )
            )
        )
        sums = (
            F.sum(name).alias(name) for name in ("volume", "error_count", "late_count")
        )
        totals = counts.groupBy(_ROLLUP_KEY).agg(
            *sums, F.every("closed").alias("closed")
        )
        return with_error_rate(totals).select(
            *_ROLLUP_COLUMN_TYPES, "error_rate", "closed", "late_count"
        )

    def _add_batch(self, rows: DataFrame, batch: int) -> None:
        with cached(rows):
            was_open = self._open.read(before=batch)
            clocks = rows.select("reached").unionByName(
                was_open, allowMissingColumns=True
            )
            cutoffs = clocks.agg(
                F.max("closed_before"), F.max(F.greatest("closed_before", "reached"))
            ).first()
            old_cutoff, cutoff = (F.lit(seconds).cast("long") for seconds in cutoffs)
            logs = rows.filter("service IS NOT NULL")
            is_late = (
                F.unix_seconds("timestamp") < F.greatest(old_cutoff, "reached")
            ).eqNullSafe(True)
            counts = (
                count_by_minute(logs.filter(~is_late))
                .unionByName(
                    was_open.filter("service IS NOT NULL").drop("closed_before")
                )
                .groupBy(_ROLLUP_KEY)
                .agg(
                    F.sum("volume").alias("volume"),
                    F.sum("error_count").alias("error_count"),
                )
            )
            is_closed = (F.unix_seconds("minute_start") < cutoff).eqNullSafe(True)
            # An empty row keeps the cutoff known when no minute is open.
            blank = rows.sparkSession.range(1, numPartitions=1).select()
            with cached(counts):
                still_open = counts.filter(~is_closed).unionByName(
                    blank, allowMissingColumns=True
                )
                run_concurrently(
                    rows.sparkSession,
                    lambda: self._late.write(logs.filter(is_late), batch),
                    lambda: self._closed.write(counts.filter(is_closed), batch),
                    lambda: self._open.write(
                        still_open.withColumn("closed_before", cutoff), batch
                    ),
                )
