"""Log counts per hour, service and level, maintained incrementally without rescanning earlier loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import cached
from logrove.functions.clock import collect_utc_dates
from logrove.operators.rollups import count_by_hour
from logrove.schemas import DAY_COLUMN, LONG, STRING, TIMESTAMP, struct
from logrove.sources.tables import Layout, Table

_ROLLUP_KEY = ["hour_start", "service", "level"]

HOURLY_LAYOUT = Layout(
    struct(hour_start=TIMESTAMP, service=STRING, level=STRING, log_count=LONG),
    time_column="hour_start",
    order=("service", "level", "hour_start"),
)


@dataclass(frozen=True)
class HourlyRollup:
    """An hourly rollup table that records a commit marker for each load, making merges idempotent."""

    table: Table

    def merge(self, logs_df: DataFrame, load: int) -> None:
        """Atomically merge a load's counts, rewriting only the affected date partitions. Loads may arrive in any order."""
        self.table.recover()
        commit_marker = f"load-{load:d}"
        if self.table.has_receipt(commit_marker):
            return
        with cached(count_by_hour(logs_df, "service", "level")) as increments_df:
            files = self.table.files_of(
                increments_df.agg(collect_utc_dates("hour_start")).first()[0]
            )
            combined_df = (
                self.table.read_files(files).drop(DAY_COLUMN).unionByName(increments_df)
            )
            self.table.replace(
                files,
                combined_df.groupBy(_ROLLUP_KEY).agg(
                    F.sum("log_count").alias("log_count")
                ),
                receipt=commit_marker,
            )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.table.read().select(*_ROLLUP_KEY, "log_count")
