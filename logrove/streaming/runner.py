"""Start streaming queries and detect micro-batches that may be reprocessed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logrove.sources.location import Location
from logrove.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval``, such as "5 seconds", the query processes all available data and then terminates.
    """

    checkpoint: Location
    interval: str | None = None

    def stage(self, name: str) -> "Run":
        """Return the same settings with a checkpoint subdirectory, for one query of a multi-query job."""
        return Run(self.checkpoint / name, self.interval)

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to the handler. If it fails, the query stops and a restart retries that batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint.path
        )
        return writer.foreachBatch(handler).trigger(**trigger).start()

    def loader(
        self, load_fn: Callable[[DataFrame, bool], object], target: Table
    ) -> BatchHandler:
        """Wrap ``load_fn(df, may_repeat)`` in a handler that requests deduplication against ``target`` only when needed.

        After a restart, only the first batch can already have been written. However, a new checkpoint with a
        non-empty target may be reprocessing the whole source, so in that case every batch of the run is checked.
        """
        may_be_reprocessing = (
            self.checkpoint.is_empty() and not target.location.is_empty()
        )
        last_batch_id = None

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal last_batch_id
            load_fn(
                batch_df,
                may_be_reprocessing
                or last_batch_id is None
                or batch_id <= last_batch_id,
            )
            last_batch_id = batch_id

        return load_batch


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others so that the job is not left partially running."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
