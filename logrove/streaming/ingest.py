"""Streaming ingestion. No watermark is applied: every log is written to its event-date partition, however late."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logrove.functions.clock import to_utc, timestamp_literal
from logrove.jobs.ingest import Collector, Processor
from logrove.sources.streams import read_stream
from logrove.sources.tables import Table
from logrove.streaming.runner import Run


def start_collector(
    requests_df: DataFrame, collector: Collector, run: Run
) -> StreamingQuery:
    """Validate a stream of requests and enqueue the valid ones."""
    return run.start(requests_df, run.loader(collector.load, collector.queue))


def start_processor(
    entries_df: DataFrame, processor: Processor, run: Run
) -> StreamingQuery:
    """Write a stream of queue entries to the log table with exactly-once semantics."""
    return run.start(entries_df, run.loader(processor.load, processor.logs))


def read_queue_stream(queue: Table, max_files: int | None = None) -> DataFrame:
    """Read a collector's queue as a streaming DataFrame."""
    return read_stream(
        queue.location.make_folder(),
        queue.layout.schema,
        queue.layout.format,
        max_files,
    )


def send_heartbeat(queue: Table, now: datetime | None = None) -> None:
    """Signal to consumers that all entries before ``now`` have been enqueued, so windows close even when idle."""
    heartbeat_df = queue.location.spark.range(1, numPartitions=1).select(
        timestamp_literal(to_utc(now)).alias("enqueued_at")
    )
    queue.append(heartbeat_df.to(queue.layout.schema))
