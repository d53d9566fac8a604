"""Ingestion plans, from submitted events to stored logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrove.functions.clock import timestamp_literal
from logrove.jobs.hourly_rollup import HOURLY_LAYOUT, HourlyRollup
from logrove.jobs.ingest import Collector, Processor
from logrove.operators import entries, submissions
from logrove.plans.moments import TODAY
from logrove.schemas import DAY_COLUMN, LOG_SCHEMA
from logrove.sources.dataset import load, load_stream
from logrove.sources.tables import Table
from logrove.sources.workspace import create_scratch_workspace
from logrove.streaming.ingest import read_queue_stream, start_collector, start_processor
from logrove.streaming.runner import Run


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return whether the collector accepts it, with the reject reason if not."""
    validated = submissions.validate_events(load(spark, data_dir, "log_requests"))
    return validated.select(
        "request_id", F.isnull("reject_reason").alias("accepted"), "reject_reason"
    )


def collect_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on all requests and return the enqueued records."""
    collector = Collector.inside(create_scratch_workspace(spark, "collect"))
    collector.load(load(spark, data_dir, "log_requests"))
    return submissions.encoded_events(collector.queue.read())


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the queue for undecodable entries and for fields that need repair in decodable ones."""
    return entries.audit_entries(load(spark, data_dir, "stream_entries"))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decodable entry's normalized timestamp and whether it fell back to the arrival time."""
    logs = entries.entries_to_logs(load(spark, data_dir, "stream_entries"))
    return logs.select("entry_id", "timestamp", "used_fallback")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag to identify senders that are too late for the live detector or have clock skew."""
    return entries.summarize_arrival_lag(
        entries.entries_to_logs(load(spark, data_dir, "stream_entries"))
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue through the processor and return the log table."""
    workspace = create_scratch_workspace(spark, "ingest")
    processor = Processor.inside(workspace)
    run = Run(workspace / "checkpoint")
    start_processor(
        load_stream(spark, data_dir, "stream_entries"), processor, run
    ).awaitTermination()
    return processor.logs.read().select(LOG_SCHEMA.names)


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests through the collector, its queue and the processor, and return the log table."""
    workspace = create_scratch_workspace(spark, "ingest")
    collector = Collector.inside(workspace)
    processor = Processor.inside(workspace)
    run = Run(workspace / "checkpoint")
    start_collector(
        load_stream(spark, data_dir, "log_requests"), collector, run.stage("collector")
    ).awaitTermination()
    start_processor(
        read_queue_stream(collector.queue), processor, run.stage("processor")
    ).awaitTermination()
    return processor.logs.read().select(LOG_SCHEMA.names)


def backfill_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = TODAY,
    overlap: timedelta = timedelta(days=1)
) -> DataFrame:
    """Backfill logs from the queue in two overlapping batches and count existing and added rows per day and service."""
    processor = Processor.inside(create_scratch_workspace(spark, "backfill"))
    processor.logs.append(load(spark, data_dir, "service_logs"))
    queue = load(spark, data_dir, "stream_entries")
    processor.load(queue.filter(F.col("enqueued_at") < timestamp_literal(split)))
    processor.load(
        queue.filter(F.col("enqueued_at") >= timestamp_literal(split - overlap))
    )
    return (
        processor.logs.read()
        .groupBy(DAY_COLUMN, "service")
        .agg(
            F.count_if(F.isnull("entry_id")).alias("existing_rows"),
            F.count("entry_id").alias("added_rows"),
            F.count("*").alias("total_rows"),
        )
    )


def upsert_hourly_counts(
    spark: SparkSession, data_dir: str, *, split: datetime = TODAY
) -> DataFrame:
    """Roll up stored logs by hour, then upsert the queue in two batches. Retrying the last batch is a no-op."""
    rollup = HourlyRollup(
        Table.inside(
            create_scratch_workspace(spark, "rollup"), "hourly_counts", HOURLY_LAYOUT
        )
    )
    rollup.merge(load(spark, data_dir, "service_logs"), load=0)
    queued_logs = entries.entries_to_logs(load(spark, data_dir, "stream_entries"))
    is_before_split = F.col("enqueued_at") < timestamp_literal(split)
    for load_id, condition in (
        (1, is_before_split),
        (2, ~is_before_split),
        (2, ~is_before_split),
    ):
        rollup.merge(queued_logs.filter(condition), load=load_id)
    return rollup.read()
