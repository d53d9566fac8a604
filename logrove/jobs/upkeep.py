"""Retention and compaction of date-partitioned tables. Run one job at a time per table; concurrent ingestion is safe."""

import logging
import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import run_concurrently
from logrove.functions.clock import to_utc, to_epoch_micros, timestamp_literal
from logrove.jobs.ingest import Processor
from logrove.operators.inventory import summarize_files_by_day
from logrove.operators.time_ranges import filter_time_range
from logrove.settings import RETENTION_DAYS
from logrove.sources.tables import MAX_TASK_ROWS, TARGET_FILE_BYTES, Table

log = logging.getLogger(__name__)

# Tables too small to reach the target file size still get up to _MIN_TASKS tasks of at least _MIN_TASK_ROWS rows.
_MIN_TASKS, _MIN_TASK_ROWS = 8, 50_000

_MAINTENANCE_REPORT_SCHEMA = """table_name string, event_date string, rows_added long, rows_expired long, rows_kept long,
    bytes_before long, bytes_after long"""


@dataclass(frozen=True)
class PartitionStats:
    """Row, file, byte and write counts for one date partition."""

    rows: int = 0
    files: int = 0
    bytes: int = 0
    writes: int = 0

    def is_fragmented(self, target_file_bytes: int) -> bool:
        """Return whether the files may have overlapping sort ranges, or are far too many for the partition's size."""
        return self.writes > 1 or self.files > 2 * _compute_task_count(
            [self], target_file_bytes
        )


def collect_partition_stats(table: Table) -> dict[str, PartitionStats]:
    """Return stats for each non-empty partition, keyed by ISO date. Executors read them from the file footers."""
    if table.location.is_empty():
        return {}
    stats_df = summarize_files_by_day(table.read()).withColumn(
        "event_date", F.col("event_date").cast("string")
    )
    return {day: PartitionStats(*metrics) for day, *metrics in stats_df.collect()}


def get_table_size_bytes(table: Table) -> int:
    """Return the total size of all date partitions in bytes."""
    return sum(partition_dir.total_bytes() for partition_dir in table.days())


def format_storage_report(table: Table, bytes_before: int) -> str:
    """Describe the table's size reduction, and the size and location of its superseded files."""
    size_summary = f"{table.location.path} is {bytes_before - get_table_size_bytes(table)} bytes smaller"
    return f"{size_summary}; {table.retired.total_bytes()} bytes of superseded files are in {table.retired.path}"


def expire(
    table: Table, now: datetime | None = None, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete rows whose timestamp, truncated to seconds, is at least ``retention_days`` before ``now``.

    Fully expired partitions are dropped without being read. Only the partition containing the cutoff is rewritten.
    """
    if retention_days < 1:
        raise ValueError("the retention must be at least one day")
    table.recover()
    cutoff = (to_utc(now) - timedelta(days=retention_days)).replace(
        microsecond=0
    ) + timedelta(seconds=1)
    partitions = table.days().items()
    paths_to_remove = [
        partition_dir for partition_dir, day in partitions if day < cutoff.date()
    ]
    retained_df = None
    boundary_files = [
        file
        for partition_dir, day in partitions
        if day == cutoff.date()
        for file in partition_dir.children()
    ]
    boundary_df = table.read_files(boundary_files)
    is_retained = F.col(table.layout.time_column) >= timestamp_literal(cutoff)
    if not boundary_df.filter(~is_retained).isEmpty():
        paths_to_remove = paths_to_remove + boundary_files
        retained_df = boundary_df.filter(is_retained)
    if paths_to_remove:
        table.replace(paths_to_remove, retained_df)


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition that has files from multiple writes, or too many files, into a few sorted files."""
    table.recover()
    _compact_partitions(
        table, collect_partition_stats(table).items(), target_file_bytes
    )


def run_nightly_maintenance(
    queue_df: DataFrame,
    processor: Processor,
    alerts_table: Table,
    now: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
    load_until: datetime | None = None,
) -> DataFrame:
    """Load entries added since the last run, apply retention to both tables and compact log partitions with new rows.

    The queue must be complete up to ``load_until``, which is exclusive and defaults to ``now``.
    Returns the row and byte changes per partition. Partitions without new or expired rows are left untouched, and
    rerunning after an interruption completes the work without duplicating rows.
    """
    now, spark, tables = (
        to_utc(now),
        queue_df.sparkSession,
        {"logs": processor.logs, "alerts": alerts_table},
    )

    def maintain_table(name: str) -> list[tuple]:
        table = tables[name]
        table.recover()
        initial_stats = loaded_stats = collect_partition_stats(table)
        if table is processor.logs:
            _load_new_entries(queue_df, processor, load_until or now)
            loaded_stats = collect_partition_stats(table)
        rows_added = {
            day: stats.rows - initial_stats.get(day, PartitionStats()).rows
            for day, stats in loaded_stats.items()
        }
        bytes_after_load = get_table_size_bytes(table)
        expire(table, now, retention_days)
        if table is processor.logs:
            _compact_partitions(
                table,
                (
                    (day, stats)
                    for day, stats in loaded_stats.items()
                    if rows_added[day] or stats.writes > 1
                ),
            )
        log.info(format_storage_report(table, bytes_after_load))
        final_stats = dict.fromkeys(
            loaded_stats, PartitionStats()
        ) | collect_partition_stats(table)
        return [
            (
                name,
                day,
                rows_added[day],
                stats.rows - final_stats[day].rows,
                final_stats[day].rows,
                stats.bytes,
                final_stats[day].bytes,
            )
            for day, stats in loaded_stats.items()
        ]

    logs_report, alerts_report = run_concurrently(
        spark, lambda: maintain_table("logs"), lambda: maintain_table("alerts")
    )
    report_df = spark.createDataFrame(
        logs_report + alerts_report, _MAINTENANCE_REPORT_SCHEMA
    ).withColumn("event_date", F.to_date("event_date"))
    return report_df.select(timestamp_literal(now).alias("run_at"), "*")


def _load_new_entries(
    queue_df: DataFrame, processor: Processor, until: datetime
) -> None:
    """Load entries from a stored high-water mark, since deduplication cannot detect entries whose logs have expired."""
    watermark_dir = processor.logs.location / "_loaded_until"
    watermark = max(
        (int(marker.name) for marker in watermark_dir.children()), default=None
    )
    new_entries_df = filter_time_range(
        queue_df, "enqueued_at", watermark, to_epoch_micros(until)
    )
    (latest_micros,) = new_entries_df.agg(F.unix_micros(F.max("enqueued_at"))).first()
    if latest_micros is not None:
        processor.load(new_entries_df)
        (watermark_dir / str(latest_micros + 1)).make_folder()


def _compact_partitions(
    table: Table,
    partitions: Iterable[tuple[str, PartitionStats]],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    fragmented = {
        day: stats
        for day, stats in partitions
        if stats.is_fragmented(target_file_bytes)
    }
    if files := table.files_of(fragmented):
        table.replace(
            files,
            table.read_files(files),
            _compute_task_count(fragmented.values(), target_file_bytes),
        )


def _compute_task_count(
    partition_stats: Collection[PartitionStats], target_file_bytes: int
) -> int:
    total_bytes = sum(stats.bytes for stats in partition_stats)
    total_rows = sum(stats.rows for stats in partition_stats)
    required_tasks = math.ceil(
        max(total_bytes / target_file_bytes, total_rows / MAX_TASK_ROWS)
    )
    return max(required_tasks, min(_MIN_TASKS, total_rows // _MIN_TASK_ROWS))
