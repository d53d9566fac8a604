"""Plans that write date-partitioned tables, scan them by time range and enforce retention."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrove.execution import checkpoint_dataframe, run_concurrently
from logrove.jobs import upkeep
from logrove.jobs.ingest import Processor
from logrove.jobs.viewer import View, refresh_viewer, union_panel_rows
from logrove.operators import inventory
from logrove.plans.moments import NOW, TODAY
from logrove.schemas import LOG_SCHEMA
from logrove.settings import MAX_LOOKBACK_HOURS
from logrove.sources.dataset import load
from logrove.sources.tables import ALERT_LAYOUT, LOG_LAYOUT, Table
from logrove.sources.workspace import Workspace, create_scratch_workspace

MAINTENANCE_TIMES = tuple(TODAY + timedelta(days=days) for days in (-1, 0, 1))
VIEWS = {
    "default": View(),
    "filtered": View("edge-gateway", "error", "deadline", MAX_LOOKBACK_HOURS),
}


def _set_up_storage(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> tuple[Processor, Table]:
    processor = Processor.inside(workspace)
    alert_table = Table.inside(workspace, "alerts", ALERT_LAYOUT)
    logs = load(spark, data_dir, "service_logs")
    anomalies = load(spark, data_dir, "anomalies")
    run_concurrently(
        spark,
        lambda: processor.logs.append(logs),
        lambda: alert_table.append(anomalies),
    )
    return processor, alert_table


def _create_log_table(spark: SparkSession, data_dir: str) -> Table:
    table = Table.inside(create_scratch_workspace(spark, "storage"), "logs", LOG_LAYOUT)
    table.append(load(spark, data_dir, "service_logs"))
    return table


def write_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs to a date-partitioned table and summarize its contents."""
    return inventory.summarize_by_level(_create_log_table(spark, data_dir).read())


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = NOW - timedelta(days=7),
    end: datetime = NOW - timedelta(days=1),
) -> DataFrame:
    """Write the logs and read back a time range using partition pruning."""
    return _create_log_table(spark, data_dir).read(start, end).select(LOG_SCHEMA.names)


def expire_logs(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Write the logs, apply the retention policy and report how many rows were deleted per day."""
    table = _create_log_table(spark, data_dir)
    counts_before = checkpoint_dataframe(inventory.summarize_by_day(table.read()))
    upkeep.expire(table, now)
    return inventory.diff_daily_counts(
        counts_before, inventory.summarize_by_day(table.read())
    )


def expire_anomalies(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Write the alerts, apply the retention policy and return the remaining rows."""
    table = Table.inside(
        create_scratch_workspace(spark, "storage"), "alerts", ALERT_LAYOUT
    )
    table.append(load(spark, data_dir, "anomalies"))
    upkeep.expire(table, now)
    return table.read()


def nightly_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    nights: Sequence[datetime] = MAINTENANCE_TIMES,
) -> DataFrame:
    """Write the log and alert tables, then load, expire and compact them nightly. The last run drains the queue."""
    processor, alert_table = _set_up_storage(
        spark, data_dir, create_scratch_workspace(spark, "storage")
    )
    queue = load(spark, data_dir, "stream_entries")
    reports = [
        upkeep.run_nightly_maintenance(queue, processor, alert_table, run_time)
        for run_time in nights[:-1]
    ]
    reports.append(
        upkeep.run_nightly_maintenance(
            queue, processor, alert_table, nights[-1], load_until=datetime.max
        )
    )
    return reduce(DataFrame.union, reports)


def viewer_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Write the log and alert tables, publish all log viewer panels for both views and return the panel rows."""
    workspace = create_scratch_workspace(spark, "viewer")
    processor, alert_table = _set_up_storage(spark, data_dir, workspace)
    source_dfs = processor.logs.read(), alert_table.read()
    rows_by_view = {
        name: union_panel_rows(
            refresh_viewer(*source_dfs, workspace / name, filters, now)
        )
        for name, filters in VIEWS.items()
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("view_name"), "*")
            for name, df in rows_by_view.items()
        ),
    )
