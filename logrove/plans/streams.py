"""Plans that run the streaming jobs to completion on a replay of the exported tables."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logrove.jobs.detector import Detector
from logrove.jobs.ingest import Processor
from logrove.operators.entries import entries_to_logs
from logrove.operators.features import LOG_COLUMNS
from logrove.operators.saved_state import import_models
from logrove.operators.time_ranges import filter_before
from logrove.plans.detection import RESUMED_COLUMNS, VERDICT_COLUMNS
from logrove.plans.moments import NOW
from logrove.schemas import ALERT_SCHEMA, ENTRY_SCHEMA
from logrove.sources.dataset import load
from logrove.sources.location import Location
from logrove.sources.tables import ALERT_LAYOUT, Table
from logrove.sources.workspace import create_scratch_workspace
from logrove.streaming import detection, features, health, rollups
from logrove.streaming.closing_rollups import WatermarkedRollups
from logrove.streaming.live_tables import LiveTable
from logrove.streaming.replay import Replay, replay_unordered
from logrove.streaming.runner import Run, await_all

_StreamingJob = Callable[[DataFrame, Location, Run], LiveTable]


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    start: _StreamingJob,
) -> DataFrame:
    workspace = create_scratch_workspace(spark, "stream")
    schema = load(spark, data_dir, table).select(*columns).schema
    stream = replay_unordered(
        Location(spark, data_dir) / f"{table}.parquet", schema, workspace.root
    )
    return start(stream, workspace / "result", Run(workspace / "checkpoint")).final()


def stream_minute_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute per-minute volume and error rate from logs that may arrive out of order."""
    columns = ("timestamp", "service", "level")
    return _run_stream_to_completion(
        spark, data_dir, "service_logs", columns, rollups.start_minute_rollups
    )


def stream_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly counts per service and level directly from the raw queue."""

    def start_query(entries: DataFrame, table: Location, run: Run) -> LiveTable:
        return rollups.start_level_counts(entries_to_logs(entries), table, run)

    return _run_stream_to_completion(
        spark, data_dir, "stream_entries", ENTRY_SCHEMA.names, start_query
    )


def stream_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each hour's most frequent error messages from logs that may arrive out of order."""
    columns = ("timestamp", "service", "level", "message")
    return _run_stream_to_completion(
        spark, data_dir, "service_logs", columns, rollups.start_top_errors
    )


def stream_anomaly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly alert counts and mean confidence from alerts that may arrive out of order."""
    columns = ("detected_at", "service", "confidence")
    return _run_stream_to_completion(
        spark, data_dir, "anomalies", columns, rollups.start_anomaly_stats
    )


def stream_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-minute feature vectors, updating them when late logs arrive."""
    return _run_stream_to_completion(
        spark, data_dir, "service_logs", LOG_COLUMNS, features.start_minute_features
    )


def stream_approx_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute feature vectors with approximate distinct counts and bounded state per minute."""
    return _run_stream_to_completion(
        spark, data_dir, "service_logs", LOG_COLUMNS, features.start_estimated_features
    )


def stream_rollups_late_cutoff(
    spark: SparkSession, data_dir: str, *, lateness_minutes: int = 10
) -> DataFrame:
    """Compute watermarked minute rollups over stored logs, replayed by event time since they have no arrival time."""
    workspace = create_scratch_workspace(spark, "stream")
    watermarked_rollups = WatermarkedRollups(workspace / "result", lateness_minutes)
    logs = (
        Replay(load(spark, data_dir, "service_logs"), workspace.root, "timestamp")
        .release()
        .stream()
    )
    watermarked_rollups.start(
        logs, Run(workspace / "checkpoint"), clock="timestamp"
    ).awaitTermination()
    return watermarked_rollups.read()


def queue_rollups_late_cutoff(
    spark: SparkSession, data_dir: str, *, lateness_minutes: int = 10
) -> DataFrame:
    """Compute watermarked minute rollups over the queue, replayed in arrival order to reproduce actual late data."""
    workspace = create_scratch_workspace(spark, "stream")
    watermarked_rollups = WatermarkedRollups(workspace / "result", lateness_minutes)
    entries = (
        Replay(load(spark, data_dir, "stream_entries"), workspace.root, "enqueued_at")
        .release()
        .stream()
    )
    watermarked_rollups.start(
        entries_to_logs(entries), Run(workspace / "checkpoint")
    ).awaitTermination()
    return watermarked_rollups.read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live detector's point-in-time features per service: a one-minute window sliding every five seconds."""
    workspace = create_scratch_workspace(spark, "stream")
    entries = (
        Replay(load(spark, data_dir, "stream_entries"), workspace.root, "enqueued_at")
        .finish()
        .stream()
    )
    return features.start_live_features(
        entries, workspace / "result", Run(workspace / "checkpoint")
    ).final()


def stream_service_health(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return every service up/down transition before ``now``."""
    workspace = create_scratch_workspace(spark, "stream")
    historical_logs = filter_before(load(spark, data_dir, "service_logs"), now).select(
        "timestamp", "service"
    )
    logs = Replay(historical_logs, workspace.root, "timestamp").finish(now).stream()
    return health.start_health_watch(
        logs, workspace / "result", Run(workspace / "checkpoint"), "timestamp"
    ).final()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each one-minute window with the saved models as it closes, and return the alert table."""
    workspace = create_scratch_workspace(spark, "stream")
    alert_table = Table.inside(workspace, "alerts", ALERT_LAYOUT)
    replay = Replay(
        load(spark, data_dir, "service_logs").select(*LOG_COLUMNS),
        workspace.root,
        "timestamp",
    )
    models = import_models(load(spark, data_dir, "saved_models"))
    vectors = features.build_feature_windows(
        replay.finish().stream(), clock="timestamp"
    )
    detection.start_alerting(
        vectors, models, alert_table, Run(workspace / "checkpoint")
    ).awaitTermination()
    return alert_table.read().select(ALERT_SCHEMA.names)


def stream_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log stream in two detector runs, with the second resuming from persisted state only."""
    workspace = create_scratch_workspace(spark, "stream")
    replay = Replay(
        load(spark, data_dir, "service_logs").select(*LOG_COLUMNS),
        workspace.root,
        "timestamp",
    )

    def run_detector() -> Detector:
        detector = Detector(workspace / "detector")
        vectors = features.build_feature_windows(replay.stream(), clock="timestamp")
        detection.start_detection(
            vectors, detector, Run(workspace / "checkpoint")
        ).awaitTermination()
        return detector

    replay.release(1)
    run_detector()
    replay.finish()
    return run_detector().verdicts.read().select(VERDICT_COLUMNS)


def warm_start_monitor(
    spark: SparkSession, data_dir: str, *, start: datetime = NOW - timedelta(days=1)
) -> DataFrame:
    """Restore saved state, bootstrap the remaining services from stored logs, then score the queue every five seconds."""
    workspace = create_scratch_workspace(spark, "monitor")
    processor = Processor.inside(workspace)
    detector = Detector(workspace / "detector")
    startup_inputs = (
        load(spark, data_dir, table)
        for table in ("service_logs", "saved_models", "saved_histories")
    )
    model_sources = detector.start_up(*startup_inputs, start).select(
        "service", "source"
    )
    entries = (
        Replay(
            load(spark, data_dir, "stream_entries"), workspace.root, "enqueued_at", 2
        )
        .finish()
        .stream()
    )
    await_all(
        detection.start_monitor(
            entries, processor, detector, Run(workspace / "checkpoint"), after=start
        )
    )
    verdicts = (
        detector.verdicts.read()
        .join(model_sources, "service", "left")
        .fillna("waiting", ["source"])
    )
    return verdicts.select(*RESUMED_COLUMNS[:2], "source", *RESUMED_COLUMNS[2:])
