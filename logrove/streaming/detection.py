"""Anomaly detection on feature vectors as their windows close."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logrove.execution import checkpoint_dataframe
from logrove.jobs.alerting import score_and_store_alerts
from logrove.jobs.detector import Detector
from logrove.jobs.ingest import Processor
from logrove.sources.tables import Table
from logrove.streaming.features import NO_LATENESS, build_live_feature_windows
from logrove.streaming.ingest import start_processor
from logrove.streaming.runner import Run
from logrove.streaming.windows import WatermarkedWindows


def start_alerting(
    feature_windows: WatermarkedWindows,
    models_df: DataFrame,
    alerts_table: Table,
    run: Run,
) -> StreamingQuery:
    """Score feature vectors with static models, which are loaded once, and write each alert exactly once."""
    models_df = checkpoint_dataframe(models_df)
    handler = run.loader(
        lambda df, may_repeat: score_and_store_alerts(
            df, models_df, alerts_table, may_repeat=may_repeat
        ),
        alerts_table,
    )
    return feature_windows.start(run, handler)


def start_detection(
    feature_windows: WatermarkedWindows, detector: Detector, run: Run
) -> StreamingQuery:
    """Run the detector on feature vectors as their windows close.

    The forest models are too large to rewrite to a state store on every trigger, so state is kept in the
    detector's tables. The detector skips vectors it has already processed, so replaying a batch is idempotent.
    """
    return feature_windows.start(run, lambda batch_df, _: detector.detect(batch_df))


def start_monitor(
    entries_df: DataFrame,
    processor: Processor,
    detector: Detector,
    run: Run,
    lateness: str = NO_LATENESS,
    after: datetime | None = None,
) -> list[StreamingQuery]:
    """Start the full live pipeline on one queue: ingest all logs and score every service every five seconds.

    If the detector was trained on traffic up to a given time, pass it as ``after`` to score only later windows.
    """
    return [
        start_processor(entries_df, processor, run.stage("ingest")),
        start_detection(
            build_live_feature_windows(entries_df, lateness=lateness, after=after),
            detector,
            run.stage("detection"),
        ),
    ]
