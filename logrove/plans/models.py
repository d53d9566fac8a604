"""Plans that fit, restore, recalibrate and refresh the detector's models and histories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logrove.execution import checkpoint_dataframe, empty
from logrove.jobs.detector import Detector
from logrove.jobs.reports import report_problems
from logrove.operators import cycles, history, refits, saved_state, scoring, training
from logrove.operators.features import (
    compute_count_only_features,
    compute_closed_minute_features,
)
from logrove.plans.features import minute_features
from logrove.plans.moments import NOW
from logrove.schemas import HISTORY_SCHEMA, MODEL_SCHEMA
from logrove.sources.dataset import load
from logrove.sources.workspace import create_scratch_workspace

_FIT_SUMMARY_COLUMNS = [
    "service",
    "hour_of_day",
    "n_points",
    "sample_size",
    "n_trees",
    "contamination",
    "mean_score",
    "score_offset",
]


def _create_detector(spark: SparkSession) -> Detector:
    return Detector(create_scratch_workspace(spark, "detector").root)


def fit_global_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one isolation forest per service."""
    models = training.fit_global_models(minute_features(spark, data_dir))
    return training.describe_models(_create_detector(spark).add_models(models)).select(
        _FIT_SUMMARY_COLUMNS
    )


def fit_seasonal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one isolation forest per service and hour of day, so daily seasonality does not trigger alerts."""
    models = training.fit_seasonal_models(minute_features(spark, data_dir))
    return training.describe_models(_create_detector(spark).add_models(models)).select(
        _FIT_SUMMARY_COLUMNS
    )


def retrain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, training set size and contamination of each model fit in a replay from empty state."""
    empty_history = empty(spark, HISTORY_SCHEMA)
    empty_models = empty(spark, MODEL_SCHEMA)
    vectors = checkpoint_dataframe(
        compute_count_only_features(load(spark, data_dir, "service_logs"))
    )
    vectors_with_cycles = checkpoint_dataframe(
        cycles.assign_cycles(vectors, empty_history, empty_models)
    )
    return refits.build_refit_training_sets(
        vectors_with_cycles, empty_history
    ).selectExpr(
        "service",
        "hour_of_day",
        "fit_cycle AS cycle",
        "trained_at",
        "n_points",
        "oldest_at",
        "contamination",
    )


def bootstrap_detector(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Cold-start the detector: save the last day as history and fit every model that has enough training data."""
    models = _create_detector(spark).bootstrap(
        load(spark, data_dir, "service_logs"), now
    )
    return training.describe_models(models).select(*_FIT_SUMMARY_COLUMNS, "trained_at")


def start_detector(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Warm-start the detector: restore saved state and bootstrap only the services without a global model."""
    detector = _create_detector(spark)
    detector.restore(
        load(spark, data_dir, "saved_models"), load(spark, data_dir, "saved_histories")
    )
    return detector.overview(
        detector.bootstrap(load(spark, data_dir, "service_logs"), now)
    )


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid model for each service and hour. Unreadable versions are reported and skipped."""
    saved_models = load(spark, data_dir, "saved_models")
    report_problems(
        saved_state.unreadable_models(saved_models),
        create_scratch_workspace(spark, "restore") / "unreadable_models",
    )
    return saved_state.describe_saved_models(
        saved_state.get_latest_valid_models(saved_models)
    )


def load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vectors of each service's latest valid history. Corrupt snapshots are reported and skipped."""
    saved_histories = load(spark, data_dir, "saved_histories")
    report_problems(
        saved_state.unreadable_histories(saved_histories),
        create_scratch_workspace(spark, "restore") / "unreadable_histories",
    )
    return saved_state.explode_saved_histories(
        saved_state.get_latest_valid_histories(saved_histories)
    )


def merge_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newer feature vectors to the saved histories and return them with a 1-based ``recency`` rank."""
    detector = _create_detector(spark)
    saved_histories = load(spark, data_dir, "saved_histories")
    detector.restore(saved_histories=saved_histories)
    detector.extend_history(
        saved_state.filter_unsaved_vectors(
            minute_features(spark, data_dir),
            saved_state.get_latest_valid_histories(saved_histories),
        )
    )
    return detector.rolling_history()


def export_detector_state(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Train on traffic up to ``now``, export the global models and histories, and summarize the restorable state."""
    detector = _create_detector(spark)
    detector.extend_history(
        compute_closed_minute_features(load(spark, data_dir, "service_logs"), now)
    )
    detector.add_models(training.fit_global_models(detector.rolling_history()))
    saved_models, saved_histories = detector.export(detector.state / "export", now)
    vector_counts = saved_state.get_latest_valid_histories(saved_histories).selectExpr(
        "service", "size(vectors) AS n_vectors"
    )
    model_summaries = saved_state.describe_saved_models(
        saved_state.get_latest_valid_models(saved_models)
    )
    return vector_counts.join(
        model_summaries.select("service", "n_trees", "n_nodes", "score_offset"),
        "service",
        "left",
    )


def refresh_model_store(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Refit on the last day, upsert into the model store and label each current model as replaced, added or kept."""
    detector = _create_detector(spark)
    join_keys = scoring.MODEL_KEY
    detector.restore(saved_models=load(spark, data_dir, "saved_models"))
    saved_keys = detector.models.changes().selectExpr(*join_keys, "true AS was_saved")
    refitted_keys = detector.refit(
        load(spark, data_dir, "service_logs"), now
    ).selectExpr(*join_keys, "true AS is_new")
    outcome_expr = "CASE WHEN is_new AND was_saved THEN 'replaced' WHEN is_new THEN 'added' ELSE 'kept' END AS outcome"
    return (
        training.describe_models(detector.models.read())
        .join(saved_keys, join_keys, "left")
        .join(refitted_keys, join_keys, "left")
        .selectExpr(
            *join_keys,
            outcome_expr,
            "trained_at",
            "n_points",
            "n_trees",
            "contamination",
            "score_offset"
        )
    )


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the outlier thresholds of the saved global models from each service's rolling history."""
    models = saved_state.import_models(load(spark, data_dir, "saved_models"))
    return scoring.calibrate_thresholds(
        history.rolling_history(minute_features(spark, data_dir)), models
    )


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier thresholds for the saved global models from all retained traffic."""
    models = saved_state.import_models(load(spark, data_dir, "saved_models"))
    return scoring.estimate_thresholds(minute_features(spark, data_dir), models)
