"""Plans that build feature vectors and training histories."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logrove.operators import features, history
from logrove.plans.moments import NOW
from logrove.schemas import FEATURES
from logrove.sources.dataset import load


def minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven features per service and clock minute."""
    return features.minute_features(load(spark, data_dir, "service_logs"))


def approx_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute features with approximate distinct counts, using a single small shuffle."""
    return features.estimated_minute_features(load(spark, data_dir, "service_logs"))


def current_features(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW - timedelta(seconds=15)
) -> DataFrame:
    """Compute each service's features over the trailing minute, the input to one detector cycle."""
    return features.current_features(load(spark, data_dir, "service_logs"), now).drop(
        "window_end"
    )


def bootstrap_features(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the training vectors for a cold start, sorted by service and minute."""
    vectors = features.bootstrap_features(load(spark, data_dir, "service_logs"), now)
    return vectors.select("service", "minute_start", "hour_of_day", *FEATURES).orderBy(
        "service", "minute_start"
    )


def sliding_features(
    spark: SparkSession,
    data_dir: str,
    *,
    slide_seconds: int = features.LIVE_SLIDE_SECONDS
) -> DataFrame:
    """Compute features over a one-minute sliding window that advances every ``slide_seconds``."""
    return features.sliding_features(
        load(spark, data_dir, "service_logs"), slide_seconds
    )


def gap_filled_features(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Compute the last day's per-minute features, zero-filling minutes without logs so outages are visible."""
    return features.compute_gap_filled_features(
        load(spark, data_dir, "service_logs"), now
    )


def shannon_message_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shannon entropy of each minute's messages alongside the detector's proxy metric."""
    return features.compute_shannon_entropy(load(spark, data_dir, "service_logs"))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's baseline traffic by hour of day."""
    return features.seasonal_profile(load(spark, data_dir, "service_logs"))


def rolling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training vectors for each service's global model."""
    vectors = history.rolling_history(minute_features(spark, data_dir))
    return vectors.select("service", "window_end", "recency", *FEATURES)


def seasonal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training vectors for each seasonal model."""
    vectors = history.seasonal_history(minute_features(spark, data_dir))
    return vectors.select("service", "hour_of_day", "window_end", "recency", *FEATURES)


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which global and seasonal models have enough history to train."""
    return history.training_readiness(
        features.with_minute_window_end(load(spark, data_dir, "service_logs"))
    )


def service_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's contamination (expected outlier fraction) from the variability of its error counts."""
    vectors = features.compute_count_only_features(
        load(spark, data_dir, "service_logs")
    )
    return history.service_contamination(history.rolling_history(vectors))
