"""Score feature vectors, generate alerts and calibrate thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.functions.clock import DAY, period_index
from logrove.functions.forest_udfs import score_flat_vectors
from logrove.functions.numbers import round_half_even
from logrove.operators.history import (
    feature_array,
    aggregate_contamination,
    explode_history_keys,
    with_hour_of_day,
)
from logrove.schemas import FEATURE_TYPES, FEATURES, GLOBAL_HOUR
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings

# A raw score this far from the threshold counts as 100% confidence.
FULL_CONFIDENCE_SCORE = 0.1

# The alert table stores counts as 32-bit integers.
MAX_STORED_COUNT = 2**31 - 1

MODEL_KEY = ["service", "hour_of_day"]

_BUNDLE_SECONDS = 7 * DAY

# Together these bound the rank error of an approximate quantile to 0.0007.
_QUANTILE_STEPS = 1000
_QUANTILE_ACCURACY = 10_000

_ALERT_TEMPLATE = (
    "Anomaly | model: %s | service: %s | confidence: %.1f%% | errors: %d/min | warnings: %d/min"
    " | logs: %d/min | error ratio: %.1f%% | hosts: %d | error burst: %d | message entropy: %.3f | raw score: %.4f"
)


def score_vectors(
    vectors: DataFrame,
    models: DataFrame,
    join_keys: list[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Inner-join vectors to models on ``join_keys`` and add the model metadata, ``score`` and ``raw_score``.

    Vectors are batched by model and week before the join, so a forest is copied once per batch rather
    than once per vector, and batch size stays bounded however long the input is. Both sides grow with
    the number of services, so neither is ever broadcast.
    """
    batches = (
        vectors.withColumns(
            {
                "week": period_index("window_end", _BUNDLE_SECONDS),
                "vector": feature_array(),
            }
        )
        .groupBy(*join_keys, "week")
        .agg(
            F.collect_list(F.struct("window_end", "vector", *passthrough_cols)).alias(
                "bundle"
            )
        )
    )
    metadata_cols = [name for name in models.columns if name != "forest"]
    feature_exprs = (
        f"CAST(row.vector[{index}] AS {data_type.simpleString()}) AS {name}"
        for index, (name, data_type) in enumerate(FEATURE_TYPES.items())
    )
    return (
        batches.join(models.hint("merge"), join_keys)
        .withColumn("scores", score_flat_vectors("forest", F.flatten("bundle.vector")))
        .selectExpr(
            *metadata_cols, "inline(arrays_zip(bundle, scores)) AS (row, score)"
        )
        .selectExpr(
            *metadata_cols,
            *(f"row.{name}" for name in ("window_end", *passthrough_cols)),
            *feature_exprs,
            "score",
            "score - score_offset AS raw_score",
        )
    )


def explode_fit_scores(fit_results: DataFrame) -> DataFrame:
    """Explode the scores computed during fitting into one row per vector, matching ``score_vectors`` output."""
    feature_exprs = (
        f"CAST(served.vectors[place * {len(FEATURES)} + {index}] AS {data_type.simpleString()}) AS {name}"
        for index, (name, data_type) in enumerate(FEATURE_TYPES.items())
    )
    return fit_results.selectExpr(
        "*", "posexplode(scores) AS (place, score)"
    ).selectExpr(
        *fit_results.drop("forest", "served", "scores").columns,
        "served.ends[place] AS window_end",
        "served.cycles[place] AS cycle",
        "served.history_points[place] AS history_points",
        *feature_exprs,
        "score",
        "score - score_offset AS raw_score",
    )


def score_features(
    vectors: DataFrame, models: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Score each vector with its service's global model and the seasonal model for its hour, if they exist."""
    scored = score_vectors(
        explode_history_keys(with_hour_of_day(vectors)),
        models,
        MODEL_KEY,
        passthrough_cols,
    )
    model_type = F.when(F.col("hour_of_day") == GLOBAL_HOUR, "global").otherwise(
        "seasonal"
    )
    return scored.withColumns({"model": model_type, "flagged": F.col("raw_score") < 0})


def alert_confidence(raw_score: Column) -> Column:
    """Return the distance from the threshold as a percentage, capped at 100.

    This is not a probability: clearly normal rows also reach 100.
    """
    return F.least(
        round_half_even(F.abs(raw_score) / FULL_CONFIDENCE_SCORE * 100, 1), F.lit(100.0)
    )


def combine_scores(
    scored: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    passthrough_cols: Sequence[str] = (),
    variant: Sequence[str] = (),
) -> DataFrame:
    """Combine the global and seasonal scores into one prediction per vector.

    The lower raw score is used, and ties go to the seasonal model. No alert cooldown is applied.
    ``variant`` lists extra grouping columns that distinguish vectors with the same service and window.
    """
    per_model_aggs = [
        F.expr(
            f"min(if(hour_of_day {comparison_op} {GLOBAL_HOUR}, {column}, NULL)) AS {model_type}_{column}"
        )
        for model_type, comparison_op in (("global", "="), ("seasonal", "!="))
        for column in ("raw_score", "trained_at")
    ]
    return (
        scored.groupBy("service", "window_end", *variant)
        .agg(
            *per_model_aggs,
            *(
                F.expr(f"min({name}) AS {name}")
                for name in (*FEATURES, *passthrough_cols)
            ),
        )
        .withColumn("raw_score", F.least("global_raw_score", "seasonal_raw_score"))
        .withColumn("confidence", alert_confidence(F.col("raw_score")))
        .selectExpr(
            "*",
            "if(raw_score = seasonal_raw_score, 'seasonal', 'global') AS model_used",
            "raw_score < 0 AS flagged",
            f"raw_score < 0 AND confidence >= {settings.min_confidence}D AS alerted",
        )
        .drop("global_raw_score", "seasonal_raw_score")
    )


def to_alert_rows(predictions: DataFrame) -> DataFrame:
    """Convert alerted predictions to the alert table schema, downcasting to 32 bits only after the alert decision.

    Counts are clamped to ``MAX_STORED_COUNT`` so that an overflow during a log spike cannot break alerting.
    ``find_clamped_alerts`` returns the original values.
    """

    def clamp_to_int32(count_col: str) -> Column:
        return F.least(count_col, F.lit(MAX_STORED_COUNT)).cast("int").alias(count_col)

    return predictions.filter("alerted").select(
        F.col("window_end").alias("detected_at"),
        "service",
        F.col("confidence").cast("float"),
        F.col("raw_score").cast("float"),
        clamp_to_int32("error_count"),
        clamp_to_int32("warn_count"),
        clamp_to_int32("total_logs"),
        F.col("error_ratio").cast("float"),
        clamp_to_int32("unique_hosts"),
    )


def find_clamped_alerts(predictions: DataFrame) -> DataFrame:
    """Return the original counts of the alerts that ``to_alert_rows`` clamps.

    Checking ``total_logs`` is sufficient because no other count can exceed it.
    """
    return predictions.filter(
        f"alerted AND total_logs > {MAX_STORED_COUNT}"
    ).selectExpr(
        "window_end AS detected_at",
        "service",
        "error_count",
        "warn_count",
        "total_logs",
        "unique_hosts",
    )


def format_alerts(predictions: DataFrame) -> DataFrame:
    """Return alerted predictions with a readable ``alert_text`` showing the model, all features and the score."""
    feature_cols = [
        F.col(name) * 100 if name == "error_ratio" else name for name in FEATURES
    ]
    alert_text = F.format_string(
        _ALERT_TEMPLATE,
        "model_used",
        "service",
        "confidence",
        *feature_cols,
        "raw_score",
    ).alias("alert_text")
    return predictions.filter("alerted").select(
        "service", "window_end", "model_used", "confidence", alert_text
    )


def _score_with_global_models(vectors: DataFrame, models: DataFrame) -> DataFrame:
    return score_vectors(
        vectors, models.filter(F.col("hour_of_day") == GLOBAL_HOUR), ["service"]
    )


def calibrate_thresholds(
    history: DataFrame, models: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute each saved global model's score offset from its service's rolling history, without retraining."""
    return (
        _score_with_global_models(history, models.drop("contamination"))
        .groupBy("service", "model_id", "score_offset")
        .agg(
            F.count("*").cast("int").alias("n_points"),
            aggregate_contamination(settings),
            F.sort_array(F.collect_list("score")).alias("scores"),
        )
        .filter(F.col("n_points") >= settings.min_points)
        .selectExpr("*", "contamination * (n_points - 1) AS rank")
        .selectExpr(
            "*", "scores[int(floor(rank))] AS below", "scores[int(ceil(rank))] AS above"
        )
        .selectExpr(
            "service",
            "model_id",
            "n_points",
            "contamination",
            "score_offset AS old_offset",
            "below + (above - below) * (rank - floor(rank)) AS new_offset",
        )
    )


def estimate_thresholds(
    vectors: DataFrame, models: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each saved global model's score quantile at its own contamination, over any number of vectors.

    ``percentile_approx`` only accepts constant percentages, so this computes a fine grid of quantiles
    and selects the nearest one.
    """
    fractions = ", ".join(
        f"{step / _QUANTILE_STEPS}D" for step in range(_QUANTILE_STEPS + 1)
    )
    quantile_grid = F.expr(
        f"percentile_approx(score, array({fractions}), {_QUANTILE_ACCURACY})"
    )
    nearest_index = (
        f"int(rint(least(greatest(contamination, 0), 1) * {_QUANTILE_STEPS}))"
    )
    return (
        _score_with_global_models(vectors, models)
        .groupBy("service", "model_id", "contamination")
        .agg(F.count("*").alias("n_vectors"), quantile_grid.alias("grid"))
        .filter(F.col("n_vectors") >= settings.min_points)
        .selectExpr(
            "service",
            "model_id",
            "n_vectors",
            "contamination",
            f"grid[{nearest_index}] AS approx_offset",
        )
    )
