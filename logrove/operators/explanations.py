"""Counterfactual alert explanations: which features were anomalous, and which of those the alert depends on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.operators.scoring import combine_scores, score_features
from logrove.schemas import FEATURES
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings


def compute_feature_medians(vectors: DataFrame) -> DataFrame:
    """Compute each feature's median per service as ``usual_NAME``, using the lower median to get an observed value.

    Values are counted map-side before the shuffle, so cost scales with distinct values rather than history length.
    """
    medians = (
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name}) AS usual_{name}")
        for name in FEATURES
    )
    return vectors.groupBy("service").agg(*medians)


def explain_alerts(
    vectors: DataFrame, models: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore each alert with one ``feature`` at a time set to its median, and flag whether that ``clears`` the alert.

    Both inputs are read twice, so persist them if they are expensive to compute.
    """
    alerts = combine_scores(score_features(vectors, models), settings).filter("alerted")
    stack_args = ", ".join(
        f"'{name}', double({name}), usual_{name}" for name in FEATURES
    )
    variants = (
        alerts.join(compute_feature_medians(vectors), "service")
        .selectExpr(
            "*", f"stack({len(FEATURES)}, {stack_args}) AS (feature, observed, usual)"
        )
        .withColumns(
            {
                name: F.expr(f"if(feature = '{name}', usual, {name})")
                for name in FEATURES
            }
        )
        .withColumnRenamed("raw_score", "alert_score")
    )
    variant_cols = ("feature", "observed", "usual", "alert_score")
    return combine_scores(
        score_features(variants, models, variant_cols), settings, variant=variant_cols
    ).selectExpr(
        "service",
        "window_end",
        "feature",
        "observed",
        "usual",
        "alert_score AS raw_score",
        "raw_score AS raw_score_if_usual",
        "NOT alerted AS clears",
    )
