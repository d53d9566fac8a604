"""Fit Isolation Forests in parallel, one at a time on each cluster core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.functions.forest_udfs import fit_batches
from logrove.operators.history import (
    build_all_histories,
    rolling_history,
    build_training_sets,
)
from logrove.schemas import FIT_SCHEMA, GLOBAL_HOUR, MODEL_SCHEMA
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings


def fit_forests(
    training_sets: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one model per training set, with ``score_offset`` at the ``contamination`` quantile of its training scores.

    Training is deterministic. Sampling is seeded by service, hour of day and fit cycle and is independent
    of vector order, so task retries, different clusters and different batch boundaries give the same trees.
    """
    return _select_fit_inputs(training_sets, settings).mapInArrow(
        fit_batches, MODEL_SCHEMA
    )


def fit_and_score(
    training_sets: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit models as in ``fit_forests`` and add ``scores`` for the vectors in each training set's ``served`` column.

    A forest is much larger than those vectors, so they are scored in the task that fits it. A model marked
    ``is_superseded`` is not needed for further scoring and is returned in archived format.
    """
    return _select_fit_inputs(
        training_sets, settings, "served", "is_superseded"
    ).mapInArrow(fit_batches, FIT_SCHEMA)


def _select_fit_inputs(
    training_sets: DataFrame, settings: DetectorSettings, *extra_cols: str
) -> DataFrame:
    return training_sets.select(
        "service",
        "hour_of_day",
        "fit_cycle",
        "trained_at",
        "n_points",
        "contamination",
        "vectors",
        F.expr(
            f"if(hour_of_day = {GLOBAL_HOUR}, {settings.global_trees}, {settings.seasonal_trees}) AS n_trees"
        ),
        F.xxhash64(F.lit(settings.seed), "service", "hour_of_day", "fit_cycle").alias(
            "seed"
        ),
        *extra_cols,
    )


def fit_global_models(
    vectors: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one model per service on its rolling history."""
    history = rolling_history(vectors, settings).withColumn(
        "hour_of_day", F.lit(GLOBAL_HOUR)
    )
    return fit_forests(build_training_sets(history, settings), settings)


def fit_seasonal_models(
    vectors: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one model per service and hour of day, using the contamination of the service's rolling history."""
    training_sets = build_training_sets(
        build_all_histories(vectors, settings), settings
    )
    return fit_forests(
        training_sets.filter(F.col("hour_of_day") != GLOBAL_HOUR), settings
    )


def describe_models(models: DataFrame) -> DataFrame:
    """Summarize models, replacing the forest with its ``n_trees`` and ``sample_size``."""
    return models.select("*", "forest.n_trees", "forest.sample_size").drop("forest")
