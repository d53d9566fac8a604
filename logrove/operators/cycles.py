"""A parallel, set-based implementation of the sequential detection loop.

Logically, the detector processes a service's vectors one at a time: it appends each to the histories, refits
any models that are due and scores the vector. The timing and training data of a fit depend only on counts,
never on earlier scores. The whole schedule is therefore computed up front, and all fits run in parallel.

Each stored vector has these counters, 1-based within its service:

* ``position``: its index in the global history. ``season_position`` is its index in its hour-of-day history.
* ``cycle``: the number of vectors the loop has processed. Restored and bootstrapped vectors do not increment it.
* ``global_fit`` and ``seasonal_fit``: the cycles at which the models that score it were fitted, or null to use
  the model that was current before its batch began.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logrove.execution import spread
from logrove.functions.clock import HOUR, period_index
from logrove.operators.history import with_hour_of_day
from logrove.operators.scoring import (
    MODEL_KEY,
    combine_scores,
    score_vectors,
    explode_fit_scores,
)
from logrove.schemas import FEATURES, GLOBAL_HOUR, HISTORY_SCHEMA
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings


def _with_history_progress(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the latest position, cycle and seasonal position in the history for each row's service and hour of day."""
    progress = (
        history.groupBy("service", "hour_of_day")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("position", "season_position", "cycle")
            )
        )
        .groupBy("service")
        .agg(
            F.expr("max(position) AS last_position"),
            F.expr("max(cycle) AS last_cycle"),
            F.expr(
                f"map_from_entries(collect_list((coalesce(hour_of_day, {GLOBAL_HOUR}), season_position))) AS seasons"
            ),
        )
    )
    return df.join(progress, "service", "left").selectExpr(
        *df.columns,
        "coalesce(last_position, 0) AS last_position",
        "coalesce(last_cycle, 0) AS last_cycle",
        "coalesce(try_element_at(seasons, hour_of_day), 0) AS last_season_position",
    )


def filter_new_vectors(vectors: DataFrame, history: DataFrame) -> DataFrame:
    """Return the vectors that are newer than the latest one in their service's history."""
    high_water_marks = history.groupBy("service").agg(
        F.max("window_end").alias("last_end")
    )
    return (
        vectors.join(high_water_marks, "service", "left")
        .filter("last_end IS NULL OR window_end > last_end")
        .drop("last_end")
    )


def trim_history(
    history: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the vectors that are still within a history window or were used to train the current global model."""
    in_global = f"position > last_position - last_cycle % {settings.refit_every} - {settings.history_size}"
    in_seasonal = (
        f"season_position > last_season_position - {settings.seasonal_history_size}"
    )
    return (
        _with_history_progress(history, history)
        .filter(f"{in_global} OR {in_seasonal}")
        .select(history.columns)
    )


def index_training_vectors(vectors: DataFrame, history: DataFrame) -> DataFrame:
    """Build history rows for new training-only vectors, whose number per service is bounded.

    Vectors with a null ``hour_of_day`` are excluded from the seasonal histories.
    """
    season_row_number = (
        "row_number() OVER (PARTITION BY service, hour_of_day ORDER BY window_end)"
    )
    return _with_history_progress(
        filter_new_vectors(vectors, history), history
    ).selectExpr(
        "service",
        "window_end",
        "hour_of_day",
        "last_position + row_number() OVER (PARTITION BY service ORDER BY window_end) AS position",
        f"if(hour_of_day IS NULL, NULL, last_season_position + {season_row_number}) AS season_position",
        "last_cycle AS cycle",
        "bigint(NULL) AS global_fit",
        "bigint(NULL) AS seasonal_fit",
        *FEATURES,
    )


def assign_cycles(
    vectors: DataFrame,
    history: DataFrame,
    models: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build history rows for the output of ``filter_new_vectors``, continuing from the given history and models.

    Counters match those of the sequential loop. A global model is fitted as soon as a service without one has
    ``min_points`` vectors, and again at every ``refit_every``-th cycle. Those cycles also refit the seasonal
    model for their hour of day.

    Vectors are only sorted within a clock hour. State that carries over between hours is computed from a
    table of hourly counts.
    """
    hourly_vectors = with_hour_of_day(vectors).withColumn(
        "hour", period_index("window_end", HOUR)
    )
    hour_row_number = F.row_number().over(
        Window.partitionBy("service", "hour").orderBy("window_end")
    )
    global_refit = _latest_refit_cycle("cycle", "last_cycle", "last_position", settings)
    seasonal_refit = _latest_refit_cycle(
        "cycle", "cycles_before", "season_before", settings
    )
    return (
        hourly_vectors.join(
            _compute_hourly_state(hourly_vectors, history, models, settings),
            ["service", "hour"],
        )
        .withColumn("cycle", F.col("cycles_before") + hour_row_number)
        .withColumns(
            {
                "position": F.expr("last_position + cycle - last_cycle"),
                "season_position": F.expr("season_before + cycle - cycles_before"),
                "global_fit": F.greatest(
                    global_refit, F.expr("if(first_fit <= cycle, first_fit, NULL)")
                ),
                "seasonal_fit": F.coalesce(seasonal_refit, "seasonal_fit_before"),
            }
        )
        .select(HISTORY_SCHEMA.names)
    )


def _compute_hourly_state(
    hourly_vectors: DataFrame,
    history: DataFrame,
    models: DataFrame,
    settings: DetectorSettings,
) -> DataFrame:
    """Compute the loop state at the start of each clock hour in which a service has vectors."""
    preceding_window = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    service_window = preceding_window.partitionBy("service")
    seasonal_window = preceding_window.partitionBy("service", "hour_of_day")
    services_with_model = (
        models.filter(F.col("hour_of_day") == GLOBAL_HOUR)
        .selectExpr("service", "true AS has_model")
        .distinct()
    )
    first_fit = f"if(has_model, NULL, last_cycle + greatest(1, {settings.min_points} - last_position))"
    last_fit_of_hour = _latest_refit_cycle(
        "cycles_before + count", "cycles_before", "season_before", settings
    )

    def running_count(offset_col: str, window: WindowSpec) -> Column:
        return F.col(offset_col) + F.coalesce(F.sum("count").over(window), F.lit(0))

    return (
        _with_history_progress(
            hourly_vectors.groupBy("service", "hour", "hour_of_day").count(), history
        )
        .join(services_with_model, "service", "left")
        .withColumns(
            {
                "cycles_before": running_count("last_cycle", service_window),
                "season_before": running_count("last_season_position", seasonal_window),
                "first_fit": F.expr(first_fit),
            }
        )
        .withColumn(
            "seasonal_fit_before", F.max(last_fit_of_hour).over(seasonal_window)
        )
        .drop("hour_of_day")
    )


def _latest_refit_cycle(
    up_to_cycle: str, after_cycle: str, initial_points: str, settings: DetectorSettings
) -> Column:
    """Return the last refit cycle in a range, or null if there is none or the history was then below ``min_points``."""
    refit_cycle = f"({up_to_cycle}) div {settings.refit_every} * {settings.refit_every}"
    added_points = f"{refit_cycle} - {after_cycle}"
    return F.expr(
        f"if({added_points} > 0 AND {initial_points} + {added_points} >= {settings.min_points}, {refit_cycle}, NULL)"
    )


def explode_by_history(history: DataFrame) -> DataFrame:
    """Return one row per vector and history it belongs to, with its index (``place``) and the model's ``fit_cycle``."""
    stack_expr = f"stack(2, {GLOBAL_HOUR}, position, global_fit, hour_of_day, season_position, seasonal_fit)"
    passthrough_cols = ("service", "window_end", "cycle", "position", *FEATURES)
    return history.selectExpr(
        *passthrough_cols, f"{stack_expr} AS (hour_of_day, place, fit_cycle)"
    ).filter("place IS NOT NULL")


def with_history_points(
    history: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``history_points``, the size of the global history after each vector is appended."""
    return history.withColumn(
        "history_points", F.expr(f"int(least(position, {settings.history_size}))")
    )


def score_cycles(
    cycles: DataFrame,
    fits: DataFrame,
    previous_models: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    num_partitions: int = 1,
) -> DataFrame:
    """Score each vector in ``cycles`` that has a model, from this batch's ``fits`` or else from ``previous_models``."""
    vectors = with_history_points(
        explode_by_history(cycles).filter("fit_cycle IS NULL"), settings
    )
    # Broadcast at most 25 rows. A live batch falls within one hour, so this prunes most models before the shuffle.
    active_hours = F.broadcast(vectors.select("hour_of_day").distinct())
    active_models = previous_models.join(active_hours, "hour_of_day", "left_semi")
    passthrough_cols = ("cycle", "history_points")
    scores = explode_fit_scores(fits).unionByName(
        score_vectors(vectors, active_models, MODEL_KEY, passthrough_cols)
    )
    # Consecutive vectors are similar, so partitioning them together by hour reduces the shuffle size.
    partitioned_scores = spread(
        scores.withColumn("hour", period_index("window_end", HOUR)),
        num_partitions,
        "service",
        "hour",
    )
    return combine_scores(
        partitioned_scores, settings, passthrough_cols, ["hour"]
    ).drop("hour")
