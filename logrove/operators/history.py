"""Training histories: select each model's training vectors and estimate its service's contamination.

Each service has a global history (``hour_of_day`` -1) and a seasonal history per hour of day. It has
one vector per window regardless of log volume, so these steps have no hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrove.functions.clock import utc_hour
from logrove.functions.numbers import stable_stddev_pop, round_half_even
from logrove.operators.ranking import top_per_group
from logrove.schemas import FEATURES, GLOBAL_HOUR
from logrove.session import get_cpu_bound_partitions
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings

# Contamination is the fraction of training vectors that a model treats as outliers.
MIN_CONTAMINATION = 0.01
ERROR_FREE_CONTAMINATION = 0.02
MAX_CONTAMINATION = 0.05


def feature_array() -> Column:
    """Return the seven features as an array of doubles, in the order that models expect."""
    return F.expr(f"array({', '.join(f'double({name})' for name in FEATURES)})")


def with_hour_of_day(vectors: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, the UTC hour of ``window_end``, which determines a vector's seasonal model."""
    return vectors.withColumn("hour_of_day", utc_hour("window_end"))


def explode_history_keys(vectors: DataFrame) -> DataFrame:
    """Emit each vector twice: once with its own ``hour_of_day`` and once with -1 for the global history."""
    return vectors.withColumn(
        "hour_of_day", F.expr(f"explode(array({GLOBAL_HOUR}, hour_of_day))")
    )


def history_size(settings: DetectorSettings) -> Column:
    """Return the maximum number of vectors in the history for a row's ``hour_of_day``."""
    return F.expr(
        f"if(hour_of_day = {GLOBAL_HOUR}, {settings.history_size}, {settings.seasonal_history_size})"
    )


def _newest(vectors: DataFrame, group_cols: list[str], limit: int) -> DataFrame:
    return top_per_group(vectors, group_cols, [F.desc("window_end")], limit, "recency")


def rolling_history(
    vectors: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each service's latest vectors, limited by count rather than age, with a 1-based ``recency`` rank."""
    return _newest(vectors, ["service"], settings.history_size)


def seasonal_history(
    vectors: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest vectors per service and hour of day, with a 1-based ``recency`` rank."""
    return _newest(
        with_hour_of_day(vectors),
        ["service", "hour_of_day"],
        settings.seasonal_history_size,
    )


def build_all_histories(
    vectors: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the rolling and seasonal histories in a single pass over the vectors."""
    max_size = max(settings.history_size, settings.seasonal_history_size)
    ranked = _newest(
        explode_history_keys(with_hour_of_day(vectors)),
        ["service", "hour_of_day"],
        max_size,
    )
    return ranked.filter(F.col("recency") <= history_size(settings))


def training_readiness(
    windows: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each history's size and whether it is enough to train on. Requires only ``service`` and ``window_end``."""
    distinct_windows = windows.select("service", "window_end").distinct()
    hourly_counts = (
        with_hour_of_day(distinct_windows).groupBy("service", "hour_of_day").count()
    )
    return (
        explode_history_keys(hourly_counts)
        .groupBy("service", "hour_of_day")
        .agg(
            F.least(F.sum("count"), history_size(settings))
            .cast("int")
            .alias("n_points")
        )
        .withColumn("ready", F.col("n_points") >= settings.min_points)
    )


def estimate_contamination(
    n_points: Column,
    error_sum: Column,
    error_sum_sq: Column,
    settings: DetectorSettings,
) -> Column:
    """Estimate the outlier fraction, which grows with the coefficient of variation of a service's error counts.

    It is computed from plain sums, which are exact for counts and therefore independent of row order.
    """
    variance = F.greatest(
        n_points * error_sum_sq - error_sum * error_sum, F.lit(0.0)
    ) / (n_points * n_points)
    fraction = F.try_divide(F.sqrt(variance), error_sum / n_points) * MAX_CONTAMINATION
    return (
        F.when(n_points < settings.min_points, MAX_CONTAMINATION)
        .when(error_sum == 0, ERROR_FREE_CONTAMINATION)
        .otherwise(
            round_half_even(
                F.least(
                    F.greatest(fraction, F.lit(MIN_CONTAMINATION)),
                    F.lit(MAX_CONTAMINATION),
                ),
                4,
            )
        )
    )


def aggregate_contamination(settings: DetectorSettings) -> Column:
    """Return an aggregate expression for the ``contamination`` of a group of vectors."""
    errors = F.col("error_count").cast("double")
    return estimate_contamination(
        F.count("*"), F.sum(errors), F.sum(errors * errors), settings
    ).alias("contamination")


def service_contamination(
    history: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute error count statistics and the resulting contamination from each service's rolling history."""
    return history.groupBy("service").agg(
        F.count("*").cast("int").alias("n_points"),
        F.avg("error_count").alias("mean_errors"),
        stable_stddev_pop("error_count").alias("std_errors"),
        aggregate_contamination(settings),
    )


def propagate_global_contamination(
    training_sets: DataFrame, *group_cols: str
) -> DataFrame:
    """Copy the global training set's contamination to the seasonal training sets in the same group."""
    global_contamination = F.max(
        F.when(F.col("hour_of_day") == GLOBAL_HOUR, F.col("contamination"))
    )
    return training_sets.withColumn(
        "contamination", global_contamination.over(Window.partitionBy(*group_cols))
    )


def build_training_sets(
    histories: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one ``fit_forests`` input row per history with enough vectors. Histories must already be size-limited."""
    training_sets = (
        histories.repartition(
            get_cpu_bound_partitions(histories.sparkSession), "service"
        )
        .groupBy("service", "hour_of_day")
        .agg(
            F.lit(0).cast("long").alias("fit_cycle"),
            F.max("window_end").alias("trained_at"),
            F.count("*").cast("int").alias("n_points"),
            aggregate_contamination(settings),
            F.flatten(F.collect_list(feature_array())).alias("vectors"),
        )
    )
    return propagate_global_contamination(training_sets, "service").filter(
        F.col("n_points") >= settings.min_points
    )
