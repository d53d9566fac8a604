"""Build the training sets for the fits due in a batch of cycles, along with the vectors that each fit scores.

Consecutive fits share nearly all their vectors: each vector is in two dozen global training sets. Histories are
therefore packed into blocks once and joined per segment of consecutive fits (the ``stretch`` column).
Blocks stay compressed until after the last shuffle, and each training set is sliced out just before fitting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrove.operators.cycles import explode_by_history, with_history_points
from logrove.operators.history import estimate_contamination, history_size
from logrove.operators.packing import pack_vectors, unpack_vectors
from logrove.operators.scoring import MODEL_KEY
from logrove.schemas import FEATURES, GLOBAL_HOUR, HISTORY_SCHEMA
from logrove.session import get_cpu_bound_partitions
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings

_BLOCK_SIZE = 60
_FITS_PER_STRETCH = 48
_BLOCK_KEY = [*MODEL_KEY, "block"]
_SEGMENT_KEY = [*MODEL_KEY, "stretch"]

# Sort key across all histories of a service, with the global history first.
_SLOT_EXPR = f"shiftleft(bigint(hour_of_day - {GLOBAL_HOUR}), 48) + place"


def build_refit_training_sets(
    cycles: DataFrame,
    prior_history: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    tasks: int = 1,
) -> DataFrame:
    """Build one ``fit_and_score`` input row, plus ``oldest_at``, per fit that is due in the numbered ``cycles``.

    The fits are distributed across all cores, using at least ``tasks`` partitions.
    """
    refit_services = cycles.filter("global_fit = cycle").select("service")
    history = (
        prior_history.join(refit_services, "service", "left_semi")
        .select(HISTORY_SCHEMA.names)
        .unionByName(cycles)
    )
    segments = (
        _get_required_blocks(cycles, settings)
        .join(_pack_history_blocks(history, settings).hint("merge"), _BLOCK_KEY)
        .repartition(
            max(tasks, get_cpu_bound_partitions(cycles.sparkSession)),
            "service",
            "stretch",
        )
        .groupBy("service", "stretch")
        .agg(
            F.flatten(F.collect_set("fits")).alias("fits"),
            F.collect_list("pack").alias("packs"),
        )
    )
    n_features = len(FEATURES)
    return (
        unpack_vectors(segments)
        .withColumn("fits", _fits_with_indices())
        .withColumn(
            "contamination", F.map_from_entries(_contamination_by_cycle(settings))
        )
        # Every segment has fits. inline_outer avoids an inferred filter that would recompute their indices.
        .selectExpr("*", "inline_outer(fits)")
        .selectExpr(
            "service",
            "fit_cycle",
            "hour_of_day",
            "element_at(ends, own) AS trained_at",
            "n_points",
            "element_at(ends, own - n_points + 1) AS oldest_at",
            "contamination[fit_cycle] AS contamination",
            f"slice(vectors, (own - n_points) * {n_features} + 1, n_points * {n_features}) AS vectors",
            "is_superseded",
            f"""struct(
                slice(ends, own, n_served) AS ends,
                slice(cycles, own, n_served) AS cycles,
                slice(history_points, own, n_served) AS history_points,
                slice(vectors, (own - 1) * {n_features} + 1, n_served * {n_features}) AS vectors
            ) AS served""",
        )
    )


def _pack_history_blocks(history: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Split each history into blocks of consecutive positions and encode each block as one or more packs."""
    bucketed = with_history_points(explode_by_history(history), settings).withColumn(
        "block", F.expr(f"place div {_BLOCK_SIZE}")
    )
    return pack_vectors(bucketed.withColumn("slot", F.expr(_SLOT_EXPR)), _BLOCK_KEY)


def _get_required_blocks(cycles: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Return the blocks that each segment trains on or scores. The last block carries the segment's ``fits``.

    A fit scores a range of consecutive history positions (``place``), from its own cycle until the next fit.
    """
    next_fit = F.lead("fit_cycle").over(Window.partitionBy(MODEL_KEY).orderBy("place"))
    fits = (
        explode_by_history(cycles)
        .filter("fit_cycle IS NOT NULL")
        .groupBy(*MODEL_KEY, "fit_cycle")
        .agg(F.min("place").alias("place"), F.count("*").cast("int").alias("n_served"))
        .withColumn("is_superseded", next_fit.isNotNull())
        .withColumn(
            "stretch",
            F.expr(f"fit_cycle div {settings.refit_every * _FITS_PER_STRETCH}"),
        )
        .withColumns({"slot": F.expr(_SLOT_EXPR), "max_points": history_size(settings)})
    )
    fit_struct = F.struct(
        "fit_cycle", "hour_of_day", "slot", "max_points", "n_served", "is_superseded"
    )
    return (
        fits.groupBy(_SEGMENT_KEY)
        .agg(
            F.greatest(
                F.min(F.col("place") - history_size(settings) + 1), F.lit(1)
            ).alias("first"),
            F.expr("max(place + n_served - 1) AS last"),
            F.sort_array(F.collect_list(fit_struct)).alias("fits"),
        )
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first div {_BLOCK_SIZE}, last div {_BLOCK_SIZE}))"
            ),
        )
        .selectExpr(
            *_BLOCK_KEY,
            "stretch",
            f"if(block = last div {_BLOCK_SIZE}, fits, NULL) AS fits",
        )
    )


def _fits_with_indices() -> Column:
    """Add to each fit the array index of its ``own`` vector and the ``n_points`` of the training set ending there."""

    def with_indices(fit: Column) -> Column:
        fit_idx = F.array_position("slots", fit["slot"]).cast("int")
        start_idx = F.array_position("hours", fit["hour_of_day"]).cast("int")
        return fit.withField("own", fit_idx).withField(
            "n_points", F.least(fit_idx - start_idx + 1, fit["max_points"])
        )

    return F.transform("fits", with_indices)


def _contamination_by_cycle(settings: DetectorSettings) -> Column:
    """Return a (cycle, contamination) entry per indexed global fit. All fits in that cycle share the value."""

    def with_sums(fit: Column) -> Column:
        errors = F.slice("errors", fit["own"] - fit["n_points"] + 1, fit["n_points"])
        error_sum = F.aggregate(errors, F.lit(0.0), lambda acc, x: acc + x)
        error_sum_sq = F.aggregate(errors, F.lit(0.0), lambda acc, x: acc + x * x)
        return fit.withField("total", error_sum).withField("squares", error_sum_sq)

    def to_map_entry(fit: Column) -> Column:
        n_points = fit["n_points"].cast("long")
        return F.struct(
            fit["fit_cycle"],
            estimate_contamination(n_points, fit["total"], fit["squares"], settings),
        )

    global_fits = F.filter("fits", lambda fit: fit["hour_of_day"] == GLOBAL_HOUR)
    return F.transform(F.transform(global_fits, with_sums), to_map_entry)
