"""Import and export models and histories in the exchange format shared with other detectors.

Invalid versions are filtered out before the latest is selected, so a corrupt save never masks a valid one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.functions.forest_udfs import pack_trees, unpack_trees
from logrove.operators.history import feature_array
from logrove.operators.ranking import first_per_group
from logrove.schemas import (
    FEATURES,
    HISTORY_SCHEMA,
    SAVED_HISTORY_SCHEMA,
    SAVED_MODEL_SCHEMA,
)

# A saved history is strict JSON: an array of seven-number vectors. Validating it with a regex is far cheaper
# than parsing, and the possessive quantifiers prevent backtracking, so matching stays linear in the input length.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = rf"{_WHITESPACE_PATTERN}-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+{_WHITESPACE_PATTERN}"
_VECTOR_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN}){{{len(FEATURES) - 1}}}+\]{_WHITESPACE_PATTERN}"
_HISTORY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[(?:{_VECTOR_PATTERN}(?:,{_VECTOR_PATTERN})*+|{_WHITESPACE_PATTERN})\]{_WHITESPACE_PATTERN}\z"

# Maximum number of model versions to broadcast. Each is sent as a single hash.
_MAX_BROADCAST_VERSIONS = 1_000_000


def _model_validation_error() -> Column:
    has_trees = F.coalesce(F.array_size("trees"), F.lit(0)) > 0
    return F.when(~has_trees, "no trees").when(
        F.isnull("score_offset"), "no score offset"
    )


def unreadable_models(saved_models: DataFrame) -> DataFrame:
    """Return the saved models that cannot be used for scoring, with the failure ``reason``."""
    validated = saved_models.select(
        "model_id",
        "service",
        "hour_of_day",
        "trained_at",
        _model_validation_error().alias("reason"),
    )
    return validated.filter("reason IS NOT NULL")


def _get_latest_models(models: DataFrame) -> DataFrame:
    return first_per_group(
        models, ["service", "hour_of_day"], [F.desc("trained_at"), F.desc("model_id")]
    )


def get_latest_valid_models(saved_models: DataFrame) -> DataFrame:
    """Return the latest valid model for each service and ``hour_of_day``."""
    return _get_latest_models(saved_models.filter(_model_validation_error().isNull()))


def describe_saved_models(saved_models: DataFrame) -> DataFrame:
    """Summarize saved models, replacing the trees with tree and node counts."""
    return saved_models.selectExpr(
        "service",
        "hour_of_day",
        "model_id",
        "trained_at",
        "sample_size",
        "score_offset",
        "size(trees) AS n_trees",
        "aggregate(trees, 0L, (nodes, tree) -> nodes + size(tree)) AS n_nodes",
    )


def import_models(saved_models: DataFrame) -> DataFrame:
    """Convert the latest valid models to the format used by scoring and the detector store, keeping ``model_id``.

    Trees are large in the exchange format. When a model has several versions, the latest is selected
    using only the key columns, and its trees are packed before the shuffle.
    """
    n_models, n_versions = (
        saved_models.groupBy("service", "hour_of_day")
        .count()
        .selectExpr("count(*)", "sum(count)")
        .first()
    )
    valid_models = saved_models.filter(_model_validation_error().isNull())
    if n_models == (n_versions or 0):
        return _to_internal_format(valid_models)
    if n_models > _MAX_BROADCAST_VERSIONS:
        return _to_internal_format(_get_latest_models(valid_models))
    version_hash = F.xxhash64("service", "hour_of_day", "trained_at", "model_id")
    latest_versions = F.broadcast(
        _get_latest_models(valid_models).select(version_hash.alias("chosen"))
    )
    # A version that was saved twice matches twice, so deduplicate again after the semi join.
    return _get_latest_models(
        _to_internal_format(
            valid_models.join(
                latest_versions, version_hash == F.col("chosen"), "left_semi"
            )
        )
    )


def _to_internal_format(saved_models: DataFrame) -> DataFrame:
    internal_cols = {
        "fit_cycle": F.lit(0).cast("long"),
        "mean_score": F.lit(None).cast("double"),
        "forest": pack_trees("trees", "sample_size"),
    }
    return saved_models.withColumns(internal_cols).drop("trees", "sample_size")


def export_models(models: DataFrame) -> DataFrame:
    """Convert models to the exchange format, whose trees can be traversed in plain SQL.

    ``model_id`` is a hash of the service, hour of day and training time.
    """
    exchange_cols = {
        "model_id": F.xxhash64("service", "hour_of_day", "trained_at"),
        "sample_size": F.col("forest.sample_size"),
        "trees": unpack_trees("forest"),
    }
    return models.withColumns(exchange_cols).select(SAVED_MODEL_SCHEMA.names)


def _history_validation_error() -> Column:
    vectors_json = F.col("vectors_json")
    return F.when(vectors_json.isNull(), "no text").when(
        ~vectors_json.rlike(_HISTORY_PATTERN), "not a list of whole vectors"
    )


def unreadable_histories(saved_histories: DataFrame) -> DataFrame:
    """Return the saved histories that cannot be restored, with the failure ``reason``."""
    validated = saved_histories.select(
        "save_id", "service", "saved_at", _history_validation_error().alias("reason")
    )
    return validated.filter("reason IS NOT NULL")


def get_latest_valid_histories(saved_histories: DataFrame) -> DataFrame:
    """Return the latest valid history for each service, parsed into a possibly empty ``vectors`` array."""
    valid_histories = saved_histories.filter(_history_validation_error().isNull())
    latest_histories = first_per_group(
        valid_histories, ["service"], [F.desc("saved_at"), F.desc("save_id")]
    )
    return latest_histories.withColumn(
        "vectors", F.from_json("vectors_json", "array<array<double>>")
    ).drop("vectors_json")


def explode_saved_histories(latest_histories: DataFrame) -> DataFrame:
    """Explode parsed histories into one row per vector, with ``vector_no`` starting at 1 for the oldest."""
    feature_exprs = (
        f"vector[{index}] AS {name}" for index, name in enumerate(FEATURES)
    )
    return (
        latest_histories.selectExpr(
            "service", "save_id", "posexplode_outer(vectors) AS (place, vector)"
        )
        .filter("place IS NOT NULL")
        .selectExpr("service", "place + 1 AS vector_no", "save_id", *feature_exprs)
    )


def import_histories(saved_histories: DataFrame) -> DataFrame:
    """Convert the latest valid saved histories into the initial rows of the detector's history.

    Saved vectors have no timestamps, so they do not belong to any seasonal history.
    """
    vectors = explode_saved_histories(get_latest_valid_histories(saved_histories))
    return vectors.selectExpr(
        "service", "vector_no AS position", "0 AS cycle", *FEATURES
    ).to(HISTORY_SCHEMA)


def export_histories(history: DataFrame) -> DataFrame:
    """Convert histories to the exchange format: one JSON array per service, oldest vector first.

    The input must have ``recency`` and ``saved_at`` columns. The exported ``saved_at`` is never earlier
    than the newest vector, because a reader would otherwise append that vector a second time.
    """
    sorted_vectors = F.sort_array(
        F.collect_list(F.struct("recency", feature_array().alias("vector"))), asc=False
    )
    saved_at = F.max(F.greatest("saved_at", "window_end"))
    return (
        history.groupBy("service")
        .agg(
            F.to_json(sorted_vectors["vector"]).alias("vectors_json"),
            saved_at.alias("saved_at"),
        )
        .withColumn("save_id", F.xxhash64("service", "saved_at"))
        .select(SAVED_HISTORY_SCHEMA.names)
    )


def filter_unsaved_vectors(
    vectors: DataFrame, latest_histories: DataFrame
) -> DataFrame:
    """Keep the vectors newer than their service's latest saved history, or all of them if it has none."""
    joined = vectors.join(
        latest_histories.select("service", "saved_at"), "service", "left"
    )
    return joined.filter("saved_at IS NULL OR window_end > saved_at").drop("saved_at")
