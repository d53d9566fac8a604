"""Arrow adapters between Spark rows and the forest kernel. Each row holds one model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType

from logrove import schemas
from logrove.functions.forest import (
    LEAF,
    Forest,
    deduplicate_points,
    build_forest,
    left_children,
    node_depths,
    score,
)

_NUM_FEATURES = len(schemas.FEATURES)
_FOREST_TYPE = to_arrow_type(schemas.FOREST_TYPE)
_TREES_TYPE = to_arrow_type(schemas.TREES_TYPE)

# A forest can be many times the size of its training set, so results are emitted in small batches.
_MODELS_PER_BATCH = 32


def _to_feature_matrix(flat_vectors: pa.ListScalar) -> np.ndarray:
    return flat_vectors.values.to_numpy().reshape(-1, _NUM_FEATURES)


def _forest(value: pa.StructScalar) -> Forest:
    return Forest.from_row(value.as_py())


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit one model per training set, yielding ``FIT_SCHEMA`` rows given ``served`` vectors, else ``MODEL_SCHEMA``."""
    for batch in batches:
        schema = to_arrow_schema(
            schemas.FIT_SCHEMA
            if "served" in batch.schema.names
            else schemas.MODEL_SCHEMA
        )
        for start in range(0, len(batch), _MODELS_PER_BATCH):
            inputs = dict(
                zip(batch.schema.names, batch.slice(start, _MODELS_PER_BATCH).columns)
            )
            results = [
                _fit_model(dict(zip(inputs, row))) for row in zip(*inputs.values())
            ]
            columns = [
                (
                    inputs[name]
                    if name in inputs
                    else pa.array([result[name] for result in results], data_type)
                )
                for name, data_type in zip(schema.names, schema.types)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)


def _fit_model(row: dict[str, pa.Scalar]) -> dict:
    vectors = _to_feature_matrix(row["vectors"])
    seed = row["seed"].as_py() % 2**64
    points, inverse = deduplicate_points(vectors)
    counts = np.bincount(inverse)
    forest = build_forest(
        points, counts, row["n_trees"].as_py(), np.random.default_rng(seed)
    )
    inference_vectors = (
        _to_feature_matrix(row["served"]["vectors"]) if "served" in row else vectors[:0]
    )
    scoring_points, scoring_inverse = deduplicate_points(
        np.vstack([points, inference_vectors])
    )
    scores = score(forest, scoring_points)[scoring_inverse]
    training_scores = np.sort(scores[inverse])
    is_superseded = "is_superseded" in row and row["is_superseded"].as_py()
    return {
        "mean_score": training_scores.mean(),
        "score_offset": np.quantile(training_scores, row["contamination"].as_py()),
        "forest": (
            forest.to_archived_row(points, counts, seed)
            if is_superseded
            else forest.to_row()
        ),
        "scores": scores[len(points) :],
    }


@F.arrow_udf(ArrayType(schemas.DOUBLE))
def score_flat_vectors(forests: pa.Array, vectors: pa.Array) -> pa.Array:
    """Score each row's flattened feature vectors with that row's forest."""
    scores = []
    for forest, flat_vectors in zip(forests, vectors):
        points, inverse = deduplicate_points(_to_feature_matrix(flat_vectors))
        scores.append(score(_forest(forest), points)[inverse])
    return pa.array(scores, pa.list_(pa.float64()))


@F.arrow_udf(schemas.FOREST_TYPE)
def pack_trees(trees: pa.Array, sample_sizes: pa.Array) -> pa.Array:
    """Convert trees in the interchange format (``schemas.TREES_TYPE``) to a packed forest."""
    forests = [
        _pack_forest(row.values, size).to_row()
        for row, size in zip(trees, sample_sizes.to_pylist())
    ]
    return pa.array(forests, _FOREST_TYPE)


def _pack_forest(trees: pa.ListArray, sample_size: int) -> Forest:
    feature, threshold, left, right, size = (
        column.to_numpy() for column in trees.flatten().flatten()
    )
    if not ((LEAF <= feature) & (feature < _NUM_FEATURES)).all():
        raise ValueError("a saved model splits on an unknown feature")
    lengths = trees.value_lengths().to_numpy()
    roots = np.cumsum(lengths) - lengths
    children = np.column_stack([left, right]) + np.repeat(roots, lengths)[:, None]
    levels = [roots]
    while len(levels[-1]):
        levels.append(children[levels[-1][feature[levels[-1]] != LEAF]].ravel())
        if sum(map(len, levels)) > len(feature):
            raise ValueError("the nodes of a saved model do not form trees")
    order = np.concatenate(levels)
    is_leaf = feature[order] == LEAF
    return Forest(
        len(trees),
        sample_size,
        feature[order],
        threshold[order[~is_leaf]],
        size[order[is_leaf]],
    )


@F.arrow_udf(schemas.TREES_TYPE)
def unpack_trees(forests: pa.Array) -> pa.Array:
    """Convert a packed forest to trees in the interchange format (``schemas.TREES_TYPE``)."""
    unpacked = [_unpack_forest(_forest(forest)) for forest in forests]
    offsets = np.cumsum([0, *map(len, unpacked)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(unpacked), _TREES_TYPE)


def _unpack_forest(forest: Forest) -> pa.ListArray:
    is_split = forest.features != LEAF
    left = left_children(forest)
    depth = node_depths(forest)
    splits_by_level = [
        np.flatnonzero(is_split & (depth == level)) for level in range(depth[-1])
    ]
    tree = np.arange(len(left))
    size = np.zeros(len(left), int)
    threshold = np.zeros(len(left))
    size[~is_split], threshold[is_split] = forest.leaf_sizes, forest.thresholds
    for splits in splits_by_level:
        tree[left[splits]] = tree[left[splits] + 1] = tree[splits]
    for splits in reversed(splits_by_level):
        size[splits] = size[left[splits]] + size[left[splits] + 1]

    order = np.argsort(tree, kind="stable")
    offsets = np.cumsum([0, *np.bincount(tree)], dtype=np.int32)
    left_in_tree = (np.argsort(order) - offsets[tree])[left]
    children = (np.where(is_split, left_in_tree + side, LEAF) for side in (0, 1))
    columns = (forest.features, threshold, *children, size)
    fields = list(_TREES_TYPE.value_type.value_type)
    nodes = [
        pa.array(column[order], field.type) for column, field in zip(columns, fields)
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(nodes, fields=fields)
    )
