import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logrove.functions import forest
from tests import naive


def generate_traffic_vectors(size, seed=0):
    rng = np.random.default_rng(seed)
    total = rng.poisson(12, size) + 1
    errors = rng.binomial(total, 0.1)
    warnings = rng.binomial(total, 0.2)
    hosts = np.ones(size)
    burst = np.minimum(errors, 2)
    return np.column_stack(
        [errors, warnings, total, errors / total, hosts, burst, rng.random(size)]
    )


def fit_forest(vectors, n_trees=150, seed=1):
    points, inverse = forest.deduplicate_points(vectors)
    return forest.build_forest(
        points, np.bincount(inverse), n_trees, np.random.default_rng(seed)
    )


def test_average_path_length():
    path_lengths = forest.average_path_length(np.array([1, 2, 3, 20, 60, 256]))
    assert path_lengths == pytest.approx(
        [0, 1, 1.207392, 5.143309, 7.342840, 10.244771], abs=1e-6
    )


@pytest.mark.parametrize("size", [20, 60, 400])
def test_scores_are_close_to_naive_implementation(size):
    vectors = generate_traffic_vectors(size)
    vectors[: size // 3] = vectors[0]
    reference_model = naive.grow_trees(vectors.tolist(), 600, random.Random(2))
    test_vectors = np.vstack([vectors[::7], generate_traffic_vectors(5, seed=9) * 4])
    difference = forest.score(fit_forest(vectors, 600), test_vectors) - [
        naive.score(reference_model, vector) for vector in test_vectors
    ]
    assert np.abs(difference).max() < 0.025
    assert abs(difference.mean()) < 0.006


def test_constant_training_data_gives_neutral_score_for_any_input():
    model = fit_forest(np.ones((30, 7)))
    assert forest.score(model, np.array([[1.0] * 7, [9.0] * 7])).tolist() == [
        -0.5,
        -0.5,
    ]


def test_split_features_are_sampled_uniformly_from_non_constant_features():
    model = fit_forest(generate_traffic_vectors(256), n_trees=3000)
    frequencies = np.bincount(model.features[:3000], minlength=7) / 3000
    assert frequencies[4] == 0
    assert np.delete(frequencies, 4) == pytest.approx([1 / 6] * 6, abs=0.025)


def test_fit_does_not_depend_on_input_order():
    vectors = generate_traffic_vectors(500)
    assert fit_forest(vectors).to_row() == fit_forest(vectors[::-1]).to_row()


def test_individual_scores_match_batch_scores():
    vectors = generate_traffic_vectors(700)
    model = forest.Forest.from_row(fit_forest(vectors).to_row())
    individual_scores = [
        forest.score(model, vectors[i : i + 1])[0] for i in range(0, 700, 50)
    ]
    assert individual_scores == forest.score(model, vectors)[::50].tolist()


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(allow_nan=False), min_size=7, max_size=7),
        min_size=2,
        max_size=40,
    )
)
def test_tree_invariants_hold_for_arbitrary_floats(rows):
    vectors = np.array(rows)
    model = fit_forest(vectors, n_trees=5)
    assert model.leaf_sizes.min() >= 1
    assert model.leaf_sizes.sum() == 5 * len(rows)
    assert forest.node_depths(model).max() <= np.ceil(np.log2(len(rows)))
    assert all(-1 <= value < 0 for value in forest.score(model, vectors))


@pytest.mark.parametrize("size", [20, 60, 1440])
def test_archived_forest_is_compact_and_round_trips(size):
    points, inverse = forest.deduplicate_points(generate_traffic_vectors(size))
    model = fit_forest(generate_traffic_vectors(size), seed=2**63 + 5)
    archived = model.to_archived_row(points, np.bincount(inverse), 2**63 + 5)
    assert forest.Forest.from_row(archived).to_row() == model.to_row()
    assert len(archived["recipe"]) < model.thresholds.nbytes / 2
    with pytest.raises(ValueError, match="archived forest"):
        forest.Forest.from_row(model.to_archived_row(points, np.bincount(inverse), 6))


def fit_reference_forest(points, point_counts, n_trees, rng):
    sample_size = min(forest.MAX_SAMPLE_SIZE, int(point_counts.sum()))
    sample_counts = rng.multivariate_hypergeometric(
        point_counts, sample_size, size=n_trees, method="count"
    )
    level_nodes, features, thresholds, leaf_sizes = (
        [points.repeat(counts, axis=0) for counts in sample_counts],
        [],
        [],
        [],
    )
    for remaining_depth in range(int(np.ceil(np.log2(sample_size))), -1, -1):
        splittable_features = [
            np.flatnonzero(np.ptp(rows, axis=0)) if remaining_depth else []
            for rows in level_nodes
        ]
        draws = iter(
            rng.random(
                (2, sum(len(candidates) > 0 for candidates in splittable_features))
            ).T
        )
        children = []
        for rows, candidates in zip(level_nodes, splittable_features):
            if not len(candidates):
                features.append(forest.LEAF)
                leaf_sizes.append(len(rows))
                continue
            feature_draw, threshold_draw = next(draws)
            features.append(candidates[int(feature_draw * len(candidates))])
            column = rows[:, features[-1]]
            thresholds.append(column.min() + threshold_draw * np.ptp(column))
            children += [rows[column <= thresholds[-1]], rows[column > thresholds[-1]]]
        level_nodes = children
    return forest.Forest(
        n_trees, sample_size, *map(np.array, (features, thresholds, leaf_sizes))
    )


@pytest.mark.parametrize("size", [2, 20, 60, 1440])
def test_trees_match_reference_with_same_seed(size):
    vectors = generate_traffic_vectors(size)
    vectors[: size // 3] = vectors[0]
    points, inverse = forest.deduplicate_points(vectors)
    expected = fit_reference_forest(
        points, np.bincount(inverse), 20, np.random.default_rng(1)
    )
    assert fit_forest(vectors, 20).to_row() == expected.to_row()


def test_low_cardinality_feature_ranks_pack_into_64_bits_per_point():
    points, _ = forest.deduplicate_points(generate_traffic_vectors(1440).round(2))
    assert len(points) > 1000 and forest._rank_features(points).nbytes == 8 * len(
        points
    )
