import numpy as np
import pytest

from logrove.llm import plans
from logrove.llm.plain_sql import TOP_INNER_PRODUCTS_SQL
from logrove.llm.vector_search import (
    METRICS,
    VectorApproximationFile,
    QuantizationGrid,
    _refine_top_k,
    _iter_candidates,
)
from tests.llm.support import run_sql, table, with_clashing_columns
from tests.support import assert_same_rows, values

COLUMNS = ("query_id", "rank", "vec_id", "score")


def search(spark, vectors, queries, element_type="double", bits=8, **options):
    vectors_df = with_clashing_columns(
        table(spark, vectors, f"vec_id long, vector array<{element_type}>")
    )
    queries_df = with_clashing_columns(
        table(spark, queries, f"query_id long, vector array<{element_type}>")
    )
    return sorted(
        values(
            VectorApproximationFile(vectors_df, bits).search(queries_df, **options),
            *COLUMNS,
        )
    )


def compute_distances(vectors, query, metric):
    return (
        -(vectors @ query)
        if metric == "inner_product"
        else ((vectors - query) ** 2).sum(axis=1)
    )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(("bits", "element"), [(2, "double"), (8, "long")])
def test_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, metric, bits, element
):
    vectors = np.random.default_rng(1).integers(-6, 7, (600, 5)).astype(element)
    vectors[::3] = vectors[0]
    expected = []
    for query_id in range(0, 600, 10):
        ranked = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(
                compute_distances(vectors, vectors[query_id], metric)
            )
            if vec_id != query_id
        )
        sign = -1 if metric == "inner_product" else 1
        expected += [
            (query_id, rank, vec_id, sign * distance)
            for rank, (distance, vec_id) in enumerate(ranked[:7], 1)
        ]
    rows = list(enumerate(vectors.tolist()))
    options = {"k": 7, "metric": metric, "skip_own_id": True, "shard_values": 250}
    assert search(spark, rows, rows[::10], element, bits, **options) == expected


@pytest.mark.parametrize("metric", METRICS)
def test_distance_bounds_hold_and_prune_most_vector_reads(metric):
    class ReadCountingArray(np.ndarray):
        def __getitem__(self, indices):
            read_counts.append(len(indices))
            return np.asarray(self)[indices]

    vectors = np.random.default_rng(2).normal(size=(5000, 32))
    read_counts = []
    grid = QuantizationGrid(vectors.min(axis=0), vectors.max(axis=0), 8)
    queries = vectors[:20]
    lower, upper = grid.bounds(queries, grid.centres(grid.cells(vectors)), metric)
    exact_distances = np.array(
        [compute_distances(vectors, query, metric) for query in queries]
    )
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
    for query, query_distances, candidates in zip(
        queries,
        exact_distances,
        _iter_candidates(grid, grid.cells(vectors), queries, 10, metric),
    ):
        top_k_ids, _ = _refine_top_k(
            vectors.view(ReadCountingArray),
            np.arange(5000),
            query,
            *candidates,
            10,
            metric,
        )
        assert top_k_ids.tolist() == np.argsort(query_distances)[:10].tolist()
    assert sum(read_counts) < 0.01 * exact_distances.size


def test_handles_invalid_duplicate_and_short_vectors(spark):
    invalid_rows = [
        (None, [9.0, 9.0]),
        (1, None),
        (2, [None, 1.0]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
    ]
    vectors = [
        *invalid_rows,
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (5, [8.0, 8.0]),
        (6, [3.0]),
        (7, []),
    ]
    queries = [*invalid_rows, (9, [1.0, 1.0, 5.0]), (9, [1.0, 1.0, 5.0])]
    assert search(spark, vectors, queries, k=10) == [
        (9, 1, 6, 3.0),
        (9, 2, 5, 2.0),
        (9, 3, 7, 0.0),
    ]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(1, [2**29, 0]), (2, [2**29, 1])]
    assert search(spark, vectors, [(0, [2**29, 1])], "long", k=1) == [
        (0, 1, 2, 2**58 + 1)
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    assert (
        search(spark, [], [(1, [1.0])], k=3)
        == search(spark, [(1, [1.0])], [], k=3)
        == []
    )


def test_plan_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        plans.exact_top_k(spark, data_dir),
        run_sql(data_dir, TOP_INNER_PRODUCTS_SQL, "embeddings"),
    )
