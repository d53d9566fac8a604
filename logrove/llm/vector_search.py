"""Exact top-k search with a vector-approximation file (Weber, Schek and Blott, VLDB 1998).

Each vector is quantized to a grid cell, one byte per dimension. Scanning the cells gives a lower and an upper
bound on each vector's distance. Exact vectors are then read in ascending order of lower bound, until the next
bound exceeds the k-th best distance. Inner products are negated so that they can be treated as distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from logrove.operators.ranking import first_per_group, top_per_group
from logrove.session import get_cpu_bound_partitions
from logrove.sources.workspace import materialize

METRICS = ("inner_product", "squared_distance")

# Relative tolerance used to widen the bounds. It is far larger than any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-6
_BOUNDS_PER_BATCH = 1 << 20
# Cap on tasks per core. With more tiles than that, each task processes several sequentially.
_TASKS_PER_CORE = 16


@dataclass(frozen=True)
class QuantizationGrid:
    """A uniform grid of equal-width cells between the minimum and maximum of each dimension."""

    lows: np.ndarray
    highs: np.ndarray
    bits: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell index of each vector in each dimension."""
        steps = np.where(self._steps > 0, self._steps, 1)
        return np.clip((vectors - self.lows) // steps, 0, (1 << self.bits) - 1).astype(
            np.uint8
        )

    def centres(self, cells: np.ndarray) -> np.ndarray:
        """Return the centre of each cell."""
        return self.lows + (cells + 0.5) * self._steps

    def bounds(
        self, queries: np.ndarray, centres: np.ndarray, metric: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to any vector in each cell."""
        radii = self._steps / 2 + _ROUNDING_TOLERANCE * np.maximum(
            abs(self.lows), abs(self.highs)
        )
        truncated_queries = queries[:, : len(radii)]
        products = truncated_queries @ centres.T
        if metric == "inner_product":
            margin = (abs(truncated_queries) @ radii)[:, None]
            return -products - margin, margin - products
        squared_norms = (queries**2).sum(axis=1, keepdims=True)
        centre_distances = np.sqrt(
            np.maximum(squared_norms - 2 * products + (centres**2).sum(axis=1), 0)
        )
        margin = np.linalg.norm(radii) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
        return (
            np.maximum(centre_distances - margin, 0) ** 2,
            (centre_distances + margin) ** 2,
        )

    @property
    def _steps(self) -> np.ndarray:
        return (self.highs - self.lows) / (1 << self.bits)


class VectorApproximationFile:
    """An index over rows of ``vec_id`` and ``vector``, built eagerly on construction.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the vector that sorts first. Shorter vectors are zero-padded. The same rules apply to queries.
    """

    def __init__(self, vectors: DataFrame, bits: int = 8) -> None:
        if not 1 <= bits <= 8:
            raise ValueError("a cell number has 1 to 8 bits")
        valid_df = _filter_valid_vectors(vectors, "vec_id")
        self.grid = grid = _fit_grid(valid_df, bits)

        @F.arrow_udf("binary")
        def quantize(batch: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, grid.cells(_to_matrix(batch, len(grid.lows)))), pa.binary()
            )

        deduplicated_df = first_per_group(valid_df, ["vec_id"], ["vector"])
        self.rows = materialize(
            deduplicated_df.withColumn("cells", quantize("vector")), "approximations"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: str = "inner_product",
        skip_own_id: bool = False,
        shard_values: int = 1 << 20,
    ) -> DataFrame:
        """Return the top ``k`` rows for each ``query_id`` and ``vector``: 1-based ``rank``, ``vec_id`` and ``score``.

        Ties are broken by the smaller ``vec_id``. Scores are exact integers for integer vectors if they cannot
        overflow a long, and doubles otherwise. Both sides are partitioned into chunks of about ``shard_values``
        components. Each tile searches one index shard for one query block, so neither side has to fit in memory.
        """
        if metric not in METRICS or k < 1:
            raise ValueError(f"k must be positive and the metric one of {METRICS}")
        queries = materialize(
            first_per_group(
                _filter_valid_vectors(queries, "query_id"), ["query_id"], ["vector"]
            ),
            "queries",
        )
        grid = self.grid
        score_type = self._score_type(queries)
        num_shards, num_blocks = (
            max(ceil(df.count() * len(grid.lows) / shard_values), 1)
            for df in (self.rows, queries)
        )
        num_partitions = min(
            num_shards * num_blocks,
            _TASKS_PER_CORE * get_cpu_bound_partitions(queries.sparkSession),
        )

        def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
            return _search_tile(
                grid,
                index_table,
                query_table,
                k,
                metric,
                skip_own_id,
                np.dtype(score_type),
            )

        def group_by_tile(df: DataFrame, tiles_expr: str) -> GroupedData:
            replicated_df = df.withColumn(
                "tile", F.expr(f"explode(cast({tiles_expr} AS array<int>))")
            )
            return replicated_df.repartitionById(num_partitions, "tile").groupBy("tile")

        shard_expr = f"pmod(xxhash64(vec_id), {num_shards})"
        block_expr = f"pmod(xxhash64(query_id), {num_blocks})"
        index_groups = group_by_tile(
            self.rows,
            f"sequence({shard_expr} * {num_blocks}, ({shard_expr} + 1) * {num_blocks} - 1)",
        )
        query_groups = group_by_tile(
            queries,
            f"sequence({block_expr}, {num_shards * num_blocks - 1}, {num_blocks})",
        )
        output_schema = f"query_id long, vec_id long, cost {score_type}"
        candidates_df = index_groups.cogroup(query_groups).applyInArrow(
            search_tile, output_schema
        )
        score = -F.col("cost") if metric == "inner_product" else F.col("cost")
        top_k_df = top_per_group(
            candidates_df, ["query_id"], ["cost", "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))

    def _score_type(self, queries: DataFrame) -> str:
        if not (_is_integral(self.rows) and _is_integral(queries)):
            return "double"
        grids = (self.grid, _fit_grid(queries, self.grid.bits))
        norm_bound = sum(
            np.linalg.norm(np.maximum(abs(grid.lows), abs(grid.highs)))
            for grid in grids
        )
        return "long" if norm_bound**2 < 2**62 else "double"


def _is_integral(df: DataFrame) -> bool:
    return isinstance(df.schema["vector"].dataType.elementType, IntegralType)


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    vector = F.col("vector").cast(
        "array<long>" if _is_integral(df) else "array<double>"
    )
    is_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return df.select(F.col(id_col).cast("long"), vector).filter(
        F.col(id_col).isNotNull() & is_finite
    )


def _fit_grid(df: DataFrame, bits: int) -> QuantizationGrid:
    values_df = df.select(F.posexplode("vector").alias("dimension", "value"))
    dimension_stats = (
        values_df.groupBy("dimension")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .collect()
    )
    _, lows, highs, counts = np.array(sorted(dimension_stats), float).reshape(-1, 4).T
    is_padded = counts < df.count()
    return QuantizationGrid(
        np.where(is_padded, np.minimum(lows, 0), lows),
        np.where(is_padded, np.maximum(highs, 0), highs),
        bits,
    )


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _search_tile(
    grid: QuantizationGrid,
    index_table: pa.Table,
    query_table: pa.Table,
    k: int,
    metric: str,
    skip_own_id: bool,
    score_dtype: np.dtype,
) -> pa.Table:
    ids = index_table["vec_id"].to_numpy()
    query_ids = query_table["query_id"].to_numpy()
    queries = _to_matrix(query_table["vector"].combine_chunks(), len(grid.lows)).astype(
        score_dtype
    )
    vectors = _to_matrix(
        index_table["vector"].combine_chunks(), queries.shape[1]
    ).astype(score_dtype)
    cells = np.frombuffer(b"".join(index_table["cells"].to_pylist()), np.uint8).reshape(
        len(ids), len(grid.lows)
    )
    results = [(query_ids[:0], ids[:0], np.empty(0, score_dtype))]
    candidates = (
        _iter_candidates(grid, cells, queries, k + skip_own_id, metric)
        if len(ids)
        else []
    )
    for query_id, query, (indices, lower_bounds) in zip(query_ids, queries, candidates):
        mask = ids[indices] != query_id if skip_own_id else slice(None)
        top_ids, costs = _refine_top_k(
            vectors, ids, query, indices[mask], lower_bounds[mask], k, metric
        )
        results.append((np.full(len(top_ids), query_id), top_ids, costs))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "cost"],
    )


def _iter_candidates(
    grid: QuantizationGrid, cells: np.ndarray, queries: np.ndarray, k: int, metric: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per query, the rows whose lower bound is at most the k-th smallest upper bound, sorted by lower bound."""
    centres = grid.centres(cells)
    kth = min(k, len(cells)) - 1
    batch_size = _BOUNDS_PER_BATCH // len(cells) + 1
    for start in range(0, len(queries), batch_size):
        batch_lower, batch_upper = grid.bounds(
            queries[start : start + batch_size].astype(float), centres, metric
        )
        for lower_bounds, threshold in zip(
            batch_lower, np.partition(batch_upper, kth, axis=1)[:, kth]
        ):
            indices = np.flatnonzero(lower_bounds <= threshold)
            indices = indices[np.argsort(lower_bounds[indices])]
            yield indices, lower_bounds[indices]


def _refine_top_k(
    vectors: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    indices: np.ndarray,
    lower_bounds: np.ndarray,
    k: int,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and distances, scoring candidates in growing batches until no other can qualify."""
    top_ids, costs, offset = ids[:0], query[:0], 0
    while offset < len(indices) and (
        len(top_ids) < k or lower_bounds[offset] <= costs[-1]
    ):
        batch = indices[offset : max(2 * offset, k)]
        exact_costs = (
            -(vectors[batch] @ query)
            if metric == "inner_product"
            else ((vectors[batch] - query) ** 2).sum(axis=1)
        )
        top_ids = np.append(top_ids, ids[batch])
        costs = np.append(costs, exact_costs)
        offset = offset + len(batch)
        order = np.lexsort((top_ids, costs))[:k]
        top_ids, costs = top_ids[order], costs[order]
    return top_ids, costs
