"""Numeric kernel for a single Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

Spark assigns training and scoring vectors to models; each task calls this kernel on one bounded set at a time.

All trees are built and traversed together, one level per step. Nodes are stored in level order: the roots,
then the children of every split, left before right. The k-th split therefore has the children
``n_trees + 2k`` and ``n_trees + 2k + 1``, so no child pointers need to be stored.
"""

import math
import struct
import zlib
from typing import NamedTuple

import numpy as np

MAX_SAMPLE_SIZE = 256
LEAF = -1

_EULER_GAMMA = 0.5772156649

# Number of (point, tree) pairs traversed per batch, small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_CELLS = 32_768

# Header of an archived forest's ``recipe`` field: seed, number of points and forest checksum.
_ARCHIVE_HEADER_FORMAT = "<QII"


class Forest(NamedTuple):
    """Trees in level order: a feature per node, a threshold per split and a size per leaf."""

    n_trees: int
    sample_size: int
    features: np.ndarray
    thresholds: np.ndarray
    leaf_sizes: np.ndarray

    def to_row(self) -> dict:
        """Serialize the forest to a ``schemas.FOREST_TYPE`` value."""
        return {
            "n_trees": self.n_trees,
            "sample_size": self.sample_size,
            "features": self.features.astype("i1").tobytes(),
            "thresholds": self.thresholds.astype("<f8").tobytes(),
            "leaf_sizes": self.leaf_sizes.astype("<i4").tobytes(),
        }

    def to_archived_row(
        self, points: np.ndarray, counts: np.ndarray, seed: int
    ) -> dict:
        """Serialize the training data and seed to a ``schemas.FOREST_TYPE`` value: much smaller, but slower to read.

        Random thresholds do not compress, but they can be rebuilt deterministically from the points and the seed.
        """
        columns = np.vstack([points.T, counts]).astype("<f8").tobytes()
        archive = struct.pack(
            _ARCHIVE_HEADER_FORMAT, seed, len(points), self.checksum()
        ) + zlib.compress(columns, 3)
        return {
            "n_trees": self.n_trees,
            "sample_size": self.sample_size,
            "recipe": archive,
        }

    def checksum(self) -> int:
        """Return the CRC-32 of all nodes."""
        row = self.to_row()
        return zlib.crc32(row["features"] + row["thresholds"] + row["leaf_sizes"])

    @classmethod
    def from_row(cls, row: dict) -> "Forest":
        """Deserialize a forest from the output of ``to_row`` or ``to_archived_row``."""
        if row.get("recipe"):
            return _rebuild_forest(row["recipe"], row["n_trees"])
        return cls(
            row["n_trees"],
            row["sample_size"],
            np.frombuffer(row["features"], "i1"),
            np.frombuffer(row["thresholds"], "<f8"),
            np.frombuffer(row["leaf_sizes"], "<i4"),
        )


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` points."""
    n = np.maximum(size, 2.0)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n, size - 1.0
    )


def deduplicate_points(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the inverse indices that map each input row to one of them."""
    order = np.lexsort(vectors.T)
    sorted_vectors = vectors[order]
    is_first = np.r_[True, (sorted_vectors[1:] != sorted_vectors[:-1]).any(axis=1)]
    inverse = np.empty(len(vectors), np.intp)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_vectors[is_first], inverse


def build_forest(
    points: np.ndarray, counts: np.ndarray, n_trees: int, rng: np.random.Generator
) -> Forest:
    """Build a forest from distinct ``points``, where ``counts`` is how often each occurs in the training set.

    The points of each active node form a contiguous segment. All left children come before all right children,
    which keeps segments contiguous without sorting, and ``node`` maps each segment to its level-order index.
    """
    sample_size = min(MAX_SAMPLE_SIZE, int(counts.sum()))
    sample_counts = rng.multivariate_hypergeometric(
        counts, sample_size, size=n_trees, method="count"
    )
    flat_idx = np.flatnonzero(sample_counts > 0)
    node = np.arange(n_trees)
    tree = np.arange(n_trees)
    size = np.diff(flat_idx.searchsorted(np.arange(n_trees + 1) * len(points)))
    point_idx = flat_idx - (tree * len(points)).repeat(size)
    ranks = _rank_features(points)
    columns = points.T.ravel()

    features = np.full(2 * len(point_idx), LEAF, np.int8)
    weights = np.zeros(2 * len(point_idx), np.int32)
    thresholds, n_splits = np.empty(len(point_idx)), 0
    for _ in range(math.ceil(math.log2(sample_size))):
        leaves = np.flatnonzero(size == 1)
        splits = np.flatnonzero(size > 1)
        if len(splits) < len(size):
            leaf_offsets = _start_offsets(size)[leaves]
            weights[node[leaves]] = sample_counts[tree[leaves], point_idx[leaf_offsets]]
            point_idx, size, node, tree = (
                np.delete(point_idx, leaf_offsets),
                size[splits],
                node[splits],
                tree[splits],
            )
        if not len(splits):
            break
        offsets = _start_offsets(size)
        node_rank = _sorted_positions(node)
        feature = _choose_split_features(
            _gather(ranks, point_idx, 0), offsets, rng.random(len(node))[node_rank]
        )
        values = _gather(columns, (feature * len(points)).repeat(size) + point_idx)
        threshold = _choose_split_thresholds(
            values, offsets, rng.random(len(node))[node_rank]
        )
        features[node], thresholds[n_splits + node_rank] = feature, threshold

        is_right = values > threshold.repeat(size)
        # At most 255 points go to the right child, so the count fits in a uint8.
        n_right = np.add.reduceat(is_right.view(np.uint8), offsets, dtype=np.uint8)
        left = n_trees + 2 * (n_splits + node_rank)
        n_splits += len(node)
        point_idx = np.concatenate(
            [_gather(point_idx, mask.nonzero()[0]) for mask in (~is_right, is_right)]
        )
        size, node, tree = map(
            np.concatenate, ([size - n_right, n_right], [left, left + 1], [tree, tree])
        )
    weights[node] = np.add.reduceat(
        _gather(sample_counts, (tree * len(points)).repeat(size) + point_idx),
        _start_offsets(size),
    )
    features = features[: n_trees + 2 * n_splits]
    return Forest(
        n_trees,
        sample_size,
        features,
        thresholds[:n_splits],
        weights[np.flatnonzero(features == LEAF)],
    )


def _rebuild_forest(archive: bytes, n_trees: int) -> Forest:
    seed, n_points, checksum = struct.unpack_from(_ARCHIVE_HEADER_FORMAT, archive)
    columns = np.frombuffer(
        zlib.decompress(archive[struct.calcsize(_ARCHIVE_HEADER_FORMAT) :]), "<f8"
    ).reshape(-1, n_points)
    forest = build_forest(
        columns[:-1].T.copy(),
        columns[-1].astype(np.int64),
        n_trees,
        np.random.default_rng(seed),
    )
    if forest.checksum() != checksum:
        raise ValueError(
            "an archived forest is damaged, or was grown by a NumPy that draws other random numbers"
        )
    return forest


def _gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather values at indices known to be in bounds. NumPy's ``wrap`` mode is by far its fastest."""
    return values.take(indices, axis, mode="wrap")


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _sorted_positions(values: np.ndarray) -> np.ndarray:
    """Return each value's index in sorted order. Values must be distinct integers within a narrow range."""
    offsets = values - values.min()
    is_present = np.zeros(offsets.max() + 1, np.intp)
    is_present[offsets] = 1
    return is_present.cumsum()[offsets] - 1


def _rank_features(points: np.ndarray) -> np.ndarray:
    """Dense-rank each feature's values, padded to eight columns. Ranks are cheaper to compare than doubles."""
    ranks = np.zeros((len(points), 8), np.intp)
    for feature, values in enumerate(points.T):
        ranks[:, feature] = np.unique(values).searchsorted(values)
    return ranks.astype(np.min_scalar_type(ranks.max()))


def _choose_split_features(
    ranks: np.ndarray, offsets: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Choose a non-constant feature for each segment of points, using the segment's uniform random draw."""
    words = ranks.view(np.uint64)
    differing_bits = np.bitwise_or.reduceat(words, offsets) ^ np.bitwise_and.reduceat(
        words, offsets
    )
    is_candidate = differing_bits.ravel().view(ranks.dtype) > 0
    n_candidates = np.bitwise_count(is_candidate.view(np.uint64)).astype(np.intp)
    return (
        is_candidate.nonzero()[0][
            _start_offsets(n_candidates) + (draws * n_candidates).astype(np.intp)
        ]
        & 7
    )


def _choose_split_thresholds(
    values: np.ndarray, offsets: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Choose a uniform random threshold for each segment, so that its minimum goes left and its maximum right."""
    low = np.minimum.reduceat(values, offsets)
    high = np.maximum.reduceat(values, offsets)
    with np.errstate(over="ignore", invalid="ignore"):
        threshold = low + draws * (high - low)
    return np.where(threshold < high, threshold, low)


def node_depths(forest: Forest) -> np.ndarray:
    """Return the number of edges between each node and its root."""
    widths, start = [forest.n_trees], 0
    while widths[-1]:
        level = forest.features[start : start + widths[-1]]
        start += len(level)
        widths.append(2 * np.count_nonzero(level != LEAF))
    return np.repeat(np.arange(len(widths)), widths)


def left_children(forest: Forest) -> np.ndarray:
    """Return the index of each node's left child. A leaf points to itself."""
    left = np.arange(len(forest.features))
    left[np.flatnonzero(forest.features != LEAF)] = np.arange(
        forest.n_trees, len(left), 2
    )
    return left


def score(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Return anomaly scores between -1 and 0. Points with a shorter mean path length score lower."""
    leaves = np.flatnonzero(forest.features == LEAF)
    depth = node_depths(forest)
    left = left_children(forest)
    feature = np.maximum(forest.features, 0).astype(np.intp)
    threshold = np.full(len(feature), np.inf)
    threshold[np.flatnonzero(forest.features != LEAF)] = forest.thresholds
    normalized_path = np.zeros(len(feature))
    normalized_path[leaves] = (
        depth[leaves] + average_path_length(forest.leaf_sizes)
    ) / average_path_length(forest.sample_size)

    mean_path = np.empty(len(points))
    chunk_size = max(1, _TRAVERSAL_BATCH_CELLS // forest.n_trees)
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        row_offset = (
            np.arange(0, chunk.size, chunk.shape[1])
            .repeat(forest.n_trees)
            .reshape(len(chunk), -1)
        )
        node = np.arange(forest.n_trees)[None, :]
        for _ in range(depth[-1]):
            node = _gather(left, node) + (
                _gather(chunk, row_offset + _gather(feature, node))
                > _gather(threshold, node)
            )
        mean_path[start : start + chunk_size] = _gather(normalized_path, node).mean(
            axis=1
        )
    return -np.exp2(-mean_path)
