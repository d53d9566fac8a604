"""A MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005) with its prefix tries stored as one sorted table."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.llm.batches import to_list_array, to_struct_array, make_chunked_text_udf
from logrove.llm.hashing import mix64, run_bounds
from logrove.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts

# A text's path in a tree is packed into one long: a hash of its leading MinHash values, then one byte for each
# trailing value. Sorting the longs puts them in trie order, and clearing a trailing byte shortens the prefix.
_DIGIT_BITS = 8
_DROPPABLE_DIGITS = 2
_MAX_HEIGHT = 16

_SKETCH_TYPE = pa.struct(
    [
        ("size", pa.int32()),
        ("set_a", pa.int64()),
        ("set_b", pa.int64()),
        ("paths", pa.list_(pa.int64())),
    ]
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in text order, and the number of hashes per text."""
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    starts, lengths = words.shingles(shingle_words)
    hashes = words.hash_runs(starts, lengths)
    bounds = np.searchsorted(starts, words.bounds)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    distinct_indices = run_bounds(text_indices, hashes)[:-1]
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, bounds))


@dataclass(frozen=True)
class Forest:
    """An LSH forest configured with a similarity threshold and a target recall.

    A pair exactly at the ``threshold`` collides in at least one tree with probability ``recall`` or higher. The false
    negative rate falls steeply above it: with the defaults it is 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.miss(1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at similarity {self.threshold}"
            )

    def miss(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of length ``depth`` in any tree."""
        return (1 - self.threshold**depth) ** self.trees

    @property
    def height(self) -> int:
        """The maximum prefix length that meets the target recall for a text with a single similar neighbor."""
        return max(
            depth
            for depth in range(1, _MAX_HEIGHT + 1)
            if self.miss(depth) <= 1 - self.recall
        )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the text's shingle count (``size``), shingle set fingerprint and ``paths``, one per tree."""
        return make_chunked_text_udf(self._sketch, _SKETCH_TYPE)(text)

    def shared_nodes(self, sketches: DataFrame) -> DataFrame:
        """Given ``text_id`` and ``paths``, return the ``node`` in each tree that a text shares with its candidates.

        The tries are range-partitioned by path and ID to avoid skew, even if one node holds a third of all texts.
        """
        leaves = sketches.select(F.explode("paths").alias("path"), "text_id")
        tries = leaves.repartitionByRange("path", "text_id").sortWithinPartitions(
            "path"
        )
        return tries.mapInArrow(self._ascend, "node long, text_id long")

    @property
    def _digits(self) -> int:
        return min(_DROPPABLE_DIGITS, self.height - 1)

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, self.shingle_words)
        non_empty = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        fingerprints = np.zeros((2, len(texts)), np.uint64)
        fingerprints[:, non_empty] = [
            np.bitwise_xor.reduceat(hashes, starts)
            for hashes in (shingles, mix64(shingles))
        ]
        set_a, set_b = fingerprints.view(np.int64)
        paths = to_list_array(
            np.append(0, np.cumsum(non_empty)) * self.trees,
            self._paths(shingles, starts).T.ravel(),
        )
        return to_struct_array(size=sizes, set_a=set_a, set_b=set_b, paths=paths)

    def _paths(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.height * self.trees, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32)
        minhashes = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in factors],
            np.uint64,
        )
        levels = mix64(minhashes | factors.astype(np.uint64)[:, None] << 32).reshape(
            self.height, self.trees, len(starts)
        )
        min_depth = self.height - self._digits
        paths = levels[:min_depth].sum(axis=0)
        for level in levels[min_depth:]:
            paths = paths << _DIGIT_BITS | level >> (64 - _DIGIT_BITS)
        return paths.view(np.int64)

    def _ascend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Start each text at its leaf and shorten its prefix while its expected number of missed links is too high.

        Expected misses grow with the number of texts under the parent node, so dense regions of a trie are matched
        on shorter prefixes. A node that may span a batch boundary is treated as dense.
        """
        for batch in batches:
            nodes = paths = batch["path"].to_numpy()
            for dropped_digits in range(1, self._digits + 1):
                parents = paths & (-1 << _DIGIT_BITS * dropped_digits)
                expected_misses = (_node_sizes(parents) - 1) * self.miss(
                    self.height - dropped_digits + 1
                )
                nodes = np.where(
                    (expected_misses > 1 - self.recall) | _is_boundary_node(parents),
                    parents,
                    nodes,
                )
            is_shared = (_node_sizes(nodes) > 1) | _is_boundary_node(nodes)
            yield pa.record_batch(
                {
                    "node": nodes[is_shared],
                    "text_id": batch["text_id"].to_numpy()[is_shared],
                }
            )


def _node_sizes(nodes: np.ndarray) -> np.ndarray:
    sizes = np.diff(run_bounds(nodes))
    return np.repeat(sizes, sizes)


def _is_boundary_node(nodes: np.ndarray) -> np.ndarray:
    return (nodes == nodes[:1]) | (nodes == nodes[-1:])
