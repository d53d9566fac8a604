"""64-bit hashing and hash lookups on NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total number of rows."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``, reading eight bytes at a time. Slices must be non-empty."""
    block_counts = (ends - starts + 7) >> 3
    first_blocks = np.cumsum(block_counts) - block_counts
    offsets = np.repeat(starts - 8 * first_blocks, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining_bytes = np.repeat(ends, block_counts) - offsets
    values = (
        _read_uint64(data, offsets) & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(values ^ remaining_bytes.view(np.uint64) * GOLDEN_GAMMA), first_blocks
    )


def hash_prefixes(
    data: bytes, starts: np.ndarray, ends: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length (up to eight bytes), yield the indices of slices at least that long and their prefix hashes."""
    prefixes = _read_uint64(data, starts)
    sizes = ends - starts
    for length in lengths:
        indices = np.flatnonzero(sizes >= length)
        yield indices, (prefixes[indices] & _LOW_BYTE_MASKS[length]) * GOLDEN_GAMMA


def _read_uint64(data: bytes, starts: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))[starts]


class HashIndex:
    """An inverted index from hashes to their positions in the source array."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._places = np.argsort(hashes, kind="stable").astype(np.int32)
        self._sorted = hashes[self._places]
        # Most probes miss, so a lookup table on the leading bits rejects them without a binary search.
        prefix_bits = min(max(len(hashes).bit_length() + 4, 16), 24)
        self._shift = 64 - prefix_bits
        self._seen = np.zeros(1 << prefix_bits, bool)
        self._seen[hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self._sorted)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and the first position of each in the source array."""
        candidates = np.flatnonzero(self._seen[(probes >> self._shift).view(np.int64)])
        sorted_indices = np.minimum(
            np.searchsorted(self._sorted, probes[candidates]), len(self._sorted) - 1
        )
        is_match = self._sorted[sorted_indices] == probes[candidates]
        return candidates[is_match], self._places[sorted_indices[is_match]]

    def places(self, probe: np.uint64) -> np.ndarray:
        """Return all positions of ``probe`` in the source array."""
        return self._places[
            self._sorted.searchsorted(probe) : self._sorted.searchsorted(probe, "right")
        ]
