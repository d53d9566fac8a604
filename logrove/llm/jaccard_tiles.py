"""Compute exact Jaccard similarity within a tile: a block of texts compared with itself or with another block.

Each row of a tile has ``text_id``, ``text``, ``copies``, the text's ``group``, the ``earlier`` cells that also
contain it, its own ``block``, and the tile's two block IDs, ``low`` and ``high``.
"""

import numpy as np
import pyarrow as pa

from logrove.llm.hashing import run_bounds
from logrove.llm.lsh_forest import Forest, shingle_sets

_MAX_MATRIX_CELLS = 1 << 22


def verify_pairs(tile: pa.Table, forest: Forest) -> pa.Table:
    """Return the tile's similar pairs as ``left_id``, ``right_id`` and ``similarity``."""
    left, right, similarity = _find_similar_pairs(tile, forest)
    left_ids, right_ids = np.sort(
        tile["text_id"].to_numpy()[np.stack([left, right])], axis=0
    )
    return pa.table(
        {"left_id": left_ids, "right_id": right_ids, "similarity": similarity}
    )


def summarize_links(tile: pa.Table, forest: Forest) -> pa.Table:
    """Return each linked text's count of linked documents and its component's smallest text ID within the tile."""
    left, right, _ = _find_similar_pairs(tile, forest)
    ids = tile["text_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(ids)
    ).astype(np.int64)
    components = _label_components(len(ids), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    has_links = link_counts > 0
    return pa.table(
        {
            "text_id": ids[has_links],
            "links": link_counts[has_links],
            "least": min_ids[components][has_links],
        }
    )


def _find_similar_pairs(
    tile: pa.Table, forest: Forest
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of pairs that meet the threshold and share no group or earlier cell."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    shingles, sizes = shingle_sets(tile["text"].combine_chunks(), forest.shingle_words)
    intersections = _intersection_sizes(shingles, sizes, left, right)
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    earlier_cells = tile["earlier"].combine_chunks()
    shared_cell_counts = _intersection_sizes(
        earlier_cells.flatten().to_numpy(), np.diff(earlier_cells.offsets), left, right
    )
    groups = tile["group"].to_numpy()
    is_match = (
        (similarity >= forest.threshold)
        & (shared_cell_counts == 0)
        & (groups[left, None] != groups[right])
    )
    rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    return left[rows], right[columns], similarity[rows, columns]


def _intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each ``left`` set with each ``right`` set by multiplying incidence matrices.

    Values that occur in only one set are skipped, and the rest are processed in chunks of bounded size.
    """
    order = np.argsort(values)
    frequencies = np.diff(run_bounds(values[order]))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    chunk_width = _MAX_MATRIX_CELLS // len(sizes) + 1
    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(frequencies), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, len(frequencies) - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
