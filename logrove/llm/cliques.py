"""Find cliques of near-duplicate texts in linear time, without pairwise comparison.

Take any shingle set C as a *centroid*, and suppose a text is missing m of its shingles and has e extra ones. Two
texts then have an intersection of at least |C| - m1 - m2 and a union of at most |C| + e1 + e2. So all texts for which
(|C| - 2m) / (|C| + 2e) meets the Jaccard threshold form a *clique*, whose edges can be counted directly. The choice
of centroid only affects the clique's size. Here it is the shingles found in most texts of a cell's first block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import checkpoint_dataframe
from logrove.llm.frames import with_group_totals
from logrove.llm.lsh_forest import Forest, shingle_sets


def find_cliques(
    cell_assignments: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    """Return each clique member's ``text_id``, number of ``links`` to the clique's documents, and ``least`` member id.

    ``cell_assignments`` maps each text to one ``cell`` and to one ``block`` of that cell's ``blocks``.
    """
    first_blocks = (
        cell_assignments.filter("block = 0").join(texts, "text_id").groupBy("cell")
    )
    centroids = first_blocks.applyInArrow(
        lambda block: _compute_centroid(block, forest),
        "cell long, blocks long, centre binary",
    )
    centroids = checkpoint_dataframe(centroids).withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    blocks = (
        cell_assignments.join(texts, "text_id")
        .groupBy("cell", "block")
        .cogroup(centroids.groupBy("cell", "block"))
    )
    near_centroid_df = blocks.applyInArrow(
        lambda block, centroid: _filter_near_centroid(block, centroid, forest),
        "cell long, text_id long, copies long",
    )
    aggregations = {
        "least": (F.min("text_id"), F.min),
        "documents": (F.sum("copies"), F.sum),
    }
    members = with_group_totals(
        checkpoint_dataframe(near_centroid_df), ["cell"], "text_id", **aggregations
    )
    return checkpoint_dataframe(
        members.selectExpr("text_id", "documents - copies AS links", "least").filter(
            "links > 0"
        )
    )


def _compute_centroid(block: pa.Table, forest: Forest) -> pa.Table:
    shingles, sizes = shingle_sets(block["text"].combine_chunks(), forest.shingle_words)
    unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
    centroid = unique_shingles[2 * doc_freqs > len(sizes)]
    return block.select(["cell", "blocks"])[:1].append_column(
        "centre", [[centroid.tobytes()]]
    )


def _filter_near_centroid(
    block: pa.Table, centroids: pa.Table, forest: Forest
) -> pa.Table:
    members = block.select(["cell", "text_id", "copies"])
    if not (len(block) and len(centroids)):
        return members[:0]
    centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
    shingles, sizes = shingle_sets(block["text"].combine_chunks(), forest.shingle_words)
    num_shared = np.add.reduceat(
        np.isin(shingles, centroid), np.cumsum(sizes) - sizes, dtype=np.int64
    )
    num_missing = len(centroid) - num_shared
    num_extra = sizes - num_shared
    return members.filter(
        (len(centroid) - 2 * num_missing) / (len(centroid) + 2 * num_extra)
        >= forest.threshold
    )
