"""Exact, linear-time pruning for texts that have very many near-duplicate candidates.

A shingle is *exclusive* to a text if none of its candidates has it, and only the count of such shingles matters. A
text with too many of them cannot match anything, which prunes documents that merely quote a common passage. Texts
that differ only in an equal number of exclusive shingles are *equivalent* (``twin`` in column names): they are
equally similar to every other candidate, so one can represent them all. This collapses a page that was stored a
billion times with a different counter into a single text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import checkpoint_dataframe
from logrove.llm.batches import chunk_slices
from logrove.llm.frames import with_group_totals
from logrove.llm.hashing import mix64
from logrove.llm.lsh_forest import Forest, shingle_sets
from logrove.schemas import BOOLEAN, LONG, struct

CELL_PROFILE_SCHEMA = struct(
    text_id=LONG, hopeful=BOOLEAN, first_twin=LONG, twin_copies=LONG, twins_link=BOOLEAN
)


def profile_large_cells(
    cells: DataFrame, large_cells: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    """Return one profile row for each text in a large cell.

    ``hopeful`` is whether the text could match any candidate. ``first_twin`` is the smallest id in its equivalence
    class, ``twin_copies`` is the class's document count, and ``twins_link`` is whether the class's members meet the
    similarity threshold with each other.
    """
    large_cell_rows, small_cell_rows = (
        cells.join(large_cells, "cell", how) for how in ("left_semi", "left_anti")
    )
    members = checkpoint_dataframe(
        large_cell_rows.select("text_id", "size", "copies", "set_a", "set_b").distinct()
    )
    neighbours = small_cell_rows.join(
        small_cell_rows.join(members, "text_id", "left_semi"), "cell", "left_semi"
    )
    candidates = members.select("text_id").union(neighbours.select("text_id"))
    exclusive_counts = _count_exclusive_shingles(
        texts.join(candidates, "text_id", "left_semi"), forest.shingle_words
    )
    shared_fingerprints = (
        members.join(exclusive_counts, "text_id", "left")
        .fillna(0)
        .withColumns(
            {
                name: F.col(name).bitwiseXOR(F.col(f"own_{name}"))
                for name in ("set_a", "set_b")
            }
        )
    )
    aggregations = {
        "first_twin": (F.min("text_id"), F.min),
        "twin_copies": (F.sum("copies"), F.sum),
    }
    profiles = with_group_totals(
        checkpoint_dataframe(shared_fingerprints),
        ["set_a", "set_b", "size"],
        "text_id",
        **aggregations,
    )
    threshold_flags = {
        "hopeful": F.expr("(size - own) / size") >= forest.threshold,
        "twins_link": F.expr("(size - own) / (size + own)") >= forest.threshold,
    }
    return checkpoint_dataframe(
        profiles.withColumns(threshold_flags).select(CELL_PROFILE_SCHEMA.names)
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles exclusive to each text and compute their XOR contribution to its set fingerprint."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                shingles, sizes = shingle_sets(batch["text"][chunk], shingle_words)
                unique_shingles, first_indices, doc_freqs = np.unique(
                    shingles, return_index=True, return_counts=True
                )
                text_ids = np.repeat(batch["text_id"][chunk].to_numpy(), sizes)[
                    first_indices
                ]
                hash_a = unique_shingles.view(np.int64)
                hash_b = mix64(unique_shingles).view(np.int64)
                yield pa.record_batch(
                    {
                        "a": hash_a,
                        "b": hash_b,
                        "holders": doc_freqs,
                        "text_id": text_ids,
                    }
                )

    partial_counts = texts.mapInArrow(
        count_doc_freqs, "a long, b long, holders long, text_id long"
    )
    total_counts = partial_counts.groupBy("a", "b").agg(
        F.sum("holders").alias("holders"), F.min("text_id").alias("text_id")
    )
    exclusive_by_text = total_counts.filter("holders = 1").groupBy("text_id")
    return exclusive_by_text.agg(
        F.count("*").alias("own"),
        F.bit_xor("a").alias("own_set_a"),
        F.bit_xor("b").alias("own_set_b"),
    )
