"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Documents with the same shingle set are deduplicated into one *text*, identified by the smallest ``doc_id``.
2. An LSH forest buckets potentially similar texts into shared nodes.
3. Nodes with the same smallest member are merged into a *cell*. Near-duplicates collide in most trees but in few
   cells, so their texts are shuffled a few times instead of once per tree.
4. Large cells are pruned with the exact filters in ``crowds``.
5. In cells that are still large, one pass finds *groups* whose internal pairs need no comparison: ``cliques`` when
   links must be counted, and any connected texts when only the duplicate classes are needed.
6. Cells are split into blocks of bounded size, and each remaining pair of blocks is a *tile* that one task
   verifies exactly.

Texts are tokenized on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle is one shingle.
A text that is null or has no words matches nothing. Rows with a null ``doc_id`` are excluded from the join. Rows
with the same ``doc_id`` are one document; if their texts differ, a hash of the text determines which one is used.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from logrove.execution import checkpoint_dataframe, empty
from logrove.llm.cliques import find_cliques
from logrove.llm.crowds import CELL_PROFILE_SCHEMA, profile_large_cells
from logrove.llm.frames import split_by_ids, text_version_hash, with_group_totals
from logrove.llm.graph import find_component_roots
from logrove.llm.jaccard_tiles import summarize_links, verify_pairs
from logrove.llm.lsh_forest import Forest
from logrove.llm.tiling import Tiling
from logrove.operators.ranking import first_per_group
from logrove.schemas import LONG, struct
from logrove.sources.workspace import materialize

# Per linked text: the number of linked documents found so far and the smallest known text ID in its component.
_LINK_SUMMARY_SCHEMA = struct(text_id=LONG, links=LONG, least=LONG)

_GroupFinder = Callable[[DataFrame], DataFrame]


class JaccardJoin:
    """A similarity self-join that generates candidates on construction and offers three views of the verified links."""

    def __init__(
        self, docs: DataFrame, forest: Forest = Forest(), block_texts: int = 1024
    ) -> None:
        self._docs = docs
        self._forest = forest
        self._no_groups = empty(docs.sparkSession, _LINK_SUMMARY_SCHEMA)
        valid_docs = docs.select(
            F.col("doc_id").cast("long"), text_version_hash(), "text"
        ).filter("doc_id IS NOT NULL")
        sketches = valid_docs.select(
            "doc_id", "version", F.inline(F.array(forest.sketch("text")))
        )
        sketches = materialize(
            first_per_group(sketches, ["doc_id"], ["version"]), "sketches"
        )
        self._members = materialize(_group_exact_duplicates(sketches), "copies")
        canonical = self._members.filter("doc_id = text_id AND size > 0")
        cells = _merge_nodes(materialize(forest.shared_nodes(canonical), "nodes")).join(
            canonical.drop("paths"), "text_id"
        )
        self._cells = materialize(cells, "cells")
        candidate_docs = first_per_group(
            split_by_ids(valid_docs, self._cells)[0], ["doc_id"], ["version"]
        )
        texts = materialize(
            candidate_docs.select(F.col("doc_id").alias("text_id"), "text"),
            "candidates",
        )
        self._tiling = Tiling(texts, block_texts)
        large_cells = self._tiling.large_cells(self._cells)
        self._is_crowded = large_cells.count() > 0
        empty_profile = empty(docs.sparkSession, CELL_PROFILE_SCHEMA)
        self._crowd = (
            profile_large_cells(self._cells, large_cells, texts, forest)
            if self._is_crowded
            else empty_profile
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to the ``text_id`` that represents it in ``pairs``."""
        return self._members.select("doc_id", "text_id")

    def pairs(self) -> DataFrame:
        """Return each pair of distinct, similar texts once, as ``left_id`` < ``right_id`` and their ``similarity``."""
        forest = self._forest
        schema = "left_id long, right_id long, similarity double"
        tiles = self._tiling.across(
            self._hopeful_cells().select("cell", "text_id", "size", "copies"),
            self._no_groups,
        )
        return tiles.applyInArrow(lambda tile: verify_pairs(tile, forest), schema)

    def classes(self) -> DataFrame:
        """Return one row per document with its duplicate class, without materializing the pairs.

        ``class_id`` is the smallest ``doc_id`` in the document's connected component. ``n_links`` counts the other
        documents that meet the similarity threshold with it, and ``n_copies`` those with an identical shingle set.
        """
        return self._classified(self._cliques).selectExpr(
            "doc_id",
            "class_id",
            "coalesce(links, 0) + if(twins_link, twin_copies, copies) - 1 AS n_links",
            "copies - 1 AS n_copies",
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, dropping rows whose class contains a smaller ``doc_id``. All columns are kept."""
        duplicate_ids = (
            self._classified(self._connected_texts)
            .filter("class_id != doc_id")
            .select("doc_id")
        )
        return split_by_ids(self._docs, materialize(duplicate_ids, "repeats"))[1]

    def _classified(self, find_groups: _GroupFinder) -> DataFrame:
        """Return each document with its ``class_id`` and the profile and link summary of its text."""
        groups, tiles = self._groups_and_tiles(find_groups)
        summaries = _merge_link_summaries(
            self._verify(tiles).unionByName(groups)
        ).withColumnRenamed("text_id", "compared")
        members = self._members.join(self._crowd, "text_id", "left")
        members = members.withColumn(
            "compared", F.coalesce("first_twin", "text_id")
        ).join(summaries, "compared", "left")
        return members.withColumn(
            "class_id", F.expr("coalesce(least, if(twins_link, compared, text_id))")
        )

    def _groups_and_tiles(
        self, find_groups: _GroupFinder
    ) -> tuple[DataFrame, GroupedData]:
        """Return the groups found in large cells and the tiles that cover all other candidate pairs."""
        if not self._is_crowded:
            return self._no_groups, self._tiling.whole(self._cells)
        cells = self._hopeful_cells().filter(
            "first_twin IS NULL OR first_twin = text_id"
        )
        cells = checkpoint_dataframe(
            cells.selectExpr(
                "cell", "text_id", "size", "coalesce(twin_copies, copies) AS copies"
            )
        )
        primary_cells = self._tiling.homes(cells)
        if not primary_cells.count():
            return self._no_groups, self._tiling.whole(cells)
        groups = find_groups(primary_cells)
        return groups, self._tiling.across(cells, groups)

    def _hopeful_cells(self) -> DataFrame:
        return self._cells.join(self._crowd, "text_id", "left").filter(
            "hopeful IS DISTINCT FROM false"
        )

    def _cliques(self, primary_cells: DataFrame) -> DataFrame:
        return find_cliques(primary_cells, self._tiling.texts, self._forest)

    def _connected_texts(self, primary_cells: DataFrame) -> DataFrame:
        return _merge_link_summaries(
            self._verify(self._tiling.against_first_block(primary_cells))
        )

    def _verify(self, tiles: GroupedData) -> DataFrame:
        forest = self._forest
        return tiles.applyInArrow(
            lambda tile: summarize_links(tile, forest), _LINK_SUMMARY_SCHEMA
        )


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    aggregations = {
        "text_id": (F.min("doc_id"), F.min),
        "copies": (F.count("*"), F.sum),
    }
    keyed_sketches = sketches.withColumn("set_a", F.expr("if(size = 0, doc_id, set_a)"))
    members = with_group_totals(
        keyed_sketches, ["set_a", "set_b"], "doc_id", **aggregations
    )
    return members.withColumn("paths", F.expr("if(doc_id = text_id, paths, NULL)"))


def _merge_nodes(nodes: DataFrame) -> DataFrame:
    aggregations = {
        "cell": (F.min("text_id"), F.min),
        "last": (F.max("text_id"), F.max),
    }
    nodes = with_group_totals(nodes, ["node"], "text_id", **aggregations)
    return nodes.filter("cell != last").select("cell", "text_id").distinct()


def _merge_link_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge each text's summaries across tiles and groups: sum its link counts and resolve its component root."""
    summaries = materialize(partial_summaries, "links")
    edges = summaries.filter("least < text_id").selectExpr(
        "text_id AS node", "least AS parent"
    )
    roots = find_component_roots(edges).toDF("text_id", "least")
    link_counts = summaries.groupBy("text_id").agg(F.sum("links").alias("links"))
    return checkpoint_dataframe(
        link_counts.join(roots, "text_id", "left").withColumn(
            "least", F.coalesce("least", "text_id")
        )
    )
