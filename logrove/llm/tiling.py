"""Split cells of any size into blocks and partition their texts into tiles, the block pairs that one task compares.

Each row of ``cells`` assigns a ``text_id``, with its ``size`` in shingles and its number of ``copies``, to a ``cell``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from logrove.execution import checkpoint_dataframe
from logrove.operators.ranking import first_per_group
from logrove.session import get_cpu_bound_partitions

# Blocks are sized for this many shingles per text, so a block holds fewer texts when they are longer.
_SHINGLES_PER_SLOT = 512


@dataclass(frozen=True)
class Tiling:
    """Partitions ``texts`` (``text_id``, ``text``) into blocks of about ``block_texts`` texts."""

    texts: DataFrame
    block_texts: int

    def large_cells(self, cells: DataFrame) -> DataFrame:
        """Return the cells that need multiple ``blocks``, in a form that lets Spark split skewed joins with them."""
        return checkpoint_dataframe(
            cells.groupBy("cell")
            .agg(F.ceil(self._load()).alias("blocks"))
            .filter("blocks > 1")
        )

    def homes(self, cells: DataFrame) -> DataFrame:
        """Assign each text in a large cell to its largest cell only, with its ``block`` index out of ``blocks``."""
        large_cell_members = checkpoint_dataframe(
            cells.join(self.large_cells(cells), "cell")
        )
        primary_cells = first_per_group(
            large_cell_members, ["text_id"], [F.desc("blocks"), "cell"]
        )
        return checkpoint_dataframe(
            primary_cells.withColumn("block", _block_index("blocks"))
        )

    def whole(self, cells: DataFrame) -> GroupedData:
        """Build one tile per cell, assuming that no cell is large."""
        return self._deal(
            cells.selectExpr("*", "text_id AS group", "0L AS block", "1L AS partners")
        )

    def against_first_block(self, primary_cells: DataFrame) -> GroupedData:
        """Build only the tiles involving each cell's first block; together they hold about twice the cell's texts."""
        return self._deal(
            primary_cells.selectExpr(
                "*", "text_id AS group", "if(block = 0, blocks, 1) AS partners"
            )
        )

    def across(self, cells: DataFrame, groups: DataFrame) -> GroupedData:
        """Build tiles covering all pairs in each cell, except pairs with the same ``least`` text in ``groups``.

        A large cell's main group gets dedicated blocks, which are paired only with the remaining blocks. A cell
        whose texts all belong to one group produces no tile.
        """
        members = checkpoint_dataframe(
            cells.join(
                groups.selectExpr("text_id", "least AS group"), "text_id", "left"
            )
        )
        members_with_layout = members.join(
            self._layouts(members), "cell", "left"
        ).fillna({"main_blocks": 0, "other_blocks": 1})
        in_main_group = F.col("group") == F.col("main")
        other_blocks = F.col("other_blocks")
        assignment_cols = {
            "group": F.coalesce("group", "text_id"),
            "block": F.when(
                in_main_group, other_blocks + _block_index("main_blocks")
            ).otherwise(_block_index("other_blocks")),
            "partners": F.when(in_main_group, other_blocks).otherwise(
                other_blocks + F.col("main_blocks")
            ),
        }
        return self._deal(members_with_layout.withColumns(assignment_cols))

    def _load(self) -> Column:
        """Return an aggregate expression for the fractional number of blocks that the texts fill."""
        return F.sum(F.greatest("size", F.lit(_SHINGLES_PER_SLOT))) / (
            _SHINGLES_PER_SLOT * self.block_texts
        )

    def _layouts(self, members: DataFrame) -> DataFrame:
        """Return the ``main`` group and the main and other block counts for each cell that is not a single tile."""
        group_loads = members.groupBy("cell", "group").agg(self._load().alias("load"))
        largest_group = F.max(F.when(F.isnotnull("group"), F.struct("load", "group")))
        cell_loads = group_loads.groupBy("cell").agg(
            F.sum("load").alias("load"), largest_group.alias("largest")
        )
        layouts = cell_loads.filter("load > 1 OR load = largest.load").selectExpr(
            "cell",
            "largest.group AS main",
            "ceil(coalesce(largest.load, 0)) AS main_blocks",
            "ceil(load - coalesce(largest.load, 0)) AS other_blocks",
        )
        return checkpoint_dataframe(layouts)

    def _deal(self, assignments: DataFrame) -> GroupedData:
        """Group texts by tile, pairing each text's ``block`` with the first ``partners`` blocks of its cell.

        A pair that shares several cells is counted only in the first, so each row lists its text's ``earlier`` cells.
        """
        assignments_by_text = assignments.groupBy("text_id").agg(
            F.max("copies").alias("copies"),
            F.max("group").alias("group"),
            F.collect_list(F.struct("cell", "block", "partners")).alias("stops"),
        )
        assigned_texts = assignments_by_text.filter(
            "array_max(stops.partners) > 0"
        ).join(self.texts, "text_id")
        cell_rows = assigned_texts.select("*", F.inline("stops")).filter("partners > 0")
        cell_rows = cell_rows.withColumn(
            "earlier", F.expr("filter(stops.cell, other -> other < cell)")
        )
        tile_rows = cell_rows.withColumn(
            "other", F.expr("explode(sequence(0, partners - 1))")
        )
        tile_rows = tile_rows.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        tile_keys = ("cell", "low", "high")
        tile_rows = tile_rows.select(
            *tile_keys, "block", "text_id", "text", "copies", "group", "earlier"
        )
        return tile_rows.repartition(
            get_cpu_bound_partitions(assignments.sparkSession), *tile_keys
        ).groupBy(*tile_keys)


def _block_index(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("text_id"), num_blocks_col)
