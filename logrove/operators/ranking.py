"""Top-k selection. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``row_no``. Only those rows reach the unpartitioned window."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    k: int,
    rank: str = "row_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in the column named by ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(f"{rank} <= {k}")


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group, order, 1, "_place").drop("_place")
