"""Approximate distinct counts in bounded memory.

A theta sketch retains the smallest hashes it has seen. Unlike HyperLogLog, its estimate is
therefore independent of row order and of how rows are split across tasks or batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Retains 2^13 hashes: exact up to that many distinct values, with a standard error of 1.1% above it.
_LG_CONFIG_K = 13


def hash_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Hash string columns in place, so that aggregations neither buffer full strings nor skip empty ones."""
    return df.withColumns(
        {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column hashed by ``hash_columns`` into a theta sketch."""
    return F.theta_sketch_agg(column, _LG_CONFIG_K)


def merge_sketches(column: str) -> Column:
    """Aggregate a column of theta sketches into their union."""
    return F.theta_union_agg(column, _LG_CONFIG_K)


def estimate_distinct_count(sketch: Column, row_count: Column) -> Column:
    """Return the sketch's distinct count estimate, capped at the number of input rows."""
    return F.least(F.theta_sketch_estimate(sketch), row_count)
