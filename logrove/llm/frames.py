"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrove.session import configure

NUM_SALTS = 1024

# Maximum number of 64-bit words in the prefilter bitset, regardless of how many ids it holds.
_BITSET_WORDS = 1 << 20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session for this library and read all columns of ``{data_dir}/{table}.parquet``."""
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_version_hash() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id`` but different texts."""
    return F.xxhash64("text").alias("version")


def join_result_column(
    df: DataFrame, join_key: Column, results_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Add column ``name`` by joining the two-column (key, value) ``results_df``. Null fields in struct keys match."""
    key_name = unique_column_name(df, f"{name}_key")
    return (
        df.drop(name)
        .join(results_df.toDF(key_name, name), join_key == F.col(key_name), how)
        .drop(key_name)
    )


def split_by_ids(docs: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` is in ``ids_df`` and the rest, without shuffling most of the rest.

    A bounded bitset is broadcast as a single-hash Bloom filter, and only the rows that pass it go into the exact
    join. False positives are rare for up to a few million ids and increase beyond that, but never affect the result.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    bits_col = unique_column_name(docs, "bits")
    word_idx = F.pmod(id_hash, _BITSET_WORDS)
    bit_idx = F.shiftrightunsigned(id_hash, 58).cast("int")
    bitset_df = ids_df.groupBy(word_idx).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx))
    )
    probed_df = join_result_column(docs, word_idx, F.broadcast(bitset_df), bits_col)
    is_candidate = F.getbit(bits_col, bit_idx).eqNullSafe(1)
    matched_df, false_positives_df = (
        join_result_column(
            probed_df.filter(is_candidate),
            F.col("doc_id"),
            ids_df.select("doc_id", F.lit(0)),
            bits_col,
            how,
        )
        for how in ("left_semi", "left_anti")
    )
    return matched_df, probed_df.filter(~is_candidate).drop(bits_col).union(
        false_positives_df
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, but without shuffling a whole group to one task.

    Groups are salted by ``salt_by``. Each aggregation is a pair of a partial aggregate and the function that merges
    the partial results, so the window sees at most ``NUM_SALTS`` rows per group. Keys must not be null.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), NUM_SALTS).cast("short")
    )
    partial_df = salted_df.groupBy(*keys, "salt").agg(
        *(partial_agg.alias(name) for name, (partial_agg, _) in aggregations.items())
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: merge(name).over(group_window)
            for name, (_, merge) in aggregations.items()
        }
    )
    return salted_df.join(merged_df, [*keys, "salt"]).drop("salt")
