"""Small helpers for jobs that run several Spark actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logrove.session import get_shared_dir

T = TypeVar("T")

_FILE_IO_THREADS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the block. Lineage is preserved, so partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each action's shuffle files when it finishes instead of waiting for garbage collection.

    Intended for a sequence of jobs that materialize their results. Rerunning an action repeats its shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but too high after filters and joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using ``num_partitions`` only if it exceeds the default parallelism.

    Use before an aggregation that barely reduces the row count. It then runs entirely after the shuffle, on
    bounded partitions, instead of first buffering the decompressed contents of a highly compressed input split.
    """
    is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *keys) if is_large else rows.repartition(*keys)
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then return their results or raise.

    The threads inherit the caller's job group, so stopping a stream also cancels them. Each thread also sets
    the active session; otherwise Spark compares plans under the default configuration and misses cached plans.
    """

    def run_in_session(action: Callable[[], T]) -> T:
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]


def parallel_for_each(items: Iterable[T], action: Callable[[T], object]) -> None:
    """Apply a file operation to each item in a thread pool to hide storage latency."""
    with ThreadPoolExecutor(_FILE_IO_THREADS) as pool:
        list(pool.map(action, items))
