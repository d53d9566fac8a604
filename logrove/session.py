"""Spark session configuration that the library depends on."""

import tempfile

from pyspark.sql import SparkSession

# Required for correctness: all timestamps are UTC, duplicate JSON keys resolve to the last value,
# and stored timestamps need the min/max statistics that Parquet's legacy INT96 type lacks.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Tuning defaults. Values set explicitly on the session take precedence over all of them.
TUNING_CONF = {
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply the 1,440-vector history limit before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    # Stored logs decompress to many times their size, and an aggregation task holds its whole partition in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Each Arrow batch sent to Python is held in several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

LOCAL_TUNING_CONF = {
    # Logs and vectors compress so well that even one megabyte is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Compiling the two-level hash map generated for each aggregation costs more time than it saves.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Avoid launching a Spark job to list local directories or forking a process to rename local files.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

CLUSTER_TUNING_CONF = {
    # Use RocksDB because streaming state can exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("logrove").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One detector step generates more classes than the default codegen cache can retain for the next step.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults to an existing session. Call once before using any operator."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    if is_local(spark):
        tuning_conf = (
            TUNING_CONF
            | LOCAL_TUNING_CONF
            | {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            }
        )
    else:
        tuning_conf = TUNING_CONF | CLUSTER_TUNING_CONF
    for key, value in tuning_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only on a single machine may a temporary one stand in."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="logrove-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def get_cpu_bound_partitions(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound stages, where size-based partitioning gives too little parallelism."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
