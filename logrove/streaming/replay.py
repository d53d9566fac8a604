"""Replay a stored table as a stream, to test a streaming job on historical data."""

import math
import re
import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrove.execution import estimate_size_bytes
from logrove.functions.clock import timestamp_literal
from logrove.sources.location import Location
from logrove.sources.streams import read_stream
from logrove.sources.workspace import Workspace

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# Later than any possible event time.
_MAX_TIME_SECONDS = 10**12


class Replay:
    """Stages rows unchanged in files and releases them in batches, ordered by ``clock`` if given, else in stored order.

    ``batches`` is a minimum, increased if a batch would exceed ``BATCH_BYTES_PER_CORE`` per core. Select
    only the columns the job needs beforehand.
    """

    def __init__(
        self,
        df: DataFrame,
        parent_dir: Location,
        clock: str | None = None,
        batches: int = 3,
    ) -> None:
        self._schema, self._clock = df.schema, clock
        self._workspace = Workspace(parent_dir, "replay")
        self._feed = (self._workspace / "feed").make_folder()
        self._released = 0
        self._started_millis = int(time.time() * 1000)

        staging_dir = self._workspace / "waiting"
        num_cores = max(2, df.sparkSession.sparkContext.defaultParallelism)
        if df.inputFiles():
            batches = max(
                batches,
                math.ceil(estimate_size_bytes(df) / (num_cores * BATCH_BYTES_PER_CORE)),
            )
        # Write one file fewer so that the final heartbeat fits in the last batch.
        num_files = batches * num_cores - 1
        if clock:
            writer = df.repartitionByRange(
                num_files, clock, F.spark_partition_id()
            ).write
        else:
            writer = df.write.option("maxRecordsPerFile", df.count() // num_files + 1)
        writer.parquet(staging_dir.path, compression="zstd")
        self._waiting = sorted(staging_dir.children(), key=_file_sort_key)
        self._files_per_batch = max(1, math.ceil(len(self._waiting) / batches))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all released files, including those released later."""
        return read_stream(self._feed, self._schema, max_files=self._files_per_batch)

    def release(self, batches: int | None = None) -> "Replay":
        """Release the given number of batches to the stream, or all remaining batches by default."""
        num_files = (
            len(self._waiting) if batches is None else batches * self._files_per_batch
        )
        files_to_release, self._waiting = (
            self._waiting[:num_files],
            self._waiting[num_files:],
        )
        for file in files_to_release:
            self._deliver(file)
        return self

    def finish(self, end_time: datetime | None = None) -> "Replay":
        """Release the remaining batches, then send a heartbeat that closes windows up to ``end_time`` (default: all)."""
        self.release()
        heartbeat_time = (
            timestamp_literal(end_time)
            if end_time
            else F.timestamp_seconds(F.lit(_MAX_TIME_SECONDS))
        )
        heartbeat_dir = self._workspace / f"heartbeat-{self._released}"
        self._feed.spark.range(1, numPartitions=1).select(
            heartbeat_time.alias(self._clock)
        ).write.parquet(heartbeat_dir.path)
        for file in heartbeat_dir.children():
            self._deliver(file)
        return self

    def _deliver(self, file: Location) -> None:
        self._released += 1
        file.set_modified(self._started_millis + self._released)
        file.move_to(self._feed / f"{self._released:09d}.parquet")


def replay_unordered(
    source: Location, schema: StructType, parent_dir: Location, batches: int = 3
) -> DataFrame:
    """Stream the ``schema`` columns of a Parquet table in several batches of bounded size.

    A table with at least ``batches`` files is read in place. One with fewer is copied to split it into more files.
    """
    df = source.spark.read.schema(schema).parquet(source.path)
    if len(df.inputFiles()) < batches:
        return Replay(df, parent_dir, batches=batches).release().stream()
    max_batch_bytes = (
        source.spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    )
    return read_stream(
        source,
        schema,
        max_bytes=min(math.ceil(estimate_size_bytes(df) / batches), max_batch_bytes),
    )


def _file_sort_key(file: Location) -> list[int]:
    """Parse the task number and per-task file counter from a Spark part file name."""
    return [
        int(number) for number in re.match(r"part-(\d+)-.*c(\d+)\.", file.name).groups()
    ]
