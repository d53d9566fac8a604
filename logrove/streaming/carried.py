"""State carried over between micro-batches, persisted to files so that it survives a restart."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logrove.execution import empty
from logrove.sources.location import Location
from logrove.sources.workspace import Workspace


class CarryoverStore:
    """Stores one snapshot per batch. Only the last batch is ever replayed, so a run retains just its latest two."""

    def __init__(self, state_dir: Location, schema: StructType) -> None:
        self._folder = state_dir
        self._schema = schema
        self._own = {}

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's snapshot, unless an earlier attempt already did, and return the stored rows."""
        snapshots = self._copies()
        if max(snapshots, default=batch_id) > batch_id:
            raise RuntimeError(
                f"{self._folder.path} is ahead of this stream: it belongs to another checkpoint"
            )
        if batch_id not in snapshots:
            self._own[batch_id] = Workspace(self._folder, str(batch_id))
            writer = df.select(self._schema.names).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet((self._own[batch_id] / "rows").path, compression="zstd")
        for expired_id in [
            owned_id for owned_id in self._own if owned_id < batch_id - 1
        ]:
            self._own.pop(expired_id).discard()
        return self.read()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one before the given batch."""
        snapshots = self._copies()
        spark = self._folder.spark
        batch_ids = [
            batch_id for batch_id in snapshots if before is None or batch_id < before
        ]
        if not batch_ids:
            return empty(spark, self._schema)
        return spark.read.schema(self._schema).parquet(snapshots[max(batch_ids)].path)

    def _copies(self) -> dict[int, Location]:
        committed_attempts = (
            attempt
            for attempt in self._folder.children()
            if (attempt / "rows/_SUCCESS").exists()
        )
        return {
            int(attempt.name.partition("-")[0]): attempt / "rows"
            for attempt in committed_attempts
        }
