"""Incremental tables: each batch writes only its changes, which are merged on read.

The cost of an update is therefore proportional to its size, however many historical days a few late
rows touch, and batch writes are idempotent. Batches are grouped into epochs. Each epoch starts with a
compacted snapshot of all earlier batches, so a read scans only one epoch and older ones can be archived.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logrove import schemas
from logrove.execution import empty
from logrove.operators.ranking import first_per_group
from logrove.sources.location import Location

BATCH_COLUMN = "batch"

# An epoch rolls over after this many batches, or sooner once their size exceeds both its base snapshot and EPOCH_BYTES.
EPOCH_LENGTH = 30
EPOCH_BYTES = 256 * 1024 * 1024

_BASE = "base"

# Small row groups and frequent size checks bound reader memory when a single row holds an entire forest model.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "10",
    "compression": "zstd",
}


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered batches.

    ``fold`` merges rows, including their ``batch`` column, into the current table state. Without it,
    no row is ever superseded, no snapshots are written and a read scans every epoch.
    """

    location: Location
    schema: StructType
    fold: Callable[[DataFrame], DataFrame] | None = None
    epoch_length: int = EPOCH_LENGTH
    min_epoch_length: int = 1  # minimum batches per epoch before a size-based rollover
    counters: tuple[
        str, ...
    ] = ()  # steadily increasing Parquet columns to store with delta encoding

    @classmethod
    def keyed(
        cls, location: Location, schema: StructType, key: Sequence[str], **options
    ) -> "Journal":
        """Create a journal with upsert semantics: a row replaces any earlier row with the same key."""
        return cls(
            location,
            schema,
            lambda df: first_per_group(df, key, [F.desc(BATCH_COLUMN)]),
            **options,
        )

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch unless it already exists, and return whether it was written. Batch IDs must not decrease."""
        epoch, parts = self._epoch_of(batch_id)
        if str(batch_id) in parts:
            return False
        if self._is_full(epoch, parts):
            epoch = batch_id
            if self.fold:
                self._save(self.fold(self._load(parts.values())), epoch, _BASE)
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        self._save(
            df.selectExpr(*casts, f"{batch_id}L AS {BATCH_COLUMN}"),
            epoch,
            str(batch_id),
        )
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table state, or its state before the given batch."""
        changes_df = self.changes(before)
        return (self.fold(changes_df) if self.fold else changes_df).drop(BATCH_COLUMN)

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows underlying ``read``, including superseded ones."""
        parts = self._epoch_of(before)[1] if self.fold else self._all_batches()
        return self._load(
            part
            for name, part in parts.items()
            if name == _BASE or before is None or int(name) < before
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._load(
            part
            for name, part in self._epoch_of(batch_id)[1].items()
            if name == str(batch_id)
        ).drop(BATCH_COLUMN)

    def all_versions(self) -> DataFrame:
        """Return every row ever written, with its batch ID."""
        return self._load(self._all_batches().values())

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        for epoch in self._epochs():
            if batch_ids := [int(name) for name in self._parts(epoch) if name != _BASE]:
                return max(batch_ids)
        return -1

    def _epochs(self) -> list[int]:
        """List the epochs, newest first. Each is identified by the ID of its first batch."""
        return sorted(
            (
                int(epoch_dir.name.removeprefix("epoch-"))
                for epoch_dir in self.location.children()
            ),
            reverse=True,
        )

    def _epoch_of(self, batch_id: int | None) -> tuple[int, dict[str, Location]]:
        for epoch in self._epochs():
            if batch_id is None or epoch <= batch_id:
                parts = self._parts(epoch)
                if _BASE in parts or epoch == 0 or not self.fold:
                    return epoch, parts
        return 0, {}

    def _is_full(self, epoch: int, parts: dict[str, Location]) -> bool:
        num_batches = len(parts.keys() - {_BASE})
        if num_batches >= self.epoch_length:
            return True
        if not self.fold or num_batches < self.min_epoch_length:
            return False
        base_bytes = parts[_BASE].total_bytes() if _BASE in parts else 0
        return (self.location / f"epoch-{epoch}").total_bytes() - base_bytes > max(
            base_bytes, EPOCH_BYTES
        )

    def _all_batches(self) -> dict[str, Location]:
        return {
            name: part
            for epoch in self._epochs()
            for name, part in self._parts(epoch).items()
            if name != _BASE
        }

    def _parts(self, epoch: int) -> dict[str, Location]:
        """Return the epoch's committed writes. Each attempt has its own directory, so failed ones are ignored."""
        attempts = (self.location / f"epoch-{epoch}").children()
        return {
            attempt.name.partition("-")[0]: attempt
            for attempt in attempts
            if (attempt / "_SUCCESS").exists()
        }

    def _save(self, df: DataFrame, epoch: int, name: str) -> None:
        writer = df.write.options(**_WRITE_OPTIONS)
        if self.counters:
            # Parquet v2 delta-encodes integer columns that are not dictionary-encoded.
            writer.option("parquet.writer.version", "v2")
            writer.options(
                **{
                    f"parquet.enable.dictionary#{column}": "false"
                    for column in self.counters
                }
            )
        writer.parquet((self.location / f"epoch-{epoch}/{name}-{uuid4().hex}").path)

    def _load(self, parts: Iterable[Location]) -> DataFrame:
        spark = self.location.spark
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, schemas.LONG)])
        paths = [part.path for part in parts]
        return (
            spark.read.schema(schema).parquet(*paths) if paths else empty(spark, schema)
        )
