"""Tables that are continuously updated by a streaming query and readable from any other process."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logrove.sources.journal import Journal
from logrove.sources.location import Location
from logrove.streaming.runner import BatchHandler, Run

_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and the journal it writes to."""

    query: StreamingQuery
    journal: Journal

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.journal.read()


def start_upsert_stream(
    aggregated_df: DataFrame, key_columns: Sequence[str], location: Location, run: Run
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation after every micro-batch.

    Without a watermark, late rows are never dropped and the state holds one entry per result row. Add a watermark
    to the input to bound the state: windows older than the watermark are then final, and their late rows are dropped.
    """
    journal = register_table(location, aggregated_df.schema, key_columns)
    return LiveTable(
        run.start(aggregated_df, make_batch_writer(journal), "update"), journal
    )


def read_live_table(location: Location) -> DataFrame:
    """Read the table as of its last committed batch."""
    metadata = json.loads((location / _METADATA_FILE).read_text())
    return _open_journal(
        location, StructType.fromDDL(metadata["columns"]), metadata["key"]
    ).read()


def register_table(
    location: Location, schema: StructType, key_columns: Sequence[str] = ()
) -> Journal:
    """Save the table's schema and key for readers, or validate them against the existing metadata."""
    metadata = {"columns": schema.simpleString(), "key": list(key_columns)}
    metadata_file = location / _METADATA_FILE
    if not metadata_file.exists():
        metadata_file.write_text(json.dumps(metadata))
    elif json.loads(metadata_file.read_text()) != metadata:
        raise ValueError(f"{location.path} holds a different table")
    return _open_journal(location, schema, key_columns)


def make_batch_writer(journal: Journal) -> BatchHandler:
    """Return a handler that writes each batch exactly once. The journal must always be used with the same checkpoint."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if journal.write(batch_df, batch_id):
            return
        if batch_id < journal.last_batch():
            raise RuntimeError(
                f"{journal.location.path} is ahead of this stream: it belongs to another checkpoint"
            )
        # The batch is already written, but Spark only commits streaming state when the batch is consumed.
        batch_df.write.format("noop").mode("append").save()

    return write_batch


def _open_journal(
    location: Location, schema: StructType, key_columns: Sequence[str]
) -> Journal:
    return (
        Journal.keyed(location, schema, key_columns)
        if key_columns
        else Journal(location, schema)
    )
