"""The two ingestion stages, collection and processing. The streaming jobs run them on each micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove import schemas
from logrove.execution import cached, run_concurrently
from logrove.operators import entries as processing
from logrove.operators import submissions
from logrove.sources.location import Location
from logrove.sources.tables import (
    LOG_LAYOUT,
    QUEUE_LAYOUT,
    REJECTED_LAYOUT,
    UNDECODABLE_LAYOUT,
    Layout,
    Table,
)
from logrove.sources.workspace import Workspace, materialize

BAD_LINE_LAYOUT = Layout(
    schemas.struct(
        file=schemas.STRING, body=schemas.STRING, reject_reason=schemas.STRING
    )
)


@dataclass(frozen=True)
class Collector:
    """Writes valid submissions to ``queue`` and invalid ones, with their rejection reason, to ``quarantine``."""

    queue: Table
    quarantine: Table
    environment: str = submissions.DEFAULT_ENVIRONMENT
    host: str = submissions.DEFAULT_HOST

    @classmethod
    def inside(cls, workspace: Workspace) -> "Collector":
        """Create a collector with new tables in the current run's workspace."""
        queue = Table.inside(workspace, "queue", QUEUE_LAYOUT)
        return cls(queue, Table.inside(workspace, "rejected", REJECTED_LAYOUT))

    def load(self, requests_df: DataFrame, may_repeat: bool = True) -> None:
        """Validate and ingest requests. With ``may_repeat``, previously ingested requests are skipped."""
        with cached(_validate_requests(requests_df)) as validated_df:
            accepted_df = submissions.get_accepted_events(validated_df)
            enriched_df = submissions.enrich_events(
                accepted_df, F.col("received_at"), self.host, self.environment
            )
            run_concurrently(
                requests_df.sparkSession,
                lambda: self.queue.append(
                    submissions.encode_events(enriched_df), skip_stored=may_repeat
                ),
                lambda: self.quarantine.append(
                    submissions.get_rejected_events(validated_df),
                    skip_stored=may_repeat,
                ),
            )


@dataclass(frozen=True)
class Processor:
    """Writes decodable queue entries to the ``logs`` table and undecodable ones to ``quarantine``."""

    logs: Table
    quarantine: Table

    @classmethod
    def inside(cls, workspace: Workspace) -> "Processor":
        """Create a processor with new tables in the current run's workspace."""
        logs_table = Table.inside(workspace, "logs", LOG_LAYOUT)
        return cls(
            logs_table, Table.inside(workspace, "undecodable", UNDECODABLE_LAYOUT)
        )

    def load(self, entries_df: DataFrame, may_repeat: bool = True) -> None:
        """Decode and ingest entries. With ``may_repeat``, entries whose ``entry_id`` is already stored are skipped.

        Deduplication never compares content: identical lines with different IDs are separate events. Entries
        without an ID are heartbeats and are dropped.
        """
        with cached(processing.decode_entries(entries_df)) as decoded_df:
            self.store(decoded_df, may_repeat)

    def store(self, decoded_df: DataFrame, may_repeat: bool = True) -> None:
        """Like ``load``, but for entries that are already decoded and cached."""
        undecodable_df = processing.select_undecodable_entries(decoded_df).filter(
            "entry_id IS NOT NULL"
        )
        run_concurrently(
            decoded_df.sparkSession,
            lambda: self.logs.append(
                processing.select_decoded_logs(decoded_df), skip_stored=may_repeat
            ),
            lambda: self.quarantine.append(undecodable_df, skip_stored=may_repeat),
        )


def read_event_files(source_dir: Location, quarantine: Table) -> DataFrame:
    """Read valid events from a directory of JSON Lines files, quarantining invalid lines with their file path.

    Each line is parsed once. Rereading a file does not add duplicate rows to ``quarantine``.
    """
    lines_df = source_dir.spark.read.schema(schemas.struct(body=schemas.STRING)).text(
        source_dir.path
    )
    validated_df = materialize(
        _validate_requests(lines_df.withColumn("file", F.col("_metadata.file_path"))),
        "event-files",
    )
    rejected_df = submissions.get_rejected_events(validated_df).select(
        quarantine.layout.schema.names
    )
    quarantine.append(rejected_df.exceptAll(quarantine.read()))
    return submissions.get_accepted_events(validated_df).drop("body")


def _validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate requests and null out ``body`` for accepted ones, since only rejected requests still need it."""
    return submissions.validate_events(requests_df).withColumn(
        "body", F.when(F.isnotnull("reject_reason"), F.col("body"))
    )
