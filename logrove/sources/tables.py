"""File-based tables partitioned by UTC date, readable by any Spark or Parquet reader.

Spark writes to a private staging directory, which is then moved into the table one partition at a time.
Appends can therefore run concurrently, and a failed job leaves no partial output for a later job to pick up.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logrove import schemas
from logrove.execution import empty, estimate_size_bytes, parallel_for_each
from logrove.functions.clock import utc_date, collect_utc_dates
from logrove.operators.time_ranges import between
from logrove.schemas import DAY_COLUMN
from logrove.sources.location import Location
from logrove.sources.streams import READ_OPTIONS
from logrove.sources.workspace import Workspace

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Minimum rows per write task, regardless of the planner's size estimate.
_MIN_TASK_ROWS = 100_000

# Tasks sort rows uncompressed, at over ten times their on-disk size, so rows per task are also capped.
MAX_TASK_ROWS = 1_500_000

# Lower bound on row size, used to skip the count when the input is too small to exceed the per-task row cap.
_MIN_ROW_BYTES = 2

_WRITE_OPTIONS = {
    # Cap the file size when the shuffle has too few partitions for its input.
    "maxRecordsPerFile": "10000000",
    # Size each Bloom filter to its data instead of allocating a megabyte even for the smallest file.
    "parquet.bloom.filter.adaptive.enabled": "true",
    # The staged output is moved into the table as is, so it must contain only data files.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Preserve null fields and microsecond precision in JSON.
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical file layout."""

    schema: StructType
    time_column: str | None = None  # partitions the table by date
    order: tuple[
        str, ...
    ] = ()  # sort order within each partition, to enable data skipping
    key: tuple[str, ...] = ()  # unique key, used by appends that skip existing rows
    required: tuple[str, ...] = ()  # non-nullable columns
    optional: tuple[
        str, ...
    ] = ()  # columns that may be omitted on write and then read as null
    bloom_filters: tuple[str, ...] = ()
    format: str = "parquet"
    compression: str | None = None  # None uses the format's default codec


# Rows ingested through the queue retain their entry_id for deduplication.
LOG_LAYOUT = Layout(
    StructType([*schemas.LOG_SCHEMA, StructField("entry_id", schemas.LONG)]),
    time_column="timestamp",
    order=("service", "level", "timestamp"),
    key=("entry_id",),
    required=tuple(schemas.LOG_SCHEMA.names),
    optional=("entry_id",),
    bloom_filters=("trace_id", "user_id"),
)
ALERT_LAYOUT = Layout(
    schemas.ALERT_SCHEMA,
    time_column="detected_at",
    order=("service", "detected_at"),
    key=("service", "detected_at"),
    required=tuple(schemas.ALERT_SCHEMA.names),
)
QUEUE_LAYOUT = Layout(schemas.ENTRY_SCHEMA, key=("entry_id",), format="json")
REJECTED_LAYOUT = Layout(schemas.REJECTED_REQUEST_SCHEMA, key=("request_id",))
UNDECODABLE_LAYOUT = Layout(schemas.UNDECODABLE_ENTRY_SCHEMA, key=("entry_id",))


@dataclass(frozen=True)
class Table:
    """A file-based table at a given location.

    Files removed by ``replace`` are deleted if the table is in this run's ``workspace``. The library never
    deletes pre-existing data: in other tables they are moved to ``_retired``, which readers ignore.
    """

    location: Location
    layout: Layout
    workspace: Workspace | None = None

    @classmethod
    def inside(cls, workspace: Workspace, name: str, layout: Layout) -> "Table":
        """Create a table owned by the current run's workspace."""
        return cls(workspace / name, layout, workspace)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning partitions outside the range."""
        df = self.read_files([] if self.location.is_empty() else [self.location])
        return between(df, start, end, self.layout.time_column)

    def read_files(self, locations: list[Location]) -> DataFrame:
        """Read the given files or directories of the table."""
        spark = self.location.spark
        schema = self.layout.schema
        if self.layout.time_column:
            schema = StructType([*schema, StructField(DAY_COLUMN, DateType())])
        if not locations:
            return empty(spark, schema)
        reader = (
            spark.read.format(self.layout.format).schema(schema).options(**READ_OPTIONS)
        )
        return reader.load(
            [location.path for location in locations], basePath=self.location.path
        )

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read the partitions for the given ISO dates without listing any others."""
        partition_dirs = (self.location / f"{DAY_COLUMN}={day}" for day in days)
        return self.read_files(
            [
                partition_dir
                for partition_dir in partition_dirs
                if partition_dir.exists()
            ]
        )

    def files_of(self, days: Iterable[str]) -> list[Location]:
        """List the data files in the partitions for the given ISO dates."""
        return [
            file
            for day in days
            for file in (self.location / f"{DAY_COLUMN}={day}").children()
        ]

    @property
    def retired(self) -> Location:
        """The directory for files that were removed from the table but must not be deleted."""
        return self.location / "_retired"

    def days(self) -> dict[Location, date]:
        """Map each partition directory to its date, clamped to the range of ``datetime.date``."""
        prefix = f"{DAY_COLUMN}="
        partition_dirs = [
            child for child in self.location.children() if child.name.startswith(prefix)
        ]
        return {
            partition_dir: _parse_day(partition_dir.name.removeprefix(prefix))
            for partition_dir in partition_dirs
        }

    def append(self, df: DataFrame, *, skip_stored: bool = False) -> None:
        """Append rows. ``skip_stored`` drops rows whose key already exists, making the load idempotent.

        Skipping and sorting each scan the input again, so cache it if it is expensive to compute.
        """
        if skip_stored and not self.location.is_empty():
            join_keys = list(self.layout.key)
            df = df.join(
                self._stored_near(df).select(join_keys), join_keys, "left_anti"
            )
        staging = self._stage(df)
        self._move_in(staging.root)
        staging.discard()

    def replace(
        self,
        old_locations: Iterable[Location],
        df: DataFrame | None,
        tasks: int | None = None,
        receipt: str = "",
    ) -> None:
        """Replace the given files or partitions with ``df``. Concurrently appended files are unaffected.

        A manifest is written before any file moves, so ``recover`` can complete an interrupted replacement.
        New files are added before old ones are removed: readers may briefly see duplicates but never miss a row.
        The last step writes a commit marker named ``receipt``, if given. ``tasks`` defaults to a size-based estimate.
        """
        prefix = (self.location / "").path
        relative_paths = [
            location.path.removeprefix(prefix) for location in old_locations
        ]
        staging = self._stage(df, tasks)
        (staging / "pending").write_text(
            json.dumps({"leaving": relative_paths, "receipt": receipt})
        )
        self._exchange(staging.root)
        staging.discard()

    def has_receipt(self, receipt: str) -> bool:
        """Return whether the replacement with this commit marker has completed."""
        return (self.location / "_receipts" / receipt).exists()

    def recover(self) -> None:
        """Complete interrupted replacements. Call this before selecting files to ``replace``."""
        for staging in (self.location / "_staging").children():
            if (staging / "pending").exists():
                self._exchange(staging)

    def _stored_near(self, df: DataFrame) -> DataFrame:
        """Read existing rows within the key range of ``df``, scanning only the partitions it touches."""
        key_column = self.layout.key[-1]
        time_column = self.layout.time_column
        bounds = (agg_func(key_column).cast("string") for agg_func in (F.min, F.max))
        *bounds, days = df.agg(
            *bounds, collect_utc_dates(time_column) if time_column else F.lit(None)
        ).first()
        min_key, max_key = (
            F.lit(bound).cast(self.layout.schema[key_column].dataType)
            for bound in bounds
        )
        return (self.read_days(days) if time_column else self.read()).filter(
            F.col(key_column).between(min_key, max_key)
        )

    def _stage(self, df: DataFrame | None, tasks: int | None = None) -> Workspace:
        staging = Workspace(self.location / "_staging", "write")
        try:
            if df is not None:
                _write(
                    _enforce_schema(df, self.layout),
                    self.layout,
                    staging / "data",
                    tasks,
                )
        except Exception:
            staging.discard()
            raise
        return staging

    def _exchange(self, staging: Location) -> None:
        self._move_in(staging)
        manifest = json.loads((staging / "pending").read_text())
        parallel_for_each(
            manifest["leaving"],
            lambda name: self._take_out(name, self.retired / staging.name),
        )
        receipts_dir = self.location / "_receipts"
        (staging / "pending").move_to(
            receipts_dir.make_folder() / manifest["receipt"]
            if manifest["receipt"]
            else staging / "done"
        )

    def _move_in(self, staging: Location) -> None:
        """Move staged data into the table: one rename per new partition, one merge call per existing partition."""
        if self.layout.time_column:
            parallel_for_each(
                (staging / "data").children(),
                lambda partition: partition.move_to(self.location / partition.name),
            )
        else:
            (staging / "data").move_to(self.location)

    def _take_out(self, name: str, retired_dir: Location) -> None:
        location = self.location / name
        if not location.exists():
            return
        if self.workspace:
            self.workspace.remove(location)
        else:
            (retired_dir / name.rpartition("/")[0]).make_folder()
            location.move_to(retired_dir / name)


def _parse_day(text: str) -> date:
    if text.startswith(("-", "0000")):
        return date.min
    return date.max if text.startswith("+") else date.fromisoformat(text)


def _enforce_schema(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the layout's columns. A missing column, type mismatch or null in a required column fails the write."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    select_exprs = []
    for field in layout.schema:
        name = field.name
        expected_type = field.dataType.simpleString()
        if name not in actual_types and name in layout.optional:
            continue
        if actual_types.get(name) != expected_type:
            raise ValueError(
                f"column {name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
            )
        not_null_expr = (
            f"coalesce(`{name}`, raise_error('{name} must not be null')) AS `{name}`"
        )
        select_exprs.append(not_null_expr if name in layout.required else f"`{name}`")
    return df.selectExpr(*select_exprs)


def _write(
    df: DataFrame, layout: Layout, output_dir: Location, tasks: int | None
) -> None:
    bloom_filter_options = {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in layout.bloom_filters
    }
    compression_options = (
        {"compression": layout.compression} if layout.compression else {}
    )
    writer = (
        _range_partition_by_day(df, layout, tasks).write.partitionBy(DAY_COLUMN)
        if layout.time_column
        else df.write
    )
    writer.format(layout.format).options(
        **bloom_filter_options, **compression_options, **_WRITE_OPTIONS
    ).save(output_dir.path)


def _range_partition_by_day(
    df: DataFrame, layout: Layout, tasks: int | None
) -> DataFrame:
    """Range-partition and sort rows, spreading a skewed day or service across tasks.

    The source partition ID breaks ties, so even exact duplicates can be split.
    """
    dated_df = df.withColumns(
        {DAY_COLUMN: utc_date(layout.time_column), "_origin": F.spark_partition_id()}
    )
    range_columns = [DAY_COLUMN, *layout.order, "_origin"]
    tasks = tasks or _estimate_write_tasks(df)
    partitioned_df = (
        dated_df.repartitionByRange(tasks, *range_columns)
        if tasks
        else dated_df.repartitionByRange(*range_columns)
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(
        DAY_COLUMN, *layout.order
    )


def _estimate_write_tasks(df: DataFrame) -> int | None:
    """Estimate the task count as one per target-size file or per ``MAX_TASK_ROWS`` rows.

    Return None if this does not exceed the shuffle partition count, leaving Spark to coalesce partitions.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = estimate_size_bytes(df)
    tasks = size_bytes // TARGET_FILE_BYTES
    if (
        tasks > shuffle_partitions
        or size_bytes > shuffle_partitions * MAX_TASK_ROWS * _MIN_ROW_BYTES
    ):
        row_count = df.count()
        tasks = max(
            min(tasks, row_count // _MIN_TASK_ROWS),
            math.ceil(row_count / MAX_TASK_ROWS),
        )
    return tasks if tasks > shuffle_partitions else None
