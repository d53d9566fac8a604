from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logrove.jobs.hourly_rollup import HOURLY_LAYOUT, HourlyRollup
from logrove.jobs.reports import publish, report_problems
from logrove.jobs.upkeep import compact, expire
from logrove.operators.rollups import count_by_hour, hourly_level_counts
from logrove.operators.search import search_logs
from logrove.schemas import LOG_SCHEMA
from logrove.sources import tables
from logrove.sources.location import Location
from logrove.sources.tables import LOG_LAYOUT, Layout, Table
from tests.support import assert_same_rows, time_at, make_df, make_log, values

ROWS = [
    make_log(
        time_at(hours=7 * i % 72),
        f"s{i % 3}",
        ["INFO", "ERROR"][i % 2],
        trace_id=f"t{i}",
        user_id=f"u{i}",
    )
    for i in range(60)
]


def files(table):
    return set(Path(table.location.path).glob("event_date=*/*.parquet"))


def read_stored_logs(table):
    return table.read().select(LOG_SCHEMA.names)


@pytest.fixture
def table(spark, folder):
    """Return a log table that predates the job under test and contains every row twice."""
    table = Table(folder / "logs", LOG_LAYOUT)
    for _ in range(2):
        table.append(make_df(spark, ROWS, LOG_SCHEMA))
    return table


def fail_at_move(patch, move_index):
    """Simulate a crash by failing every file move from the zero-based `move_index` onward."""
    move_counter = iter(range(10**6))
    original_move_to = Location.move_to

    def failing_move_to(source, target):
        if next(move_counter) >= move_index:
            raise OSError("interrupted")
        original_move_to(source, target)

    patch.setattr(Location, "move_to", failing_move_to)


def test_files_are_partitioned_by_date_and_sorted_with_bloom_filters(table):
    assert sorted(table.days().values()) == [date(2024, 1, day) for day in (1, 2, 3)]
    for file in files(table):
        arrow_table = pq.ParquetFile(file).read()
        sort_keys = [
            (row["service"], row["level"], row["timestamp"])
            for row in arrow_table.to_pylist()
        ]
        assert (
            sort_keys == sorted(sort_keys)
            and arrow_table.column_names == LOG_SCHEMA.names
        )
        bloom_filter_columns = duckdb.execute(
            "SELECT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset > 0",
            [str(file)],
        )
        assert bloom_filter_columns.fetchall() == [("trace_id",), ("user_id",)]


def test_time_range_read_prunes_partitions(table):
    # Deliberately corrupt the other partitions so the read fails unless they are pruned.
    for file in files(table):
        if "2024-01-02" not in file.parent.name:
            file.write_text("deliberately not Parquet")
    start, end = time_at(hours=25), time_at(hours=46)
    assert_same_rows(
        table.read(start, end).select(LOG_SCHEMA.names),
        [row for row in ROWS * 2 if start <= row["timestamp"] <= end],
    )
    assert search_logs(table.read(), start=start, end=end, limit=3).count() == 3
    assert len(hourly_level_counts(table.read(), now=time_at(days=2)).collect()) > 0


def test_duplicate_rows_are_distributed_across_write_tasks(spark, folder):
    duplicates_df = spark.range(4000, numPartitions=4).select(
        *(F.lit(value).alias(name) for name, value in ROWS[0].items())
    )
    table = Table(folder / "logs", LOG_LAYOUT)
    table.replace([], duplicates_df, tasks=4)
    assert max(pq.ParquetFile(file).metadata.num_rows for file in files(table)) <= 2000


def test_schema_is_enforced_on_write(spark, table):
    logs_df = make_df(spark, ROWS, LOG_SCHEMA)
    with pytest.raises(ValueError, match="host must be string but is missing"):
        table.append(logs_df.drop("host"))
    with pytest.raises(ValueError, match="level must be string but is int"):
        table.append(logs_df.withColumn("level", F.lit(3)))
    with pytest.raises(Exception, match="message must not be null"):
        table.append(
            make_df(spark, [*ROWS, make_log(time_at(), message=None)], LOG_SCHEMA)
        )
    assert_same_rows(read_stored_logs(table), ROWS * 2)


def test_compaction_writes_one_file_per_partition_and_is_idempotent(table):
    compact(table)
    compacted_files = files(table)
    compact(table)
    assert len(compacted_files) == 3 and files(table) == compacted_files
    assert_same_rows(read_stored_logs(table), ROWS * 2)


def test_compaction_sorts_each_partition_regardless_of_file_size(table):
    compact(table, target_file_bytes=1000)
    for partition in table.days():
        rows_by_file = [
            pq.ParquetFile(file).read().to_pylist()
            for file in files(table)
            if file.parent.name == partition.name
        ]
        sort_keys = sum(
            sorted(
                [(row["service"], row["level"], row["timestamp"]) for row in rows]
                for rows in rows_by_file
            ),
            [],
        )
        assert len(rows_by_file) > 1 and sort_keys == sorted(sort_keys)


def test_compaction_merges_small_files_from_single_write(spark, folder):
    table = Table(folder / "logs", LOG_LAYOUT)
    table.replace([], make_df(spark, ROWS, LOG_SCHEMA), tasks=40)
    assert len(files(table)) >= 40
    compact(table)
    assert len(files(table)) == 3
    assert_same_rows(read_stored_logs(table), ROWS)


def test_bulk_append_scales_tasks_by_input_size_with_one_move_per_partition(
    spark, folder, table, monkeypatch
):
    make_df(spark, ROWS, LOG_SCHEMA).coalesce(1).write.parquet((folder / "input").path)
    files_before = files(table)
    moved_sources = []
    original_move_to = Location.move_to
    monkeypatch.setattr(tables, "TARGET_FILE_BYTES", 100)
    monkeypatch.setattr(tables, "_MIN_TASK_ROWS", 3)
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda source, target: (
            moved_sources.append(source),
            original_move_to(source, target),
        ),
    )
    table.append(spark.read.parquet((folder / "input").path))
    assert len(files(table) - files_before) >= 20 and len(moved_sources) == 3
    assert_same_rows(read_stored_logs(table), ROWS * 3)


def test_deduplication_against_stored_entries_prunes_partitions(spark, table):
    # Deliberately corrupt the other partitions so the duplicate check fails unless they are pruned.
    for file in files(table):
        if "2024-01-02" not in file.parent.name:
            file.write_text("deliberately not Parquet")
    for _ in range(2):
        table.append(
            make_df(
                spark, [make_log(time_at(hours=30), entry_id=5)], LOG_LAYOUT.schema
            ),
            skip_stored=True,
        )
    assert (
        table.read(time_at(hours=24), time_at(hours=47)).filter("entry_id = 5").count()
        == 1
    )


@pytest.mark.parametrize("moves", [0, 1, 3, 6, 10])
def test_interrupted_compaction_can_be_retried(table, monkeypatch, moves):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        fail_at_move(patch, moves)
        compact(table)
    compact(table)
    assert len(files(table)) == 3
    assert_same_rows(read_stored_logs(table), ROWS * 2)


def test_compaction_preserves_concurrently_appended_rows(spark, table, monkeypatch):
    original_replace = Table.replace

    def append_then_replace(*args):
        table.append(make_df(spark, ROWS[:1], LOG_SCHEMA))
        original_replace(*args)

    monkeypatch.setattr(Table, "replace", append_then_replace)
    compact(table)
    assert_same_rows(read_stored_logs(table), ROWS * 2 + ROWS[:1])


def test_partially_committed_append_can_be_retried_without_duplicates(
    spark, folder, monkeypatch
):
    table = Table(folder / "logs", LOG_LAYOUT)
    logs_df = make_df(
        spark,
        (row | {"entry_id": entry_id} for entry_id, row in enumerate(ROWS)),
        LOG_LAYOUT.schema,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        fail_at_move(patch, 1)
        table.append(logs_df)
    assert 0 < table.read().count() < len(ROWS)
    table.append(logs_df, skip_stored=True)
    assert_same_rows(read_stored_logs(table), ROWS)


def test_expiry_uses_second_precision_and_skips_newer_partitions(spark, table):
    boundary_rows = [make_log(time_at(seconds, hours=36)) for seconds in (0, 0.999, 1)]
    table.append(make_df(spark, boundary_rows, LOG_SCHEMA))
    newer_files = {file for file in files(table) if "2024-01-03" in file.parent.name}
    expire(table, time_at(0.5, hours=36, days=30))
    remaining_files = files(table)
    expire(table, time_at(0.5, hours=36, days=30))
    assert newer_files < remaining_files == files(table)
    assert sorted(table.days().values()) == [date(2024, 1, 2), date(2024, 1, 3)]
    assert_same_rows(
        read_stored_logs(table),
        [
            row
            for row in ROWS * 2 + boundary_rows
            if row["timestamp"] >= time_at(1, hours=36)
        ],
    )


@pytest.mark.parametrize("moves", [1, 2, 4])
def test_interrupted_expiry_can_be_retried(table, monkeypatch, moves):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        fail_at_move(patch, moves)
        expire(table, time_at(hours=36, days=30))
    expire(table, time_at(hours=36, days=30))
    assert_same_rows(
        read_stored_logs(table),
        [row for row in ROWS * 2 if row["timestamp"] > time_at(hours=36)],
    )


def test_expiry_archives_files_from_previous_runs(table):
    file_names = {file.name for file in files(table)}
    expire(table, time_at(days=99))
    assert table.read().count() == 0
    assert {
        file.name for file in Path(table.location.path, "_retired").rglob("*.parquet")
    } == file_names


def test_expiry_deletes_files_from_current_run(spark, workspace, tmp_path):
    table = Table.inside(workspace, "logs", LOG_LAYOUT)
    table.append(make_df(spark, ROWS, LOG_SCHEMA))
    expire(table, time_at(days=99))
    assert not list(tmp_path.rglob("*.parquet"))


def test_workspace_rejects_removing_paths_outside_its_root(workspace, folder):
    for external_location in (
        folder,
        workspace / "..",
        Location(folder.spark, workspace.root.path + "-other"),
    ):
        with pytest.raises(PermissionError):
            workspace.remove(external_location)


def test_publish_overwrites_previous_result(spark, folder):
    table = Table(folder / "panel", Layout(spark.range(1).schema))
    publish(spark.range(5), table)
    assert values(publish(spark.range(7, 8), table), "id") == [7]
    assert values(publish(spark.range(0), table), "id") == []


def test_report_problems_writes_rows_and_logs_count(spark, folder, caplog):
    report_problems(spark.range(0), folder / "refused_calls")
    assert not caplog.records
    report_problems(spark.range(3), folder / "refused_calls")
    assert "3 refused calls" in caplog.text
    assert spark.read.parquet((folder / "refused_calls").path).count() == 3


def test_rollup_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, folder, monkeypatch
):
    rollup = HourlyRollup(Table(folder / "hourly", HOURLY_LAYOUT))
    late_rows = [ROWS[0], make_log(time_at(), "newcomer"), make_log(time_at(days=9))]
    rollup.merge(make_df(spark, ROWS, LOG_SCHEMA), 0)
    unaffected_files = {
        file for file in files(rollup.table) if "2024-01-01" not in file.parent.name
    }
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        fail_at_move(patch, 2)
        rollup.merge(make_df(spark, late_rows, LOG_SCHEMA), 1)
    rollup.merge(make_df(spark, late_rows, LOG_SCHEMA), 1)
    merged_files = files(rollup.table)
    rollup.merge(make_df(spark, ROWS, LOG_SCHEMA), 0)
    assert unaffected_files < merged_files == files(rollup.table)
    assert_same_rows(
        rollup.read(),
        count_by_hour(make_df(spark, ROWS + late_rows, LOG_SCHEMA), "service", "level"),
    )


def test_rollup_merge_is_idempotent_for_out_of_order_loads(spark, folder):
    rollup = HourlyRollup(Table(folder / "hourly", HOURLY_LAYOUT))
    for load_id in (0, 2, 1, 2, 1):
        rollup.merge(
            make_df(
                spark,
                [make_log(time_at()), make_log(time_at(), f"only in {load_id}")],
                LOG_SCHEMA,
            ),
            load_id,
        )
    assert values(rollup.read().orderBy("service"), "log_count") == [3, 1, 1, 1]


def test_compaction_limits_rows_per_task_regardless_of_compression_ratio(
    table, monkeypatch
):
    monkeypatch.setattr("logrove.jobs.upkeep.MAX_TASK_ROWS", 12)
    compact(table)
    compacted_files = files(table)
    assert (
        max(pq.ParquetFile(file).metadata.num_rows for file in compacted_files)
        <= 2 * 12
    )
    assert_same_rows(read_stored_logs(table), ROWS * 2)
    compact(table)
    assert files(table) == compacted_files


def test_bulk_append_limits_rows_per_task_regardless_of_compression_ratio(
    spark, folder, monkeypatch
):
    make_df(spark, ROWS, LOG_SCHEMA).coalesce(1).write.parquet((folder / "input").path)
    monkeypatch.setattr(tables, "MAX_TASK_ROWS", 3)
    table = Table(folder / "logs", LOG_LAYOUT)
    table.append(spark.read.parquet((folder / "input").path))
    assert max(pq.ParquetFile(file).metadata.num_rows for file in files(table)) <= 2 * 3
    assert_same_rows(read_stored_logs(table), ROWS)
