"""Streaming tests that run one micro-batch at a time, restarting before each and simulating crashes in between."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from logrove.jobs.ingest import Processor
from logrove.operators.features import minute_features, sliding_features
from logrove.operators.saved_state import import_models
from logrove.plans import streams
from logrove.plans.plain_sql import load_sql
from logrove.schemas import ALERT_SCHEMA, ENTRY_SCHEMA, LOG_SCHEMA
from logrove.sources.dataset import load
from logrove.sources.streams import read_stream
from logrove.sources.tables import Table
from logrove.streaming import features, health, replay, rollups
from logrove.streaming.closing_rollups import WatermarkedRollups
from logrove.streaming.ingest import start_processor
from logrove.streaming.replay import Replay, replay_unordered
from logrove.streaming.runner import Run
from logrove.streaming.windows import late_logs
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    time_at,
    make_df,
    make_log,
    records,
    run_sql,
    values,
)


class StreamingJobHarness:
    """Manage the input directory, checkpoint and output location of a single streaming job."""

    def __init__(self, base_dir, schema=LOG_SCHEMA):
        self.source = (base_dir / "input").make_folder()
        self.schema = schema
        self.result = base_dir / "result"
        self.run = Run(base_dir / "checkpoint")

    def send(self, *rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            (self.source / f"{len(self.source.children())}.parquet").path,
        )
        return read_stream(self.source, self.schema)

    def through(self, start_job, *rows):
        self.live = start_job(self.send(*rows), self.result, self.run)
        return self.live.final()

    def crash(self):
        """Delete the last commit from the checkpoint so that its batch is reprocessed on restart."""
        commits_dir = Path(self.run.checkpoint.path, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def make_queue_entry(entry_id, arrival_seconds, stated=None, **fields):
    payload = json.dumps(
        {
            "timestamp": time_at(
                arrival_seconds if stated is None else stated
            ).isoformat(),
            "service": "a",
            **fields,
        }
    )
    return {
        "entry_id": entry_id,
        "enqueued_at": time_at(arrival_seconds),
        "payload": payload,
    }


@pytest.mark.parametrize("clock", [None, "timestamp"])
def test_replay_delivers_rows_exactly_once_in_ordered_batches(spark, folder, clock):
    source_df = spark.range(1000, numPartitions=3).selectExpr(
        "id", "timestamp_seconds(-id) AS timestamp"
    )
    batches = []
    stream_df = Replay(source_df, folder, clock).release().stream()
    Run(folder / "checkpoint").start(
        stream_df, lambda batch_df, _: batches.append(values(batch_df, "id"))
    ).awaitTermination()
    assert len(batches) == 3
    assert [
        row_id for batch in batches[:: -1 if clock else 1] for row_id in sorted(batch)
    ] == list(range(1000))


def test_large_replay_is_split_into_more_batches(spark, folder, data_dir, monkeypatch):
    monkeypatch.setattr(replay, "BATCH_BYTES_PER_CORE", 30_000)
    logs_df = load(spark, data_dir, "service_logs")
    batch_sizes = []
    stream_df = Replay(logs_df, folder, "timestamp").release().stream()
    Run(folder / "checkpoint").start(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) > 3 and sum(batch_sizes) == logs_df.count()


def test_multi_file_table_is_streamed_in_batches_without_copying(spark, folder):
    spark.range(900, numPartitions=9).selectExpr(
        "id", "'unused' AS other"
    ).write.parquet((folder / "table").path)
    stream_df = replay_unordered(
        folder / "table", spark.range(0).schema, folder / "copies"
    )
    batches = []
    Run(folder / "checkpoint").start(
        stream_df, lambda batch_df, _: batches.append(values(batch_df, "id"))
    ).awaitTermination()
    assert len(batches) >= 3 and sorted(sum(batches, [])) == list(range(900))
    assert stream_df.columns == ["id"] and not (folder / "copies").exists()


def test_ingest_stops_on_write_failure_and_recovers_exactly_once(
    folder, workspace, monkeypatch
):
    harness = StreamingJobHarness(folder, ENTRY_SCHEMA)
    processor = Processor.inside(workspace)
    original_append = Table.append

    def fail_on_logs_append(table, *args, **kwargs):
        if table is processor.logs:
            raise OSError("disk full")
        original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Table, "append", fail_on_logs_append)
        start_processor(
            harness.send(
                make_queue_entry(1, 0), make_queue_entry(2, 0), {"entry_id": 3}
            ),
            processor,
            harness.run,
        ).awaitTermination()
    start_processor(
        harness.send(make_queue_entry(4, 0), {"entry_id": 5}), processor, harness.run
    ).awaitTermination()
    harness.crash()
    start_processor(
        harness.send(make_queue_entry(6, 0)), processor, harness.run
    ).awaitTermination()
    assert sorted(values(processor.logs.read(), "entry_id")) == [1, 2, 4, 6]
    assert sorted(values(processor.quarantine.read(), "entry_id")) == [3, 5]


def test_ingest_writes_no_duplicates_after_checkpoint_loss(folder, workspace):
    harness = StreamingJobHarness(folder, ENTRY_SCHEMA)
    processor = Processor.inside(workspace)
    harness.send(make_queue_entry(1, 0))
    start_processor(
        harness.send(make_queue_entry(2, 0)), processor, harness.run
    ).awaitTermination()
    harness.send(make_queue_entry(3, 0))
    stream_df = read_stream(harness.source, ENTRY_SCHEMA, max_files=1)
    start_processor(
        stream_df, processor, Run(folder / "new checkpoint")
    ).awaitTermination()
    assert sorted(values(processor.logs.read(), "entry_id")) == [1, 2, 3]


def test_rollups_emit_only_changes_and_count_reprocessed_batch_once(folder):
    harness = StreamingJobHarness(folder)
    harness.through(
        rollups.start_minute_rollups, make_log(time_at(0)), make_log(time_at(days=9))
    )
    harness.crash()
    result_df = harness.through(
        rollups.start_minute_rollups, make_log(time_at(1), level="ERROR")
    )
    assert sorted(values(result_df, "minute_start", "volume", "error_rate")) == [
        (time_at(0), 2, 50.0),
        (time_at(days=9), 1, 0.0),
    ]
    assert values(harness.live.journal.batch(1), "minute_start") == [time_at(0)]


@pytest.mark.parametrize(
    "start",
    [
        rollups.start_minute_rollups,
        rollups.start_level_counts,
        rollups.start_top_errors,
        features.start_minute_features,
        features.start_estimated_features,
    ],
)
def test_input_watermark_finalizes_old_windows_and_evicts_state(folder, start):
    harness = StreamingJobHarness(folder)

    def start_with_watermark(logs_df, output_dir, run):
        return start(logs_df.withWatermark("timestamp", "1 day"), output_dir, run)

    initial_rows = records(
        harness.through(
            start_with_watermark,
            make_log(time_at(0), level="ERROR"),
            make_log(time_at(days=9), level="ERROR"),
        )
    )
    assert all(
        operator["numRowsRemoved"] > 0
        for operator in harness.live.query.lastProgress["stateOperators"]
    )
    assert_same_rows(
        harness.through(start_with_watermark, make_log(time_at(1), level="ERROR")),
        initial_rows,
    )


def test_closed_windows_match_batch_features_even_before_unix_epoch(spark, folder):
    rows = [
        make_log(datetime(1969, 12, 31, 19)),
        make_log(datetime(1970, 1, 1)),
        make_log(time_at(7), level="ERROR"),
        make_log(time_at(31)),
    ]
    logs_df = make_df(spark, rows, LOG_SCHEMA)
    feature_windows = features.build_feature_windows(
        Replay(logs_df, folder, "timestamp").finish().stream(), slide_seconds=20
    )
    result_df = feature_windows.keep_appending(
        folder / "result", Run(folder / "checkpoint")
    ).final()
    assert_same_rows(result_df, sliding_features(logs_df, 20))


def test_future_timestamp_does_not_close_windows_and_late_log_is_recorded(
    spark, folder, caplog
):
    harness = StreamingJobHarness(folder)

    def start_job(logs_df, output_dir, run):
        return features.build_feature_windows(logs_df).keep_appending(output_dir, run)

    initial_logs = [make_log(time_at()), make_log(time_at(hours=5), "hasty")]
    late_log = make_log(time_at(30), message="late")
    on_time_logs = [make_log(time_at(minutes=minute)) for minute in range(1, 30)]
    harness.through(start_job, *initial_logs, {"timestamp": time_at(minutes=1)})
    vectors_df = harness.through(
        start_job, *on_time_logs, late_log, {"timestamp": time_at(hours=6)}
    )
    assert_same_rows(
        vectors_df,
        minute_features(make_df(spark, initial_logs + on_time_logs, LOG_SCHEMA)),
    )
    assert_same_rows(late_logs(harness.run).read(), [late_log])
    assert "1 logs missed a closed window" in caplog.text


def test_live_feature_state_has_one_row_per_log_until_its_windows_close(spark, folder):
    harness = StreamingJobHarness(folder, ENTRY_SCHEMA)
    for batch_id in range(4):
        harness.send(
            *(
                make_queue_entry(entry_id, 100 * batch_id, message=f"m{entry_id}")
                for entry_id in range(20)
            )
        )
    features.start_live_features(
        read_stream(harness.source, ENTRY_SCHEMA, max_files=1),
        harness.result,
        harness.run,
    ).final()
    snapshots = (harness.run.checkpoint / "open").children()
    assert len(snapshots) == 2
    state_df = spark.read.parquet((snapshots[-1] / "rows").path).filter(
        "service IS NOT NULL"
    )
    assert (
        sorted(values(state_df, "timestamp"))
        == [time_at(200)] * 20 + [time_at(300)] * 20
    )


def test_output_from_different_checkpoint_raises(folder):
    harness = StreamingJobHarness(folder)
    for _ in range(2):
        harness.through(rollups.start_minute_rollups, make_log(time_at(0)))
    harness.run = Run(folder / "another checkpoint")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        harness.through(rollups.start_minute_rollups, make_log(time_at(0)))


def test_late_rows_update_minute_features(folder, spark):
    harness = StreamingJobHarness(folder)
    initial_logs = [
        make_log(time_at(1), level="ERROR", message="x"),
        make_log(time_at(days=9)),
    ]
    late_logs = [
        make_log(time_at(2), level="ERROR", message="x"),
        make_log(time_at(30), host="h2", message="y"),
    ]
    harness.through(features.start_minute_features, *initial_logs)
    harness.crash()
    assert_same_rows(
        harness.through(features.start_minute_features, *late_logs),
        minute_features(make_df(spark, initial_logs + late_logs, LOG_SCHEMA)),
    )


def test_message_entering_top_k_includes_counts_from_earlier_batches(folder):
    harness = StreamingJobHarness(folder)

    def send_and_get_top_two(messages):
        rows = (
            make_log(time_at(), level="ERROR", message=message) for message in messages
        )
        result_df = harness.through(
            lambda *args: rollups.start_top_errors(*args, k=2), *rows
        )
        return sorted(values(result_df, "row_no", "message", "error_count"))

    assert send_and_get_top_two("aaabbbcc") == [(1, "a", 3), (2, "b", 3)]
    harness.crash()
    assert send_and_get_top_two("ccd") == [(1, "c", 4), (2, "a", 3)]


def test_only_changed_hours_are_reranked(folder, monkeypatch):
    harness = StreamingJobHarness(folder)
    ranked_hours = []
    original_top_per_group = rollups.top_per_group

    def spy_top_per_group(df, *args):
        ranked_hours.append(set(values(df, "hour_start")))
        return original_top_per_group(df, *args)

    monkeypatch.setattr(rollups, "top_per_group", spy_top_per_group)
    harness.through(
        rollups.start_top_errors,
        make_log(time_at(), level="ERROR"),
        make_log(time_at(hours=1), level="ERROR"),
    )
    result_df = harness.through(
        rollups.start_top_errors, make_log(time_at(), level="ERROR")
    )
    assert ranked_hours[-1] == {time_at()}
    assert sorted(values(result_df, "hour_start", "error_count")) == [
        (time_at(), 2),
        (time_at(hours=1), 1),
    ]


def test_cycle_is_emitted_on_close_and_never_updated(folder):
    harness = StreamingJobHarness(folder, ENTRY_SCHEMA)

    def send_and_get_totals(*rows):
        result_df = harness.through(features.start_live_features, *rows).orderBy(
            "window_end"
        )
        return [
            ((end - time_at()).total_seconds(), total)
            for end, total in values(result_df, "window_end", "total_logs")
        ]

    assert send_and_get_totals(
        make_queue_entry(1, 1),
        make_queue_entry(2, 2, stated=3600),
        make_queue_entry(3, 12),
    ) == [(5, 1), (10, 1)]
    harness.crash()
    assert send_and_get_totals(
        make_queue_entry(4, 16, stated=0), {"enqueued_at": time_at(20)}
    ) == [(5, 1), (10, 1), (15, 2), (20, 3)]
    assert send_and_get_totals({"enqueued_at": time_at(3605)})[-4:] == [
        (60, 3),
        (65, 1),
        (70, 1),
        (3605, 1),
    ]


def test_inactive_service_is_marked_down_and_status_survives_restarts(folder):
    harness = StreamingJobHarness(folder)

    def send_and_get_changes(*rows):
        return sorted(
            values(
                harness.through(health.start_health_watch, *rows),
                "changed_at",
                "status",
            )
        )

    assert send_and_get_changes(make_log(time_at(0)), {"timestamp": time_at(300)}) == [
        (time_at(0), "UP")
    ]
    assert send_and_get_changes(make_log(time_at(300))) == [(time_at(0), "UP")]
    assert send_and_get_changes({"timestamp": time_at(600.001)}) == [
        (time_at(0), "UP"),
        (time_at(600), "DOWN"),
    ]
    harness.crash()
    assert send_and_get_changes(make_log(time_at(700))) == [
        (time_at(0), "UP"),
        (time_at(600), "DOWN"),
        (time_at(700), "UP"),
    ]


def test_health_watch_tolerates_future_timestamp_and_counts_late_logs(folder):
    harness = StreamingJobHarness(folder)
    harness.through(
        health.start_health_watch,
        make_log(time_at(hours=5), "hasty"),
        {"timestamp": time_at(1000)},
    )
    changes_df = harness.through(
        health.start_health_watch,
        make_log(time_at(1001)),
        make_log(time_at(1), "slow"),
        make_log(time_at(2), "slow"),
    )
    assert sorted(values(changes_df, "service", "status")) == [
        ("a", "UP"),
        ("hasty", "UP"),
    ]
    assert records(health.get_late_counts_journal(harness.run).read()) == [
        {"service": "slow", "late_logs": 2}
    ]


def test_watermark_closes_old_minutes_and_routes_late_rows_to_side_output(folder):
    harness = StreamingJobHarness(folder)
    watermarked_rollups = WatermarkedRollups(folder / "result", lateness_minutes=2)

    def run_batch(*rows):
        watermarked_rollups.start(
            harness.send(*rows), harness.run, clock="timestamp"
        ).awaitTermination()

    run_batch(
        make_log(time_at(0)),
        make_log(time_at(minutes=8)),
        make_log(time_at(minutes=10)),
    )
    late_logs = [make_log(time_at(1), level="ERROR"), make_log(time_at(minutes=7))]
    run_batch(*late_logs, make_log(time_at(minutes=8)), make_log(time_at(minutes=11)))
    harness.crash()
    run_batch()
    assert_same_rows(watermarked_rollups.late_rows(), late_logs)
    assert values(
        watermarked_rollups.read().orderBy("minute_start"),
        "volume",
        "closed",
        "late_count",
    ) == [
        (1, True, 1),
        (0, True, 1),
        (2, True, 0),
        (1, False, 0),
        (1, False, 0),
    ]


def test_future_timestamp_does_not_make_rows_late_and_old_state_snapshots_are_deleted(
    folder,
):
    harness = StreamingJobHarness(folder)
    watermarked_rollups = WatermarkedRollups(folder / "result", lateness_minutes=2)
    harness.send(make_log(time_at(hours=5), "hasty"))
    for minute in (0, 5, 10):
        harness.send(
            make_log(time_at(minutes=minute)), {"timestamp": time_at(minutes=minute)}
        )
    watermarked_rollups.start(
        read_stream(harness.source, LOG_SCHEMA, max_files=1), harness.run
    ).awaitTermination()
    minute_rows = values(
        watermarked_rollups.read().orderBy("minute_start"),
        "volume",
        "closed",
        "late_count",
    )
    assert minute_rows == [(1, True, 0), (1, True, 0), (1, False, 0), (1, False, 0)]
    assert len((folder / "result/open").children()) == 2


def test_watermarked_rollups_reconcile_with_ingest_and_have_few_late_rows(
    spark, small_data_dir
):
    result_df = streams.queue_rollups_late_cutoff(spark, small_data_dir)
    on_time_count, late_count = result_df.selectExpr(
        "sum(volume)", "sum(late_count)"
    ).first()
    assert on_time_count + late_count == len(
        run_sql(small_data_dir, load_sql("stream_ingest"))
    )
    assert 0 < late_count < 0.06 * on_time_count
