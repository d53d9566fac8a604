"""Tests for jobs that maintain persistent tables: nightly maintenance and rescoring after a backfill."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from logrove.jobs.alerting import score_and_store_alerts, rescore_backfill
from logrove.jobs.ingest import Processor
from logrove.jobs.upkeep import run_nightly_maintenance
from logrove.operators.features import minute_features
from logrove.operators.saved_state import import_models
from logrove.operators.scoring import to_alert_rows, combine_scores, score_features
from logrove.plans import storage
from logrove.plans.plain_sql import load_sql
from logrove.schemas import ALERT_SCHEMA, ENTRY_SCHEMA, LOG_SCHEMA
from logrove.sources.dataset import load
from logrove.sources.tables import ALERT_LAYOUT, LOG_LAYOUT, UNDECODABLE_LAYOUT, Table
from tests.support import (
    make_alert,
    assert_same_rows,
    time_at,
    make_df,
    make_log,
    records,
    run_sql,
    values,
)


def files(folder):
    return set(Path(folder.path).glob("*/event_date=*/*.parquet"))


def interrupt(*_):
    raise OSError("interrupted")


@pytest.fixture
def processor(folder):
    return Processor(
        Table(folder / "logs", LOG_LAYOUT), Table(folder / "bad", UNDECODABLE_LAYOUT)
    )


@pytest.fixture
def alerts(folder):
    return Table(folder / "alerts", ALERT_LAYOUT)


def test_nightly_maintenance_stats_match_reference_counts(spark, small_data_dir):
    timestamps_by_table = {
        "logs": [row["timestamp"] for row in run_sql(small_data_dir, load_sql("logs"))],
        "alerts": [
            row["detected_at"] for row in run_sql(small_data_dir, load_sql("alerts"))
        ],
    }
    pending_logs, expected = run_sql(small_data_dir, load_sql("queued_logs")), []
    run_times = [
        run_time.replace(tzinfo=None) for run_time in storage.MAINTENANCE_TIMES
    ]
    for run_time, ingest_cutoff in zip(run_times, [*run_times[:-1], datetime.max]):
        ingested_by_table = {
            "logs": [
                row["timestamp"]
                for row in pending_logs
                if row["enqueued_at"] < ingest_cutoff
            ],
            "alerts": [],
        }
        pending_logs = [
            row for row in pending_logs if row["enqueued_at"] >= ingest_cutoff
        ]
        for table_name, new_timestamps in ingested_by_table.items():
            all_timestamps = timestamps_by_table[table_name] + new_timestamps
            timestamps_by_table[table_name] = [
                ts
                for ts in all_timestamps
                if ts.replace(microsecond=0) + timedelta(days=30) > run_time
            ]
            total, added, retained = (
                Counter(ts.date() for ts in timestamps)
                for timestamps in (
                    all_timestamps,
                    new_timestamps,
                    timestamps_by_table[table_name],
                )
            )
            expected += [
                (
                    run_time,
                    table_name,
                    day,
                    added[day],
                    total[day] - retained[day],
                    retained[day],
                )
                for day in total
            ]
    stats_df = storage.nightly_upkeep(spark, small_data_dir)
    assert sorted(values(stats_df, *stats_df.columns[:6])) == sorted(expected)
    assert all(
        row["bytes_before"] and bool(row["bytes_after"]) == bool(row["rows_kept"])
        for row in records(stats_df)
    )


def test_interrupted_maintenance_can_be_retried_and_skips_unchanged_partitions(
    spark, folder, processor, alerts, monkeypatch
):
    processor.logs.append(
        make_df(spark, [make_log(time_at(days=day)) for day in (0, 10, 20)], LOG_SCHEMA)
    )
    alerts.append(
        make_df(spark, [make_alert(time_at(days=day)) for day in (0, 10)], ALERT_SCHEMA)
    )
    unchanged_files = {
        file for file in files(folder) if "2024-01-11" in file.parent.name
    }
    payloads = [json.dumps({"timestamp": time_at(days=20).isoformat()})] * 2 + ["{"]
    rows = (
        {"entry_id": entry_id, "enqueued_at": time_at(), "payload": payload}
        for entry_id, payload in enumerate(payloads)
    )
    entries_df = make_df(spark, rows, ENTRY_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Table, "_take_out", interrupt)
        run_nightly_maintenance(entries_df, processor, alerts, time_at(days=35))
    run_nightly_maintenance(entries_df, processor, alerts, time_at(days=35))
    assert unchanged_files < files(folder) and len(files(folder)) == 3
    assert sorted(values(processor.logs.read(), "timestamp")) == [
        time_at(days=10),
        *[time_at(days=20)] * 3,
    ]
    assert (alerts.read().count(), processor.quarantine.read().count()) == (1, 1)


def test_retried_backfill_alerts_match_full_recompute(
    spark, small_data_dir, folder, processor, alerts, monkeypatch
):
    logs_df, entries_df = (
        load(spark, small_data_dir, table_name)
        for table_name in ("service_logs", "stream_entries")
    )
    models = import_models(load(spark, small_data_dir, "saved_models"))
    processor.logs.append(logs_df)
    score_and_store_alerts(minute_features(logs_df), models, alerts)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Table, "_take_out", interrupt)
        rescore_backfill(entries_df, processor, models, alerts)
    files_before_retry = files(folder)
    rescore_backfill(entries_df, processor, models, alerts)
    assert files(folder) < files_before_retry
    expected_df = to_alert_rows(
        combine_scores(score_features(minute_features(processor.logs.read()), models))
    )
    assert_same_rows(alerts.read().select(ALERT_SCHEMA.names), expected_df)
