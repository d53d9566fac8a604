"""End-to-end CLI tests that run the jobs in the order an operator would."""

import json

import pytest

from logrove.cli import main
from logrove.jobs.detector import Detector
from logrove.plans.plain_sql import load_sql
from logrove.sources.dataset import load
from logrove.sources.location import Location
from logrove.streaming.live_tables import read_live_table
from tests.support import assert_same_rows, run_sql, values

NOW = "2025-06-12T12:30"


@pytest.fixture
def run(spark, tmp_path, small_data_dir):
    return lambda command: main(
        [
            arg.format(out=tmp_path, data=small_data_dir, now=NOW)
            for arg in command.split()
        ],
        spark,
    )


def test_collect_ingest_compact_expire_and_search(
    spark, run, tmp_path, small_data_dir, capsys
):
    run(
        "collect --source {data}/log_requests.parquet --queue {out}/queue --quarantine {out}/rejected --environment qa"
    )
    source_args = "--source {out}/queue --source-format json"
    run(
        "ingest --logs {out}/logs --quarantine {out}/bad --checkpoint {out}/position "
        + source_args
    )
    run("compact --table {out}/logs --kind logs")
    run("expire --table {out}/logs --kind logs --now {now}")
    assert (
        f"bytes of superseded files are in {tmp_path}/logs/_retired"
        in capsys.readouterr().out
    )
    expected = [
        row | {"environment": "qa"}
        for row in run_sql(small_data_dir, load_sql("ingest_end_to_end"))
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "logs")).drop("entry_id", "event_date"),
        expected,
    )

    run("search --logs {out}/logs --service edge-gateway --start 2025-06-01 --limit 3")
    assert capsys.readouterr().out.count("|edge-gateway") == 3


def test_bootstrap_detect_dashboard_grade_and_feed(spark, run, tmp_path, capsys):
    logs_arg = "--logs {data}/service_logs.parquet"
    run(
        f"bootstrap {logs_arg} --state {{out}}/state --saved-models {{data}}/saved_models.parquet --now 2025-06-11"
    )
    run(
        f"detect {logs_arg} --state {{out}}/state --alerts {{out}}/alerts --start 2025-06-11 --now {NOW}"
    )
    run(
        f"dashboard {logs_arg} --alerts {{out}}/alerts --output {{out}}/panels --now {NOW}"
    )
    run(
        "grade --incidents {data}/incidents.parquet --alerts {out}/alerts --output {out}/reports"
    )
    capsys.readouterr()
    run("feed --alerts {out}/alerts --limit 2 --now {now}")
    assert capsys.readouterr().out.count("|2025-06-1") == 2
    assert len(list((tmp_path / "panels").iterdir())) == 6
    (report,) = [
        json.loads(line)
        for file in (tmp_path / "reports").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert (
        report["summary"]["total_scenarios"] == len(report["scenarios"]) == 6
        and report["cycle_settings"]
    )


@pytest.mark.parametrize(
    ("command", "plan", "column"),
    [
        ("services --logs {data}/service_logs.parquet", "list_services", "service"),
        (
            "stats --logs {data}/service_logs.parquet --now {now}",
            "hourly_level_counts",
            "log_count",
        ),
        (
            "alert-stats --alerts {data}/anomalies.parquet --now {now}",
            "hourly_anomaly_stats",
            "avg_confidence",
        ),
    ],
)
def test_panel_commands_print_all_rows(
    run, small_data_dir, capsys, command, plan, column
):
    run(command)
    actual = [json.loads(line)[column] for line in capsys.readouterr().out.splitlines()]
    assert sorted(actual) == sorted(
        row[column] for row in run_sql(small_data_dir, load_sql(plan))
    )


def test_viewer_overwrites_output_unless_arguments_are_invalid(spark, run, tmp_path):
    command = "viewer --logs {data}/service_logs.parquet --alerts {data}/anomalies.parquet --output {out} --now {now}"
    run(command)
    run(command + " --service edge-gateway")
    with pytest.raises(ValueError, match="at most 168 hours"):
        run(command + " --hours 169")
    assert set(values(spark.read.parquet(str(tmp_path / "logs")), "service")) == {
        "edge-gateway"
    }


def test_detect_without_start_resumes_from_saved_progress(
    spark, run, folder, small_data_dir
):
    command = "detect --logs {data}/service_logs.parquet --state {out}/state --alerts {out}/alerts --now "
    run(command + "2025-06-12T12:00")
    detector = Detector(folder / "state")
    logs = load(spark, small_data_dir, "service_logs")
    assert_same_rows(
        detector.unseen_logs(logs), logs.filter("timestamp >= '2025-06-12 12:00'")
    )
    run(command + "2025-06-13")
    assert detector.history.all_versions().count() == len(
        run_sql(small_data_dir, load_sql("minute_features"))
    )


def test_nightly_warm_start_backfill_explain_and_hand_over(
    spark, run, tmp_path, capsys
):
    io_args = "--source {data}/stream_entries.parquet --logs {out}/logs --quarantine {out}/bad --alerts {out}/alerts"
    run(f"nightly {io_args} --now 2025-06-12")
    daily_stats = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert (
        sum(day["rows_kept"] for day in daily_stats)
        == spark.read.parquet(str(tmp_path / "logs")).count()
        > 0
    )
    run(
        f"monitor {io_args} --state {{out}}/state --warm-start 2025-06-12 --saved-models {{data}}/saved_models.parquet"
    )
    assert {
        time.day
        for time in values(spark.read.parquet(str(tmp_path / "alerts")), "detected_at")
    } == {12}
    run(f"backfill {io_args} --state {{out}}/state")
    assert "|outcome|" in capsys.readouterr().out.replace(" ", "")
    run("explain --logs {out}/logs --state {out}/state --output {out}/why")
    assert spark.read.parquet(str(tmp_path / "why/explanations")).count() % 7 == 0
    run("hand-over --state {out}/state --output {out}/export")
    assert not spark.read.parquet(str(tmp_path / "export/saved_histories")).isEmpty()


def test_plan_filters_by_time_range(spark, run, tmp_path, small_data_dir):
    time_range = "--start 2025-06-12T12:00 --end 2025-06-12T12:09:59.999"
    run("plan --name volume_per_minute --data {data} --output {out}/p " + time_range)
    expected = run_sql(small_data_dir, load_sql("volume_per_minute"))
    expected = [row for row in expected if "06-12 12:0" in str(row["minute_start"])]
    assert expected
    assert_same_rows(spark.read.parquet(str(tmp_path / "p")), expected)


def test_runs_plan_by_name(spark, run, tmp_path, small_data_dir):
    run("plan --name list_services --data {data} --output {out}/services")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "services")),
        run_sql(small_data_dir, load_sql("list_services")),
    )


def test_heartbeat_closes_final_monitor_windows(spark, run, tmp_path):
    command = "monitor --source {out}/queue --source-format json --logs {out}/logs --quarantine {out}/bad "
    run(
        "collect --source {data}/log_requests.parquet --queue {out}/queue --quarantine {out}/rejected"
    )
    run("heartbeat --queue {out}/queue --now 2025-06-13")
    run(
        command + "--state {out}/live --alerts {out}/alerts --checkpoint {out}/position"
    )
    run(command + "--state {out}/replay --alerts {out}/alerts")
    live, replay = (
        Detector(Location(spark, tmp_path / name)).verdicts.read()
        for name in ("live", "replay")
    )
    assert_same_rows(live, replay)
    assert (
        spark.read.parquet(str(tmp_path / "alerts")).count()
        == live.filter("alerted").count()
        > 0
    )
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 0


def test_live_table_is_readable_after_stream_stops(run, folder, small_data_dir, capsys):
    command = "follow --source {data}/stream_entries.parquet --table {out}/live --checkpoint {out}/position --view "
    run(command + "level_counts")
    assert_same_rows(
        read_live_table(folder / "live"),
        run_sql(small_data_dir, load_sql("stream_level_counts")),
    )
    run("show --table {out}/live")
    assert "|log_count|" in capsys.readouterr().out
    with pytest.raises(ValueError, match="different table"):
        run(command + "top_errors")
