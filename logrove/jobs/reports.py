"""Writers for human-readable output: alert notices, error reports and test reports."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logrove.execution import run_concurrently
from logrove.functions.iso_time import format_iso_time
from logrove.operators.evaluation import (
    by_scenario,
    grade_incidents,
    healthy_traffic,
    live_backtest,
    run_reports,
)
from logrove.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from logrove.sources.location import Location
from logrove.sources.tables import Layout, Table

log = logging.getLogger(__name__)

NOTICE_LAYOUT = Layout(struct(notice=STRING), key=("notice",), format="text")

_SCORECARD_ROW_SCHEMA = struct(
    incident_id=LONG,
    scenario=STRING,
    target_service=STRING,
    description=STRING,
    detected=BOOLEAN,
    cycles_to_detect=INT,
    total_cycles=INT,
    detection_count=INT,
    avg_confidence=DOUBLE,
    max_confidence=DOUBLE,
    scenario_start=TIMESTAMP,
)
RUN_REPORT_LAYOUT = Layout(
    struct(
        run_id=LONG,
        cycle_settings=ArrayType(struct(cycle_seconds=INT, total_cycles=INT)),
        summary=struct(
            total_scenarios=INT, passed=INT, missed=INT, detection_rate=DOUBLE
        ),
        scenarios=ArrayType(_SCORECARD_ROW_SCHEMA),
    ),
    format="json",
)


def publish(rows: DataFrame, table: Table) -> DataFrame:
    """Overwrite an unpartitioned table with ``rows`` and return its stored contents."""
    table.recover()
    table.replace(
        [file for file in table.location.children() if file.name.startswith("part-")],
        rows,
    )
    return table.read()


def publish_all(
    results: dict[str, DataFrame], output_dir: Location
) -> dict[str, DataFrame]:
    """Run ``publish`` on several DataFrames concurrently, writing each to a subdirectory named after its key."""
    writes = (
        partial(publish, df, Table(output_dir / name, Layout(df.schema)))
        for name, df in results.items()
    )
    return dict(zip(results, run_concurrently(output_dir.spark, *writes)))


def report_problems(problems: DataFrame, location: Location) -> None:
    """Publish the records that a job skipped, and log a warning if there are any."""
    if count := publish(problems, Table(location, Layout(problems.schema))).count():
        log.warning(
            "%d %s, listed in %s", count, location.name.replace("_", " "), location.path
        )


def write_notices(
    notices_df: DataFrame,
    output_dir: Location,
    may_repeat: bool = True,
    compression: str | None = None,
) -> None:
    """Append formatted alerts to a directory of text files, one per line, prefixed with their timestamp."""
    escaped_text = F.regexp_replace("alert_text", r"[\r\n]", r"\\n")
    lines_df = notices_df.select(
        F.concat_ws(" ", format_iso_time("window_end"), escaped_text).alias("notice")
    )
    Table(output_dir, replace(NOTICE_LAYOUT, compression=compression)).append(
        lines_df, skip_stored=may_repeat
    )


def save_run_reports(
    incidents_df: DataFrame, alerts_df: DataFrame, output_dir: Location
) -> DataFrame:
    """Evaluate alerts against incidents, publish one JSON record per test run and return the stored records."""
    return publish(
        run_reports(grade_incidents(incidents_df, alerts_df)),
        Table(output_dir, RUN_REPORT_LAYOUT),
    )


def save_backtest(
    incidents_df: DataFrame, verdicts_df: DataFrame, output_dir: Location
) -> DataFrame:
    """Publish detections and false positives per incident, scenario and service, and return the per-incident results."""
    (backtest_df,) = publish_all(
        {"incidents": live_backtest(incidents_df, verdicts_df)}, output_dir
    ).values()
    publish_all(
        {
            "scenarios": by_scenario(backtest_df),
            "services": healthy_traffic(incidents_df, verdicts_df),
        },
        output_dir,
    )
    return backtest_df
