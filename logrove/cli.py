"""Run a job from the command line: ``python -m logrove JOB --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logrove import schemas
from logrove.functions.clock import floor_to_minute
from logrove.jobs import upkeep
from logrove.jobs.alerting import rescore_backfill
from logrove.jobs.dashboard import refresh_dashboard
from logrove.jobs.detector import Detector
from logrove.jobs.ingest import Collector, Processor
from logrove.jobs.monitor import replay_logs, replay_monitor
from logrove.jobs.reports import publish_all, save_backtest, save_run_reports
from logrove.jobs.viewer import View, refresh_viewer
from logrove.operators.alerts import hourly_anomaly_stats
from logrove.operators.entries import entries_to_logs
from logrove.operators.explanations import explain_alerts
from logrove.operators.features import compute_closed_minute_features
from logrove.operators.rollups import hourly_level_counts, list_services
from logrove.operators.search import get_recent_anomalies, search_logs
from logrove.operators.submissions import DEFAULT_ENVIRONMENT, DEFAULT_HOST
from logrove.operators.time_ranges import between
from logrove.plans.catalog import PLANS
from logrove.session import build_session
from logrove.settings import DEFAULT_LOOKBACK_HOURS, DEFAULT_ROW_LIMIT, RETENTION_DAYS
from logrove.sources import tables
from logrove.sources.location import Location
from logrove.sources.streams import READ_OPTIONS, read_stream
from logrove.sources.tables import ALERT_LAYOUT, LOG_LAYOUT, Layout, Table
from logrove.sources.workspace import materialize
from logrove.streaming import features, rollups
from logrove.streaming.detection import start_monitor
from logrove.streaming.ingest import send_heartbeat, start_collector, start_processor
from logrove.streaming.live_tables import read_live_table
from logrove.streaming.runner import Run, await_all

_TABLE_LAYOUTS = {"logs": LOG_LAYOUT, "alerts": ALERT_LAYOUT}
_STREAMING_VIEWS = {
    "minute_rollups": rollups.start_minute_rollups,
    "level_counts": rollups.start_level_counts,
    "top_errors": rollups.start_top_errors,
    "minute_features": features.start_minute_features,
    "estimated_features": features.start_estimated_features,
}
_CHOICES = {
    "kind": _TABLE_LAYOUTS,
    "view": _STREAMING_VIEWS,
    "name": PLANS,
    "source_format": ("parquet", "json"),
}


def collect(
    source: Location,
    queue: Location,
    quarantine: Location,
    environment: str = DEFAULT_ENVIRONMENT,
    host: str = DEFAULT_HOST,
    source_format: str = "parquet",
    checkpoint: Location | None = None,
    interval: str | None = None,
) -> None:
    """Validate submitted events and enqueue the valid ones. Runs as a stream if a checkpoint is given."""
    outputs = Table(queue, tables.QUEUE_LAYOUT), Table(
        quarantine, tables.REJECTED_LAYOUT
    )
    collector = Collector(*outputs, environment, host)
    if checkpoint:
        requests = read_stream(source, schemas.REQUEST_SCHEMA, source_format)
        await_all([start_collector(requests, collector, Run(checkpoint, interval))])
    else:
        collector.load(_read(source, schemas.REQUEST_SCHEMA, source_format))


def ingest(
    source: Location,
    logs: Location,
    quarantine: Location,
    source_format: str = "parquet",
    checkpoint: Location | None = None,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Load queue entries into the log table, as a stream if a checkpoint is given and as a backfill otherwise."""
    processor = _build_processor(logs, quarantine)
    if checkpoint:
        entries = read_stream(source, schemas.ENTRY_SCHEMA, source_format, max_files)
        await_all([start_processor(entries, processor, Run(checkpoint, interval))])
    else:
        processor.load(_read(source, schemas.ENTRY_SCHEMA, source_format))


def backfill(
    source: Location,
    logs: Location,
    quarantine: Location,
    state: Location,
    alerts: Location,
    source_format: str = "parquet",
) -> None:
    """Load late-arriving queue entries and correct the affected per-minute alerts using the current models."""
    entries = _read(source, schemas.ENTRY_SCHEMA, source_format)
    models = Detector(state).models.read()
    outcomes = rescore_backfill(
        entries, _build_processor(logs, quarantine), models, Table(alerts, ALERT_LAYOUT)
    )
    outcomes.groupBy("outcome").count().show()


def expire(
    table: Location, kind: str, days: int = RETENTION_DAYS, now: datetime | None = None
) -> None:
    """Delete rows past the retention period from a date-partitioned table and report storage usage."""
    target = Table(table, _TABLE_LAYOUTS[kind])
    bytes_before = upkeep.get_table_size_bytes(target)
    upkeep.expire(target, now, days)
    print(upkeep.format_storage_report(target, bytes_before))


def compact(table: Location, kind: str) -> None:
    """Compact each date partition of a table into a few sorted files and report storage usage."""
    target = Table(table, _TABLE_LAYOUTS[kind])
    bytes_before = upkeep.get_table_size_bytes(target)
    upkeep.compact(target)
    print(upkeep.format_storage_report(target, bytes_before))


def nightly(
    source: Location,
    logs: Location,
    quarantine: Location,
    alerts: Location,
    source_format: str = "parquet",
    days: int = RETENTION_DAYS,
    now: datetime | None = None,
) -> None:
    """Load pending queue entries, apply retention, compact, and print a summary for each date partition."""
    queue = _read(source, schemas.ENTRY_SCHEMA, source_format)
    summary = upkeep.run_nightly_maintenance(
        queue,
        _build_processor(logs, quarantine),
        Table(alerts, ALERT_LAYOUT),
        now,
        days,
    )
    _print_json_rows(summary.orderBy("table_name", "event_date"))


def search(
    logs: Location,
    service: str = "",
    level: str = "",
    text: str = "",
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = DEFAULT_ROW_LIMIT,
) -> None:
    """Print the latest matching logs, from the last hour by default."""
    logs_df = _read_table(logs, LOG_LAYOUT)
    search_logs(
        logs_df,
        service=service,
        level=level,
        text=text,
        start=start,
        end=end,
        limit=limit,
    ).show(limit, False)


def feed(
    alerts: Location,
    service: str = "",
    hours: int = DEFAULT_LOOKBACK_HOURS,
    limit: int = DEFAULT_ROW_LIMIT,
    now: datetime | None = None,
) -> None:
    """Print the latest alerts."""
    alerts_df = _read_table(alerts, ALERT_LAYOUT)
    get_recent_anomalies(
        alerts_df, service=service, hours=hours, limit=limit, now=now
    ).show(limit, False)


def services(logs: Location) -> None:
    """Print every service that has logs."""
    _print_json_rows(list_services(_read_table(logs, LOG_LAYOUT)))


def stats(
    logs: Location,
    service: str = "",
    hours: int = DEFAULT_LOOKBACK_HOURS,
    now: datetime | None = None,
) -> None:
    """Print recent log counts by hour and level."""
    _print_json_rows(
        hourly_level_counts(
            _read_table(logs, LOG_LAYOUT), service=service, hours=hours, now=now
        )
    )


def alert_stats(
    alerts: Location, hours: int = DEFAULT_LOOKBACK_HOURS, now: datetime | None = None
) -> None:
    """Print recent alert counts and mean confidence by hour and service."""
    _print_json_rows(
        hourly_anomaly_stats(_read_table(alerts, ALERT_LAYOUT), hours, now)
    )


def viewer(
    logs: Location,
    alerts: Location,
    output: Location,
    service: str = "",
    level: str = "",
    text: str = "",
    hours: int = 1,
    now: datetime | None = None,
) -> None:
    """Publish all log viewer panels for the given filters."""
    input_dfs = _read_table(logs, LOG_LAYOUT), _read_table(alerts, ALERT_LAYOUT)
    refresh_viewer(*input_dfs, output, View(service, level, text, hours), now)


def dashboard(
    logs: Location,
    alerts: Location,
    output: Location,
    hours: int = 1,
    now: datetime | None = None,
) -> None:
    """Publish the six dashboard panels."""
    input_dfs = _read_table(logs, LOG_LAYOUT), _read_table(alerts, ALERT_LAYOUT)
    refresh_dashboard(*input_dfs, output, now, timedelta(hours=hours))


def follow(
    view: str,
    source: Location,
    table: Location,
    checkpoint: Location,
    source_format: str = "parquet",
    interval: str | None = None,
) -> None:
    """Maintain a streaming rollup of the queue in a live table."""
    logs = entries_to_logs(read_stream(source, schemas.ENTRY_SCHEMA, source_format))
    await_all([_STREAMING_VIEWS[view](logs, table, Run(checkpoint, interval)).query])


def show(table: Location, limit: int = DEFAULT_ROW_LIMIT) -> None:
    """Print a preview of a live table."""
    read_live_table(table).show(limit, False)


def bootstrap(
    logs: Location,
    state: Location,
    saved_models: Location | None = None,
    saved_histories: Location | None = None,
    now: datetime | None = None,
) -> None:
    """Initialize the detector: restore saved state and train missing service models on the last day of logs."""
    detector = Detector(state)
    detector.restore(*_read_saved_state(saved_models, saved_histories))
    detector.overview(detector.bootstrap(_read_table(logs, LOG_LAYOUT), now)).groupBy(
        "source"
    ).count().show()


def detect(
    logs: Location,
    state: Location,
    alerts: Location,
    start: datetime | None = None,
    now: datetime | None = None,
) -> None:
    """Run the detector on unprocessed closed minutes, from --start or the day before its latest processed minute."""
    detector = Detector(state, Table(alerts, ALERT_LAYOUT))
    logs_df = _read_table(logs, LOG_LAYOUT)
    logs_df = (
        between(logs_df, floor_to_minute(start), None)
        if start
        else detector.unseen_logs(logs_df)
    )
    detector.detect(compute_closed_minute_features(logs_df, now))


def explain(
    logs: Location, state: Location, output: Location, now: datetime | None = None
) -> None:
    """Publish feature attributions for each minute that the detector's current models alert on."""
    vectors = materialize(
        compute_closed_minute_features(_read_table(logs, LOG_LAYOUT), now), "vectors"
    )
    publish_all(
        {"explanations": explain_alerts(vectors, Detector(state).models.read())}, output
    )


def export(state: Location, output: Location) -> None:
    """Export the detector's current models and histories in the format that bootstrap restores."""
    Detector(state).export(output)


def hand_over(state: Location, output: Location) -> None:
    """Like export, but with the exact training vectors of each global model."""
    Detector(state).hand_over(output)


def monitor(
    source: Location,
    logs: Location,
    quarantine: Location,
    state: Location,
    alerts: Location,
    source_format: str = "parquet",
    checkpoint: Location | None = None,
    interval: str | None = None,
    lateness: str = features.NO_LATENESS,
    warm_start: datetime | None = None,
    saved_models: Location | None = None,
    saved_histories: Location | None = None,
) -> None:
    """Load queue entries and score each service every five seconds: streaming with a checkpoint, else as a replay."""
    processor = _build_processor(logs, quarantine)
    detector = Detector(state, Table(alerts, ALERT_LAYOUT))
    saved_state = _read_saved_state(saved_models, saved_histories)
    if warm_start:
        detector.start_up(processor.logs.read(), *saved_state, warm_start)
    else:
        detector.restore(*saved_state)
    if checkpoint:
        entries = read_stream(source, schemas.ENTRY_SCHEMA, source_format)
        await_all(
            start_monitor(
                entries,
                processor,
                detector,
                Run(checkpoint, interval),
                lateness,
                warm_start,
            )
        )
    else:
        replay_monitor(
            _read(source, schemas.ENTRY_SCHEMA, source_format),
            processor,
            detector,
            after=warm_start,
        )


def heartbeat(queue: Location, now: datetime | None = None) -> None:
    """Signal that all entries before now are enqueued, so a monitor's windows close even when the stream is idle."""
    send_heartbeat(Table(queue, tables.QUEUE_LAYOUT), now)


def grade(incidents: Location, alerts: Location, output: Location) -> None:
    """Evaluate stored alerts against labelled incidents and save a JSON report per test run."""
    save_run_reports(
        _read(incidents, schemas.INCIDENT_SCHEMA),
        _read_table(alerts, ALERT_LAYOUT),
        output,
    )


def backtest(incidents: Location, logs: Location, output: Location) -> None:
    """Replay logs through a new detector in five-second steps and publish its detections and false positives."""
    detector = Detector(output / "detector")
    replay_logs(_read_table(logs, LOG_LAYOUT), detector)
    save_backtest(
        _read(incidents, schemas.INCIDENT_SCHEMA), detector.verdicts.read(), output
    )


def plans() -> None:
    """List the built-in plans."""
    for name, plan_fn in PLANS.items():
        print(f"{name:28}{plan_fn.__doc__}")


def plan(
    name: str,
    data: Location,
    output: Location | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    now: datetime | None = None,
) -> None:
    """Run a built-in plan on exported tables. Print the first rows, or write the full result to a new directory."""
    time_kwargs = {
        key: value
        for key, value in (("start", start), ("end", end), ("now", now))
        if value
    }
    result = PLANS[name](data.spark, data.path, **time_kwargs)
    if output:
        result.write.parquet(output.path)
    else:
        result.show(truncate=False)


JOBS = (
    *(collect, ingest, backfill, expire, compact, nightly),
    *(search, feed, services, stats, alert_stats, viewer, dashboard, follow, show),
    *(
        bootstrap,
        detect,
        explain,
        export,
        hand_over,
        monitor,
        heartbeat,
        grade,
        backtest,
    ),
    *(plans, plan),
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job. A job's options are derived from its function signature."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    for name, parameter in inspect.signature(job).parameters.items():
        if _get_parameter_type(parameter) is Location and options[name] is not None:
            spark = spark or build_session()
            options[name] = Location(spark, options[name])
    job(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logrove", description="Log analytics and anomaly detection on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    arg_types = {
        Location: (str, "PATH"),
        datetime: (datetime.fromisoformat, "TIME"),
        int: (int, "N"),
        str: (str, None),
    }
    for job in JOBS:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            arg_type, metavar = arg_types[_get_parameter_type(parameter)]
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            flag = f"--{name.replace('_', '-')}"
            command.add_argument(
                flag,
                type=arg_type,
                metavar=metavar,
                choices=_CHOICES.get(name),
                **kwargs,
            )
    return parser


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    return (get_args(parameter.annotation) or [parameter.annotation])[0]


def _build_processor(logs: Location, quarantine: Location) -> Processor:
    return Processor(
        Table(logs, LOG_LAYOUT), Table(quarantine, tables.UNDECODABLE_LAYOUT)
    )


def _read(
    location: Location, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    return (
        location.spark.read.format(file_format)
        .schema(schema)
        .load(location.path, **READ_OPTIONS)
    )


def _read_table(location: Location, layout: Layout) -> DataFrame:
    """Read a date-partitioned table, falling back to plain Parquet files with the same schema."""
    table = Table(location, layout)
    return table.read() if table.days() else _read(location, layout.schema)


def _read_saved_state(
    models: Location | None, histories: Location | None
) -> tuple[DataFrame | None, DataFrame | None]:
    return models and _read(models, schemas.SAVED_MODEL_SCHEMA), histories and _read(
        histories, schemas.SAVED_HISTORY_SCHEMA
    )


def _print_json_rows(df: DataFrame) -> None:
    """Print each row as a JSON object, fetching one partition at a time."""
    for (line,) in df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)
