"""Alert persistence, and inference-only alerting for traffic that should be scored but not used for training."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import cached, run_concurrently
from logrove.functions.clock import MINUTE, period_end, add_seconds, collect_utc_dates
from logrove.jobs.ingest import Processor
from logrove.operators.entries import decode_entries, select_decoded_logs
from logrove.operators.features import (
    compute_window_features,
    hash_host_and_message,
    with_minute_window_end,
)
from logrove.operators.scoring import (
    to_alert_rows,
    find_clamped_alerts,
    combine_scores,
    score_features,
)
from logrove.schemas import ALERT_SCHEMA
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings
from logrove.sources.tables import Layout, Table
from logrove.sources.workspace import materialize

log = logging.getLogger(__name__)

_ALERT_KEY = ["service", "detected_at"]


def store_alerts(
    verdicts_df: DataFrame, alerts_table: Table, may_repeat: bool = True
) -> None:
    """Append the alerts in ``verdicts_df``, which should be cached or materialized. ``may_repeat`` skips existing ones."""
    run_concurrently(
        verdicts_df.sparkSession,
        lambda: alerts_table.append(to_alert_rows(verdicts_df), skip_stored=may_repeat),
        lambda: _report_clamped_counts(verdicts_df, alerts_table),
    )


def score_and_store_alerts(
    features_df: DataFrame,
    models_df: DataFrame,
    alerts_table: Table,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    may_repeat: bool = True,
) -> None:
    """Score feature vectors and store high-confidence anomalies, by default skipping existing (service, time) keys."""
    with cached(
        combine_scores(score_features(features_df, models_df), settings).filter(
            "alerted"
        )
    ) as verdicts_df:
        store_alerts(verdicts_df, alerts_table, may_repeat)


def rescore_backfill(
    entries_df: DataFrame,
    processor: Processor,
    models_df: DataFrame,
    alerts_table: Table,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load late-arriving entries, rescore the affected minutes using all their logs, and update the stored alerts.

    Returns each affected minute that has or had an alert, with the load's ``added_logs``, the old and new raw scores
    and an ``outcome``: ``raised``, ``withdrawn`` or ``revised``. Only date partitions whose alerts change are
    rewritten, so rerunning a completed load changes nothing and rerunning an interrupted load completes it.
    """
    with cached(decode_entries(entries_df)) as decoded_df:
        processor.store(decoded_df)
        minutes_df = select_decoded_logs(decoded_df).groupBy(
            "service", period_end("timestamp", MINUTE).alias("detected_at")
        )
        minutes_df = materialize(
            minutes_df.agg(F.count("*").alias("added_logs")), "backfilled-minutes"
        )
    log_dates, alert_dates = minutes_df.agg(
        collect_utc_dates(add_seconds("detected_at", -MINUTE)),
        collect_utc_dates("detected_at"),
    ).first()

    logs_df = with_minute_window_end(
        hash_host_and_message(processor.logs.read_days(log_dates))
    )
    affected_logs_df = logs_df.join(
        minutes_df.withColumnRenamed("detected_at", "window_end"),
        ["service", "window_end"],
        "left_semi",
    )
    verdicts_df = materialize(
        combine_scores(
            score_features(compute_window_features(affected_logs_df), models_df),
            settings,
        ),
        "verdicts",
    )

    alerts_table.recover()
    existing_df = alerts_table.read_days(alert_dates).select(ALERT_SCHEMA.names)
    rescored_df = to_alert_rows(verdicts_df)
    old_df, new_df = (
        df.select(*_ALERT_KEY, F.struct("*").alias(name))
        for name, df in (("old", existing_df), ("new", rescored_df))
    )
    comparison_df = minutes_df.join(old_df, _ALERT_KEY, "left").join(
        new_df, _ALERT_KEY, "left"
    )
    comparison_df = materialize(
        comparison_df.filter("old IS NOT NULL OR new IS NOT NULL"), "rescored-alerts"
    )
    changed_df = comparison_df.filter("old IS DISTINCT FROM new")
    if changed_dates := changed_df.agg(collect_utc_dates("detected_at")).first()[0]:
        _report_clamped_counts(verdicts_df, alerts_table)
        files = alerts_table.files_of(changed_dates)
        unchanged_df = (
            alerts_table.read_files(files)
            .join(changed_df, _ALERT_KEY, "left_anti")
            .select(ALERT_SCHEMA.names)
        )
        alerts_table.replace(
            files,
            unchanged_df.unionByName(
                rescored_df.join(changed_df, _ALERT_KEY, "left_semi")
            ),
        )
    return comparison_df.selectExpr(
        *_ALERT_KEY,
        "CASE WHEN old IS NULL THEN 'raised' WHEN new IS NULL THEN 'withdrawn' ELSE 'revised' END AS outcome",
        "added_logs",
        "old.raw_score AS old_raw_score",
        "new.raw_score AS new_raw_score",
    )


def _report_clamped_counts(verdicts_df: DataFrame, alerts_table: Table) -> None:
    clamped_df = find_clamped_alerts(verdicts_df)
    if count := clamped_df.count():
        true_counts_table = Table(
            alerts_table.location / "_clamped",
            Layout(clamped_df.schema, key=tuple(clamped_df.columns)),
        )
        true_counts_table.append(clamped_df, skip_stored=True)
        log.warning(
            "%d alerts have counts beyond 32 bits, listed in %s",
            count,
            true_counts_table.location.path,
        )
