"""The anomaly detector and its persistent state."""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import cached, run_concurrently
from logrove.functions.clock import DAY, MICROS_PER_SECOND, to_utc, timestamp_literal
from logrove.jobs.alerting import store_alerts
from logrove.jobs.reports import publish_all, report_problems, write_notices
from logrove.operators import cycles, saved_state
from logrove.operators.features import bootstrap_features, with_minute_window_end
from logrove.operators.history import (
    explode_history_keys,
    rolling_history,
    build_training_sets,
)
from logrove.operators.ranking import first_per_group, top_per_group
from logrove.operators.refits import build_refit_training_sets
from logrove.operators.scoring import MODEL_KEY, format_alerts
from logrove.operators.time_ranges import filter_time_range
from logrove.operators.training import fit_and_score, fit_forests
from logrove.schemas import (
    FEATURES,
    FIT_SCHEMA,
    GLOBAL_HOUR,
    HISTORY_SCHEMA,
    MODEL_SCHEMA,
    STARTUP_SCHEMA,
    VERDICT_SCHEMA,
)
from logrove.settings import DEFAULT_SETTINGS, DetectorSettings
from logrove.sources.journal import BATCH_COLUMN, EPOCH_LENGTH, Journal
from logrove.sources.location import Location
from logrove.sources.tables import ALERT_LAYOUT, Table

_TASK_VECTORS = 200_000

# Starting an epoch shuffles and copies every current forest, a cost that takes several steps to amortize.
_MIN_MODEL_EPOCH = 4

_COUNTER_COLUMNS = (
    "window_end",
    "position",
    "season_position",
    "cycle",
    "history_points",
)
_SERVED_COUNTER_COLUMNS = tuple(
    f"served.{name}.list.element" for name in ("ends", "cycles", "history_points")
)


def _get_latest_models(versions: DataFrame) -> DataFrame:
    return first_per_group(
        versions.filter("forest.recipe IS NULL"),
        MODEL_KEY,
        [F.desc(BATCH_COLUMN), F.desc("fit_cycle")],
    )


class Detector:
    """Models each service's normal traffic and raises alerts on anomalies.

    All state is persisted in the ``state`` directory, in three journals: ``history``, ``models`` and
    ``verdicts``. Each update appends one numbered step to them, so a new ``Detector`` on the same
    directory resumes exactly where the previous one stopped. Concurrent writers are not supported.

    Every model version is saved and can be used for scoring or exported. Versions superseded within the
    step that created them are saved in the archived format of ``logrove.functions.forest``.
    """

    def __init__(
        self,
        state: Location,
        alerts: Table | None = None,
        settings: DetectorSettings = DEFAULT_SETTINGS,
        epoch_length: int = EPOCH_LENGTH,
        notice_compression: str | None = None,
    ) -> None:
        self.state = state
        self.settings = settings
        self._notice_compression = notice_compression
        self.alerts = alerts or Table(state / "alerts", ALERT_LAYOUT)
        trim_history = partial(cycles.trim_history, settings=settings)
        self.history = Journal(
            state / "history",
            HISTORY_SCHEMA,
            trim_history,
            epoch_length,
            counters=_COUNTER_COLUMNS,
        )
        self.models = Journal(
            state / "models",
            MODEL_SCHEMA,
            _get_latest_models,
            epoch_length,
            _MIN_MODEL_EPOCH,
        )
        # A view of the same files that includes the scores the detection loop stores with each fitted model.
        self._fits = replace(
            self.models, schema=FIT_SCHEMA, counters=_SERVED_COUNTER_COLUMNS
        )
        self.verdicts = Journal(
            state / "verdicts",
            VERDICT_SCHEMA,
            None,
            epoch_length,
            counters=_COUNTER_COLUMNS,
        )
        self._open_step = state / "open_step"
        # Fresh state with a non-empty alerts table may mean that the same traffic is being reprocessed.
        self._is_rerun = (
            self.verdicts.last_batch() < 0 and not self.alerts.location.is_empty()
        )

    def restore(
        self,
        saved_models: DataFrame | None = None,
        saved_histories: DataFrame | None = None,
    ) -> None:
        """Initialize the state from a previous detector's export, reporting unreadable records.

        Only the first step is ever written, so existing state is left unchanged.
        """
        actions = []
        if saved_models is not None and self.models.last_batch() < 0:
            unreadable_df = saved_state.unreadable_models(saved_models)
            actions.append(
                partial(
                    report_problems, unreadable_df, self.state / "unreadable_models"
                )
            )
            actions.append(
                partial(self.models.write, saved_state.import_models(saved_models), 0)
            )
        if saved_histories is not None and self.history.last_batch() < 0:
            unreadable_df = saved_state.unreadable_histories(saved_histories)
            actions.append(
                partial(
                    report_problems, unreadable_df, self.state / "unreadable_histories"
                )
            )
            actions.append(
                partial(
                    self.history.write, saved_state.import_histories(saved_histories), 0
                )
            )
        run_concurrently(self.state.spark, *actions)

    def bootstrap(self, logs_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Train on the last day of logs for services without a global model, and return the new models."""
        now, step = to_utc(now), self._next_step()
        trained_services_df = (
            self.models.changes()
            .filter(F.col("hour_of_day") == GLOBAL_HOUR)
            .select("service")
        )
        features_df = bootstrap_features(
            logs_df, now, self.settings.bootstrap_hours
        ).join(trained_services_df, "service", "left_anti")
        self.history.write(
            cycles.index_training_vectors(features_df, self.history.changes()), step
        )

        history_df = self.history.changes().join(
            trained_services_df, "service", "left_anti"
        )
        services_to_train_df = history_df.filter("window_end IS NOT NULL").select(
            "service"
        )
        keyed_history_df = explode_history_keys(
            history_df.join(services_to_train_df.distinct(), "service", "left_semi")
        )
        return self._store_models(
            self._fit_at(keyed_history_df.filter("hour_of_day IS NOT NULL"), now), step
        )

    def start_up(
        self,
        logs_df: DataFrame,
        saved_models: DataFrame | None = None,
        saved_histories: DataFrame | None = None,
        now: datetime | None = None,
    ) -> DataFrame:
        """Run ``restore`` and ``bootstrap`` on the first startup only, and return that startup's ``overview``."""
        startup_journal = Journal(self.state / "start_up", STARTUP_SCHEMA)
        if startup_journal.last_batch() < 0:
            self.restore(saved_models, saved_histories)
            self.bootstrap(logs_df, now)
            # Only models fitted here have a mean score, including those from an interrupted startup.
            startup_journal.write(
                self.overview(self.models.read().filter("mean_score IS NOT NULL")), 0
            )
        return startup_journal.read()

    def refit(self, logs_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Retrain every model that has enough data in the last day of logs, and return the new models."""
        now = to_utc(now)
        features_df = bootstrap_features(logs_df, now, self.settings.bootstrap_hours)
        return self.add_models(self._fit_at(explode_history_keys(features_df), now))

    def add_models(self, models_df: DataFrame) -> DataFrame:
        """Upsert models by service and hour, and return them as stored."""
        return self._store_models(models_df, self._next_step())

    def extend_history(self, features_df: DataFrame) -> None:
        """Append the latest unprocessed feature vectors to the global histories without scoring them."""
        step = self._next_step()
        latest_df = rolling_history(features_df, self.settings).withColumn(
            "hour_of_day", F.lit(None).cast("int")
        )
        self.history.write(
            cycles.index_training_vectors(latest_df, self.history.changes()), step
        )

    def detect(self, features_df: DataFrame) -> DataFrame:
        """Run one cycle per new feature vector (store, refit if due, score and alert) and return the verdicts.

        Pass only completed windows. Each service's cycles only move forward in time, so a vector that is not
        newer than the service's latest one is treated as already processed.
        """
        if self._open_step.exists():
            self._finish(int(self._open_step.read_text()), may_repeat=True)
        step = self._next_step()
        self._open_step.write_text(str(step))
        history_df = self.history.changes()
        with cached(
            cycles.filter_new_vectors(
                features_df.select("service", "window_end", *FEATURES), history_df
            )
        ) as new_features_df:
            self.history.write(
                cycles.assign_cycles(
                    new_features_df, history_df, self.models.changes(), self.settings
                ),
                step,
            )
        return self._finish(step, may_repeat=self._is_rerun)

    def unseen_logs(self, logs_df: DataFrame) -> DataFrame:
        """Return logs for the minutes ``detect`` would still accept, from one day before the latest stored window."""
        history_df = self.history.changes()
        (latest_seconds,) = history_df.agg(
            F.unix_seconds(F.date_trunc("minute", F.max("window_end")))
        ).first()
        if latest_seconds is None:
            return logs_df
        recent_logs_df = filter_time_range(
            logs_df, "timestamp", (latest_seconds - DAY) * MICROS_PER_SECOND, None
        )
        return cycles.filter_new_vectors(
            with_minute_window_end(recent_logs_df), history_df
        ).drop("window_end")

    def rolling_history(self) -> DataFrame:
        """Return each service's stored global history, ranked by ``recency`` (1 is the latest vector)."""
        return self._newest(self.history.changes()).select(
            "service", "recency", "window_end", *FEATURES
        )

    def export(
        self, output_dir: Location, now: datetime | None = None
    ) -> list[DataFrame]:
        """Publish the current models and histories in the format ``restore`` accepts, and return both tables."""
        return self._publish_saves(
            self.rolling_history().withColumn(
                "saved_at", timestamp_literal(to_utc(now))
            ),
            output_dir,
        )

    def hand_over(self, output_dir: Location) -> list[DataFrame]:
        """Like ``export``, but each history is exactly its global model's training data, dated at the training time."""
        training_times_df = (
            self.models.read()
            .filter(F.col("hour_of_day") == GLOBAL_HOUR)
            .selectExpr("service", "trained_at AS saved_at")
        )
        training_history_df = (
            self.history.changes()
            .join(training_times_df, "service")
            .filter("window_end IS NULL OR window_end <= saved_at")
        )
        return self._publish_saves(self._newest(training_history_df), output_dir)

    def overview(self, bootstrapped_df: DataFrame) -> DataFrame:
        """Summarize the source of each known service's global model, given the models returned by ``bootstrap``."""
        is_global = f"hour_of_day = {GLOBAL_HOUR}"
        input_dfs = (
            self.history.changes().select("service", "position"),
            self.models.read().select("service", "hour_of_day", "trained_at"),
            bootstrapped_df.filter(is_global).selectExpr("service", "true AS is_new"),
        )
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs)
            .groupBy("service")
            .agg(
                F.expr(
                    f"if(any(is_new), 'bootstrap', if(any({is_global}), 'saved', 'waiting')) AS source"
                ),
                F.expr("coalesce(max(position), 0) AS history_points"),
                F.expr(
                    f"max(trained_at) FILTER (WHERE {is_global}) AS global_trained_at"
                ),
                F.expr(f"int(count_if(NOT {is_global})) AS seasonal_hours"),
            )
        )

    def _newest(self, history_df: DataFrame) -> DataFrame:
        return top_per_group(
            history_df,
            ["service"],
            [F.desc("position")],
            self.settings.history_size,
            "recency",
        )

    def _publish_saves(
        self, history_df: DataFrame, output_dir: Location
    ) -> list[DataFrame]:
        exports = {
            "saved_models": saved_state.export_models(self.models.read()),
            "saved_histories": saved_state.export_histories(history_df),
        }
        return list(publish_all(exports, output_dir).values())

    def _next_step(self) -> int:
        if self._open_step.exists():
            raise RuntimeError(
                f"{self.state.path} has an interrupted detection step: run detect again first"
            )
        return (
            max(
                journal.last_batch()
                for journal in (self.history, self.models, self.verdicts)
            )
            + 1
        )

    def _finish(self, step: int, may_repeat: bool) -> DataFrame:
        """Refit, score and alert for a step. Outputs derive from its stored vectors, so an interrupted step can be rerun."""
        cycles_df = self.history.batch(step)
        num_vectors, num_refits = cycles_df.selectExpr(
            "count(*)", "count_if(global_fit = cycle)"
        ).first()
        num_tasks = num_vectors // _TASK_VECTORS
        if num_refits:
            training_sets_df = build_refit_training_sets(
                cycles_df, self.history.changes(before=step), self.settings, num_tasks
            )
            self._fits.write(fit_and_score(training_sets_df, self.settings), step)
        fits_df = self._fits.batch(step)
        previous_models_df = self.models.read(before=step)
        self.verdicts.write(
            cycles.score_cycles(
                cycles_df, fits_df, previous_models_df, self.settings, num_tasks
            ),
            step,
        )
        verdicts_df = self.verdicts.batch(step)
        notices_dir = self.state / "notices"
        run_concurrently(
            self.state.spark,
            lambda: store_alerts(verdicts_df, self.alerts, may_repeat),
            lambda: write_notices(
                format_alerts(verdicts_df),
                notices_dir,
                may_repeat,
                self._notice_compression,
            ),
        )
        self._open_step.move_to(
            (self.state / "finished_steps").make_folder() / str(step)
        )
        return verdicts_df

    def _fit_at(self, keyed_history_df: DataFrame, now: datetime) -> DataFrame:
        training_sets_df = build_training_sets(
            keyed_history_df, self.settings
        ).withColumn("trained_at", timestamp_literal(now))
        return fit_forests(training_sets_df, self.settings)

    def _store_models(self, models_df: DataFrame, step: int) -> DataFrame:
        self.models.write(models_df, step)
        return self.models.batch(step)
