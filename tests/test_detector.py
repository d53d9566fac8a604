"""Compare the distributed detector with a sequential reference implementation."""

import random
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from logrove import schemas
from logrove.jobs.detector import Detector
from logrove.operators import refits, training
from logrove.operators.features import (
    bootstrap_features,
    minute_features,
    sliding_features,
)
from logrove.operators.saved_state import (
    filter_unsaved_vectors,
    get_latest_valid_histories,
    export_models,
)
from logrove.settings import DetectorSettings
from logrove.sources.journal import Journal
from logrove.sources.tables import Table
from tests import naive
from tests.support import assert_same_rows, time_at, make_df, make_log, records, values

SMALL_SETTINGS = DetectorSettings(
    min_points=5,
    history_size=70,
    seasonal_history_size=9,
    refit_every=12,
    global_trees=6,
    seasonal_trees=4,
)
VECTOR_SCHEMA = schemas.struct(
    service=schemas.STRING, window_end=schemas.TIMESTAMP, **schemas.FEATURE_TYPES
)


@pytest.fixture(scope="module")
def vectors():
    """Return feature vectors for busy, sparse, constant and new services, active a few hours a day for three days."""
    rng, rows = random.Random(5), []
    minutes = [day * 1440 + minute for day in range(3) for minute in range(1380, 1560)]
    for service, count in {"busy": 330, "": 61, "constant": 30, "newcomer": 4}.items():
        for minute in rng.sample(minutes, count):
            vector = [
                1 if service == "constant" else rng.choice([0, 1, 1, 2, 2, 3, 30])
                for _ in schemas.FEATURES
            ]
            rows.append(
                {
                    "service": service,
                    "window_end": time_at(minutes=minute),
                    **dict(zip(schemas.FEATURES, vector)),
                }
            )
    return sorted(rows, key=lambda row: row["window_end"])


def assert_matches_reference_loop(detector, rows, **initial_state):
    """Assert that the detector's verdicts and alerts match the sequential reference loop.

    The loop reuses the detector's models, after checking that each was fitted on the expected vectors.
    """
    versions = detector.models.all_versions().filter("fit_cycle > 0")
    mean_scores = {
        row[:3]: row[3]
        for row in values(
            versions, "service", "hour_of_day", "trained_at", "mean_score"
        )
    }
    fit_cycles = {
        row[:2]: row[2]
        for row in values(versions, "service", "trained_at", "fit_cycle")
    }
    stored_models = {
        (
            model["service"],
            model["hour_of_day"],
            fit_cycles[model["service"], model["trained_at"]],
        ): model
        for model in records(export_models(versions))
    }

    def pop_and_verify_model(key, cycle, training_vectors, contamination):
        model = stored_models.pop((*key, cycle))
        scores = [naive.score(model, vector) for vector in training_vectors]
        assert (model["n_points"], model["contamination"]) == (
            len(scores),
            contamination,
        )
        assert model["score_offset"] == pytest.approx(
            np.quantile(scores, contamination), abs=1e-12
        )
        assert mean_scores[(*key, model["trained_at"])] == pytest.approx(
            np.mean(scores), abs=1e-12
        )
        return model

    expected = naive.run_detector_loop(
        rows, detector.settings, pop_and_verify_model, **initial_state
    )
    assert not stored_models
    assert_same_rows(detector.verdicts.read().select(*expected[0]), expected)
    expected_alerts = sorted(
        (row["service"], row["window_end"]) for row in expected if row["alerted"]
    )
    assert (
        expected_alerts
        and sorted(values(detector.alerts.read(), "service", "detected_at"))
        == expected_alerts
    )
    assert detector.state.spark.read.text(
        (detector.state / "notices").path
    ).count() == len(expected_alerts)


def test_single_replay_matches_reference(spark, folder, vectors):
    detector = Detector(folder, settings=SMALL_SETTINGS)
    detector.detect(make_df(spark, vectors, VECTOR_SCHEMA))
    assert_matches_reference_loop(detector, vectors)


def test_incremental_runs_with_restarts_and_duplicates_match_single_run(
    spark, folder, vectors
):
    expected = Detector(folder / "whole", settings=SMALL_SETTINGS).detect(
        make_df(spark, vectors[::-1], VECTOR_SCHEMA).repartition(7)
    )
    for end in (3, 140, 140, 290, 300, len(vectors)):
        detector = Detector(folder / "pieces", settings=SMALL_SETTINGS, epoch_length=2)
        detector.detect(make_df(spark, vectors[:end], VECTOR_SCHEMA))
    sort_cols = ["service", "window_end"]
    assert records(detector.verdicts.read().orderBy(sort_cols)) == records(
        expected.orderBy(sort_cols)
    )
    assert detector.history.read().filter("service = 'busy'").count() < 70 + 3 * 9


@pytest.mark.parametrize(
    "failing", ["history", "models", "verdicts", "alerts", "notices"]
)
def test_next_run_recovers_from_any_failed_write(
    spark, folder, vectors, monkeypatch, failing
):
    def inject_failure(method):
        def wrapper(target, *args, **kwargs):
            if target.location.name == failing:
                raise OSError("disk full")
            return method(target, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Journal, "write", inject_failure(Journal.write))
        patch.setattr(Table, "append", inject_failure(Table.append))
        Detector(folder, settings=SMALL_SETTINGS).detect(
            make_df(spark, vectors[:100], VECTOR_SCHEMA)
        )
    detector = Detector(folder, settings=SMALL_SETTINGS)
    with pytest.raises(RuntimeError, match="interrupted"):
        detector.extend_history(make_df(spark, vectors, VECTOR_SCHEMA))
    detector.detect(make_df(spark, vectors[:150], VECTOR_SCHEMA))
    assert_matches_reference_loop(detector, vectors[:150])


def test_task_retries_during_fitting_do_not_change_results(
    spark, folder, vectors, monkeypatch
):
    fit_batches = training.fit_batches

    def flaky_fit_batches(batches):
        for batch in fit_batches(batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    baseline = Detector(folder / "calm", settings=SMALL_SETTINGS)
    retried = Detector(folder / "troubled", settings=SMALL_SETTINGS)
    baseline.detect(make_df(spark, vectors, VECTOR_SCHEMA))
    monkeypatch.setattr(training, "fit_batches", flaky_fit_batches)
    retried.detect(make_df(spark, vectors, VECTOR_SCHEMA))
    assert_same_rows(retried.models.all_versions(), baseline.models.all_versions())
    assert_same_rows(retried.verdicts.read(), baseline.verdicts.read())


def test_resumes_from_saved_state(spark, folder, vectors):
    rng = random.Random(1)
    past_vectors = [naive.to_feature_vector(row) for row in vectors[:80]]
    histories = {
        ("busy", -1): past_vectors,
        ("", -1): past_vectors[:2],
        ("newcomer", -1): past_vectors[:9],
    }
    models = {
        key: naive.fit_forest(past_vectors, 3, 0.05, rng) | {"trained_at": time_at()}
        for key in [("busy", -1), ("busy", 1), ("", 23)]
    }
    saved_models = [
        {"model_id": 1, "service": service, "hour_of_day": hour, **model}
        for (service, hour), model in models.items()
    ]
    for model in saved_models:
        for node in (
            node for nodes in model["trees"] for node in nodes if node["feature"] < 0
        ):
            node.update(threshold=0.0, left_node=-1, right_node=-1)
    saved_histories = [
        {
            "save_id": 1,
            "service": key[0],
            "saved_at": time_at(),
            "vectors_json": str(history),
        }
        for key, history in histories.items()
    ]

    detector = Detector(folder, settings=SMALL_SETTINGS)
    detector.restore(
        make_df(spark, saved_models, schemas.SAVED_MODEL_SCHEMA),
        make_df(spark, saved_histories, schemas.SAVED_HISTORY_SCHEMA),
    )
    detector.detect(make_df(spark, vectors, VECTOR_SCHEMA))
    assert_matches_reference_loop(detector, vectors, histories=histories, models=models)


def test_bootstrap_is_idempotent_and_detection_resumes_from_it(spark, folder, vectors):
    active_minutes = {"busy": range(40, 75), "": range(3)}
    rows = [
        make_log(time_at(minutes=m), service, "ERROR")
        for service, minutes in active_minutes.items()
        for m in minutes
        for _ in range(1 + m % 3)
    ]
    logs = make_df(spark, rows, schemas.LOG_SCHEMA)
    now = time_at(hours=2)
    detector = Detector(folder, settings=SMALL_SETTINGS)
    fitted_models = detector.bootstrap(logs, now)
    training_sizes = sorted(values(fitted_models, "service", "hour_of_day", "n_points"))
    assert training_sizes == [("busy", -1, 35), ("busy", 0, 20), ("busy", 1, 15)]

    restarted = Detector(folder, settings=SMALL_SETTINGS)
    overview = restarted.overview(restarted.bootstrap(logs, now + timedelta(minutes=1)))
    assert sorted(
        values(overview, "service", "source", "history_points", "global_trained_at")
    ) == [
        ("", "waiting", 3, None),
        ("busy", "saved", 35, now),
    ]

    histories = {}
    for row in records(bootstrap_features(logs, now).orderBy("window_end")):
        for hour in (-1, row["hour_of_day"]):
            histories.setdefault((row["service"], hour), []).append(
                naive.to_feature_vector(row)
            )
    models = {
        (model["service"], model["hour_of_day"]): model
        for model in records(export_models(fitted_models))
    }
    restarted.detect(make_df(spark, vectors, VECTOR_SCHEMA))
    assert_matches_reference_loop(
        restarted, vectors, histories=histories, models=models
    )


def test_extend_history_is_idempotent(spark, folder, vectors):
    detector = Detector(folder, settings=SMALL_SETTINGS)
    for _ in range(2):
        detector.extend_history(make_df(spark, vectors, VECTOR_SCHEMA))
    counts = detector.history.changes().groupBy("service").count()
    assert dict(values(counts, "service", "count")) == {
        "busy": 70,
        "": 61,
        "constant": 30,
        "newcomer": 4,
    }


def test_export_and_restore_round_trip_models_and_histories(spark, folder, vectors):
    original = Detector(folder / "first", settings=SMALL_SETTINGS)
    restored = Detector(folder / "second", settings=SMALL_SETTINGS)
    original.detect(
        make_df(spark, vectors, VECTOR_SCHEMA).withColumn(
            "error_ratio", F.col("error_ratio") / 7e5
        )
    )
    restored.restore(*original.export(folder / "export"))

    def collect_state(detector):
        models = (
            detector.models.read()
            .drop("fit_cycle", "mean_score")
            .orderBy("service", "hour_of_day")
        )
        return records(models), records(
            detector.rolling_history().drop("window_end").orderBy("service", "recency")
        )

    assert collect_state(restored) == collect_state(original)


def test_export_timestamp_covers_all_vectors_so_merge_adds_no_duplicates(
    spark, folder, vectors
):
    detector = Detector(folder / "first", settings=SMALL_SETTINGS)
    vectors_df = make_df(spark, vectors, VECTOR_SCHEMA)
    detector.extend_history(vectors_df)
    _, histories = detector.export(folder / "export", now=time_at(days=2))
    assert filter_unsaved_vectors(
        vectors_df, get_latest_valid_histories(histories)
    ).isEmpty()


def test_hand_over_exports_exact_training_set_of_each_global_model(
    spark, folder, vectors
):
    detector = Detector(folder / "first", settings=SMALL_SETTINGS, epoch_length=1)
    for rows in (vectors[:-1], vectors[-1:]):
        detector.detect(make_df(spark, rows, VECTOR_SCHEMA))
    saved_histories = {
        row["service"]: row
        for row in records(
            get_latest_valid_histories(detector.hand_over(folder / "export")[1])
        )
    }
    assert saved_histories.keys() == {"busy", "", "constant"}
    for service, history in saved_histories.items():
        service_rows = [row for row in vectors if row["service"] == service]
        training_rows = service_rows[
            : len(service_rows)
            // SMALL_SETTINGS.refit_every
            * SMALL_SETTINGS.refit_every
        ][-SMALL_SETTINGS.history_size :]
        assert history["vectors"] == [
            list(naive.to_feature_vector(row)) for row in training_rows
        ]
        assert history["saved_at"] == training_rows[-1]["window_end"]


def test_second_start_up_skips_reading_logs_and_fitting(spark, folder):
    logs = make_df(
        spark,
        [make_log(time_at(minutes=minute)) for minute in range(30)],
        schemas.LOG_SCHEMA,
    )
    first_overview = records(Detector(folder).start_up(logs, now=time_at(hours=1)))
    last_batch = Detector(folder).models.last_batch()
    assert [row["source"] for row in first_overview] == ["bootstrap"]
    assert (
        records(Detector(folder).start_up(None, now=time_at(hours=2))) == first_overview
    )
    assert Detector(folder).models.last_batch() == last_batch


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="min_points"):
        DetectorSettings(min_points=100)


# (logs per minute, error ratio, warning ratio) at minute m of a ten-minute fault.
FAULTS = {
    "error_surge": lambda m: (70, min(0.3 + 0.25 * m, 0.8), 0.1),
    "near_silence": lambda m: (2, 0.05, 0.15),
    "half_failing": lambda m: (60, 0.5, 0.3),
    "flood": lambda m: (600, 0.05, 0.2),
    "slow_decay": lambda m: (60, 0.04 * (m + 1), 0.2),
    "chain_failure": lambda m: (90, 0.7, 0.2),
}


def test_replay_stores_full_trees_only_for_latest_models(spark, folder, vectors):
    detector = Detector(folder, settings=SMALL_SETTINGS)
    detector.detect(make_df(spark, vectors, VECTOR_SCHEMA))
    versions = detector.models.all_versions()
    key_cols = ["service", "hour_of_day", "fit_cycle"]
    latest_versions = versions.groupBy(key_cols[:2]).agg(
        F.max("fit_cycle").alias("fit_cycle")
    )
    assert versions.count() > 2 * latest_versions.count()
    assert_same_rows(
        versions.filter("forest.thresholds IS NOT NULL").select(key_cols),
        latest_versions,
    )
    assert_same_rows(detector.models.read().select(key_cols), latest_versions)


def test_replay_split_into_many_chunks_and_tasks_matches_reference(
    spark, folder, vectors, monkeypatch
):
    monkeypatch.setattr(refits, "_FITS_PER_STRETCH", 2)
    monkeypatch.setattr(refits, "_BLOCK_SIZE", 7)
    monkeypatch.setattr("logrove.jobs.detector._TASK_VECTORS", 50)
    detector = Detector(folder, settings=SMALL_SETTINGS)
    assert len(detector.detect(make_df(spark, vectors, VECTOR_SCHEMA)).inputFiles()) > 4
    assert_matches_reference_loop(detector, vectors)


def test_evenly_spaced_timestamps_and_counters_compress_below_one_byte_per_value(
    spark, folder, tmp_path
):
    feature_exprs = (f"id % 5 AS {name}" for name in schemas.FEATURES)
    vectors_df = spark.range(6000).selectExpr(
        "'api' AS service", "timestamp_seconds(id * 5) AS window_end", *feature_exprs
    )
    Detector(
        folder, settings=DetectorSettings(global_trees=2, seasonal_trees=2)
    ).detect(vectors_df)
    for journal, column in [
        ("history", "window_end"),
        ("history", "cycle"),
        ("verdicts", "cycle"),
    ]:
        footers = [
            pq.read_metadata(file)
            for file in (tmp_path / journal).rglob("part-*.parquet")
        ]
        row_groups = [
            group for footer in footers for group in footer.to_dict()["row_groups"]
        ]
        chunks = [
            chunk
            for group in row_groups
            for chunk in group["columns"]
            if chunk["path_in_schema"] == column
        ]
        assert 0 < sum(chunk["total_compressed_size"] for chunk in chunks) < 6000
