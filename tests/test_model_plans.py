"""Tests for randomized plans: check deterministic output against SQL and the rest against reference forests."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter

import pytest

from logrove.operators.features import bootstrap_features
from logrove.plans import models, streams
from logrove.plans.moments import NOW
from logrove.plans.plain_sql import load_sql
from logrove.schemas import FEATURES
from logrove.settings import DEFAULT_SETTINGS
from logrove.sources.dataset import load
from tests import naive
from tests.support import assert_same_rows, records, run_sql

DETERMINISTIC_COLUMNS = [
    "service",
    "window_end",
    "cycle",
    "history_points",
    "global_trained_at",
    "seasonal_trained_at",
]


def collect_training_histories(data_dir, plan_name, seasonal):
    histories = defaultdict(list)
    for row in run_sql(data_dir, load_sql(plan_name)):
        histories[row["service"], row["hour_of_day"] if seasonal else -1].append(
            naive.to_feature_vector(row)
        )
    return histories


def assert_fitted_on(result_df, histories, global_histories):
    fitted_models = {
        (row["service"], row["hour_of_day"]): row for row in records(result_df)
    }
    assert fitted_models and fitted_models.keys() == {
        key for key, vectors in histories.items() if len(vectors) >= 20
    }
    rng, n_within_tolerance = random.Random(0), 0
    for (service, hour), row in fitted_models.items():
        vectors, n_trees = histories[service, hour], 150 if hour == -1 else 100
        contamination = naive.estimate_contamination(global_histories[service, -1])
        fit_params = (
            row["n_points"],
            row["sample_size"],
            row["n_trees"],
            row["contamination"],
        )
        assert fit_params == (
            len(vectors),
            min(256, len(vectors)),
            n_trees,
            contamination,
        )
        reference = naive.fit_forest(vectors, n_trees, contamination, rng)
        mean_diff, offset_diff = (
            abs(row[name] - reference[name]) for name in ("mean_score", "score_offset")
        )
        n_within_tolerance += mean_diff <= 0.02 and offset_diff <= 0.04
    assert n_within_tolerance >= 0.95 * len(fitted_models)


def test_global_models_match_reference(spark, small_data_dir):
    histories = collect_training_histories(
        small_data_dir, "rolling_history", seasonal=False
    )
    assert_fitted_on(
        models.fit_global_models(spark, small_data_dir), histories, histories
    )


def test_seasonal_models_match_reference(spark, small_data_dir):
    assert_fitted_on(
        models.fit_seasonal_models(spark, small_data_dir),
        collect_training_histories(small_data_dir, "seasonal_history", seasonal=True),
        collect_training_histories(small_data_dir, "rolling_history", seasonal=False),
    )


def test_bootstrapped_models_match_reference(spark, awkward_dir):
    histories = collect_training_histories(
        awkward_dir, "bootstrap_features", seasonal=False
    )
    histories |= collect_training_histories(
        awkward_dir, "bootstrap_features", seasonal=True
    )
    assert_fitted_on(
        models.bootstrap_detector(spark, awkward_dir), histories, histories
    )


def test_refresh_model_store_upserts_models(spark, awkward_dir):
    result_df = models.refresh_model_store(spark, awkward_dir)
    saved_models = run_sql(awkward_dir, load_sql("current_models"))
    expected = {
        (row["service"], row["hour_of_day"]): row
        | {"outcome": "kept", "n_trees": len(row["trees"])}
        for row in saved_models
    }
    for row in records(models.bootstrap_detector(spark, awkward_dir)):
        key = row["service"], row["hour_of_day"]
        assert row["trained_at"] == NOW.replace(tzinfo=None)
        expected[key] = row | {"outcome": "replaced" if key in expected else "added"}
    assert {row["outcome"] for row in expected.values()} == {
        "replaced",
        "added",
        "kept",
    }
    assert_same_rows(
        result_df,
        [{name: row[name] for name in result_df.columns} for row in expected.values()],
    )


def test_export_includes_all_histories_and_models_for_those_with_enough_points(
    spark, small_data_dir
):
    closed_windows = run_sql(
        small_data_dir,
        load_sql("minute_features") + " WHERE window_end <= '2025-06-12 12:30:00'",
    )
    expected = [
        {
            "service": service,
            "n_vectors": count,
            "n_trees": 150 if count >= 20 else None,
        }
        for service, count in Counter(row["service"] for row in closed_windows).items()
    ]
    assert_same_rows(
        models.export_detector_state(spark, small_data_dir).select(*expected[0]),
        expected,
    )


def assert_close_to_reference_replay(result_df, vectors, **initial_state):
    rng = random.Random(0)

    def fit_model(key, cycle, history, contamination):
        return naive.fit_forest(
            history, 150 if key[1] == -1 else 100, contamination, rng
        )

    actual = sorted(records(result_df), key=itemgetter("service", "window_end"))
    expected = sorted(
        naive.run_detector_loop(vectors, DEFAULT_SETTINGS, fit_model, **initial_state),
        key=itemgetter("service", "window_end"),
    )
    exact_columns = [
        name for name in DETERMINISTIC_COLUMNS if name in result_df.columns
    ]
    assert [[row[name] for name in exact_columns] for row in actual] == [
        [row[name] for name in exact_columns] for row in expected
    ]
    score_diffs = sorted(
        abs(row["raw_score"] - expected_row["raw_score"])
        for row, expected_row in zip(actual, expected)
    )
    assert (
        score_diffs[len(score_diffs) * 95 // 100] <= 0.04
        and score_diffs[len(score_diffs) * 99 // 100] <= 0.06
    )


def test_warm_start_matches_reference_replay_from_saved_and_bootstrapped_state(
    spark, small_data_dir
):
    start = datetime(2025, 6, 11, 12, 30)
    histories = defaultdict(list)
    rng = random.Random(1)
    for row in run_sql(
        small_data_dir, load_sql("load_histories") + " ORDER BY vector_no"
    ):
        histories[row["service"], -1].append(naive.to_feature_vector(row))
    initial_models = {
        (row["service"], row["hour_of_day"]): row
        for row in run_sql(small_data_dir, load_sql("current_models"))
    }
    model_sources = {service: "saved" for service, hour in initial_models if hour == -1}
    last_day_df = bootstrap_features(
        load(spark, small_data_dir, "service_logs"), start
    ).orderBy("window_end")
    bootstrap_rows = [
        row for row in records(last_day_df) if row["service"] not in model_sources
    ]
    for row in bootstrap_rows:
        for hour in (-1, row["hour_of_day"]):
            histories[row["service"], hour].append(naive.to_feature_vector(row))
    for (service, hour), vectors in histories.items():
        if service in {row["service"] for row in bootstrap_rows} and len(vectors) >= 20:
            contamination, model_sources[service] = (
                naive.estimate_contamination(histories[service, -1]),
                "bootstrap",
            )
            initial_models[service, hour] = naive.fit_forest(
                vectors, 150 if hour == -1 else 100, contamination, rng
            ) | {"trained_at": start}
    result_df = streams.warm_start_monitor(spark, small_data_dir)
    vectors = [
        row
        for row in run_sql(small_data_dir, load_sql("stream_features"))
        if row["window_end"] > start
    ]
    assert_close_to_reference_replay(
        result_df, vectors, histories=histories, models=initial_models
    )
    assert all(
        row["source"] == model_sources.get(row["service"], "waiting")
        for row in records(result_df)
    )
