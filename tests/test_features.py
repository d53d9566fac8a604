import random

import pytest
from pyspark.sql.types import StructField, StructType

from logrove.operators import features
from logrove.schemas import FEATURES, LOG_SCHEMA, TIMESTAMP
from tests.support import assert_same_rows, time_at, make_df, make_log, values


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        make_log(time_at(59.999), "a", "ERROR", message="old"),
        make_log(time_at(60), "a", "ERROR", message="Timeout"),
        make_log(time_at(69.999), "a", "ERROR", message="Timeout"),
        make_log(time_at(70), "a", "ERROR", host="h2", message="Timeout"),
        make_log(time_at(90), "a", "WARN", host="h2", message="slow"),
        make_log(time_at(119.999), "a", "WARNING"),
        make_log(time_at(80), "b"),
        make_log(time_at(10), "c"),
    ]
    return make_df(spark, rows, LOG_SCHEMA)


def test_current_features_match_hand_computed_values(logs):
    vectors = sorted(
        values(features.current_features(logs, time_at(120)), "service", *FEATURES)
    )
    assert vectors == [("a", 3, 1, 5, 0.6, 2, 2, 0.971), ("b", 0, 0, 1, 0.0, 1, 0, 0.0)]
    assert str(vectors[1][-1]) == "0.0"


def test_bootstrap_error_burst_equals_error_count(logs):
    vectors = features.bootstrap_features(logs, time_at(120)).filter("service = 'a'")
    assert sorted(values(vectors, "minute_start", "error_burst")) == [
        (time_at(0), 1),
        (time_at(60), 3),
    ]


def test_partial_buckets_at_window_boundaries_are_not_merged(spark):
    errors = make_df(
        spark,
        [
            make_log(time_at(seconds), level="ERROR")
            for seconds in (4, 5, 6, 60, 64, 65)
        ],
        LOG_SCHEMA,
    )
    assert values(
        features.current_features(errors, time_at(65)), "error_count", "error_burst"
    ) == [(4, 2)]


def test_long_messages_with_different_suffixes_are_distinct(spark):
    rows = [make_log(time_at(), message="x" * 100_000 + suffix) for suffix in "aabb"]
    assert values(
        features.minute_features(make_df(spark, rows, LOG_SCHEMA)), "message_entropy"
    ) == [1.0]


@pytest.mark.parametrize("slide", [1, 4, 15, 60])
def test_sliding_features_match_naive_window_expansion(spark, slide):
    rng, rows = random.Random(slide), []
    for _ in range(300):
        second = rng.randrange(400) / 2
        fields = {"host": f"h{rng.randrange(20)}", "message": f"m{rng.randrange(40)}"}
        arrival_time = time_at(second + rng.choice([0, 0, 7, 59, 61, -30]))
        rows.append(
            make_log(
                time_at(second),
                rng.choice("ab"),
                rng.choice(["ERROR", "WARN", "INFO"]),
                arrived=arrival_time,
                **fields,
            )
        )
    windowed_rows = [
        row | {"window_end": time_at(end)}
        for row in rows
        for end in range(0, 300, slide)
        if time_at(end - 60) <= row["timestamp"] < time_at(end)
        and row["arrived"] < time_at(end)
    ]
    schema = StructType(
        [
            *LOG_SCHEMA,
            StructField("arrived", TIMESTAMP),
            StructField("window_end", TIMESTAMP),
        ]
    )
    actual = features.sliding_features(
        make_df(spark, rows, schema).drop("window_end"), slide, "arrived"
    )
    assert_same_rows(
        actual, features.compute_window_features(make_df(spark, windowed_rows, schema))
    )


def test_rejects_slide_that_does_not_divide_a_minute(logs):
    with pytest.raises(ValueError, match="divide"):
        features.sliding_features(logs, 7)


@pytest.mark.parametrize("slide", [5, 30])
def test_sliding_features_limit_row_replication_and_avoid_double_counting(
    spark, slide, monkeypatch
):
    rows = [
        make_log(time_at(second), host=f"h{second % 3}", message=f"m{second % 11}")
        for second in range(0, 2100, 7)
    ]
    windowed_rows = [
        row | {"window_end": time_at(end)}
        for row in rows
        for end in range(0, 2200, slide)
        if time_at(end - 60) <= row["timestamp"] < time_at(end)
    ]
    expected = features.compute_window_features(
        make_df(
            spark,
            windowed_rows,
            StructType([*LOG_SCHEMA, StructField("window_end", TIMESTAMP)]),
        )
    )
    captured_dfs, original_facts = [], features.facts
    monkeypatch.setattr(
        features,
        "facts",
        lambda logs, *args: captured_dfs.append(logs) or original_facts(logs, *args),
    )
    assert_same_rows(
        features.sliding_features(make_df(spark, rows, LOG_SCHEMA), slide), expected
    )
    assert captured_dfs[0].count() < 1.25 * len(rows)
