"""Scalability tests for large, skewed data: physical plan shapes and code paths that only large inputs trigger."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logrove.operators import features, saved_state
from logrove.operators.calls import answer_log_searches
from logrove.operators.components import connected_components
from logrove.plans.catalog import PLANS
from logrove.plans.moments import NOW
from logrove.schemas import API_CALL_SCHEMA, LONG, STRING, struct
from logrove.sources.dataset import load
from logrove.sources.journal import Journal
from tests.support import assert_same_rows, make_df, values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "search_logs",
            [
                "EqualTo(service,",
                "EqualTo(level,INFO)",
                "GreaterThanOrEqual(timestamp,",
            ],
        ),
        ("lookup_logs", ["Or(EqualTo(trace_id,"]),
        ("top_error_messages", ["EqualTo(level,ERROR)"]),
        ("current_features", ["GreaterThanOrEqual(timestamp,", "LessThan(timestamp,"]),
        ("answer_stats_calls", ["GreaterThanOrEqual(timestamp,"]),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data_dir, plan_of, name, pushed):
    filters = " ".join(
        re.findall(r"PushedFilters: .*", plan_of(PLANS[name](spark, small_data_dir)))
    )
    assert all(predicate in filters for predicate in pushed)


@pytest.mark.parametrize(
    "name",
    [
        "error_rate_per_minute",
        "seasonal_profile",
        "service_contamination",
        "training_readiness",
        "service_uptime",
    ],
)
def test_count_plans_prune_message_column(spark, small_data_dir, plan_of, name):
    assert "message:string" not in plan_of(PLANS[name](spark, small_data_dir))


@pytest.mark.parametrize("name", ["validate_events", "decode_events", "late_arrivals"])
def test_json_is_parsed_once(spark, small_data_dir, plan_of, name):
    assert (
        len(
            re.findall(
                "parseJson|from_json", plan_of(PLANS[name](spark, small_data_dir))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["minute_features", "sliding_features", "failed_traces"]
)
def test_aggregations_use_single_scan_and_no_python_udfs(
    spark, small_data_dir, plan_of, name
):
    plan = plan_of(PLANS[name](spark, small_data_dir))
    assert plan.count("ReadSchema") == 1 and not re.search(
        "Python|Arrow|collect_", plan
    )


def test_searches_scan_required_hours_once_and_case_fold_messages_before_join(
    spark, data_dir, plan_of
):
    time_ranges = [
        (NOW - timedelta(days=days, minutes=20), NOW - timedelta(days=days))
        for days in (0, 2)
    ]
    rows = [
        {
            "call_id": call_id,
            "endpoint": "logs",
            "called_at": NOW,
            "start_at": start,
            "end_at": end,
        }
        for call_id, (start, end) in enumerate(time_ranges)
    ]
    plan = plan_of(
        answer_log_searches(
            make_df(spark, rows, API_CALL_SCHEMA), load(spark, data_dir, "service_logs")
        )
    )
    (filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "LessThan(timestamp,2025-06-10 13:00" in filters
        and "GreaterThanOrEqual(timestamp,2025-06-12 12:00" in filters
    )
    assert plan.count("translate(message") == 1 and not re.search(
        "Join condition: .*translate", plan
    )


def test_facts_for_skewed_minute_are_evenly_partitioned(spark):
    logs_df = spark.range(40_000).selectExpr(
        "timestamp_seconds(0) AS timestamp",
        "'INFO' AS level",
        "'hot' AS service",
        "'h' AS host",
        "string(id) AS message",
    )
    facts_df = features.facts(logs_df, "service").distinct()
    partition_sizes = values(
        facts_df.repartition(8, *facts_df.columns)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )


@pytest.mark.parametrize("max_task_edges", [0, 20, 10_000])
def test_connected_components_are_independent_of_contraction_threshold(
    spark, max_task_edges
):
    nodes = [f"n{i}" for i in random.Random(0).sample(range(1000), 150)]
    chain = nodes[:100]
    star = nodes[100:148]
    pair = nodes[148:]
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (0, star[0], leaf) for leaf in star
    ]
    edges += [(0, *pair), (0, *pair[::-1]), (1, chain[0], star[0])]
    edges_df = make_df(
        spark,
        (dict(zip(("hour", "a", "b"), edge)) for edge in edges),
        struct(hour=LONG, a=STRING, b=STRING),
    )
    labels_df = connected_components(edges_df, "hour", max_task_edges)
    components_df = labels_df.groupBy("hour", "component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = [
        (0, sorted(chain)),
        (0, sorted(star)),
        (0, sorted(pair)),
        (1, sorted([chain[0], star[0]])),
    ]
    assert sorted(values(components_df, "hour", "nodes")) == sorted(expected)


def test_large_batches_respect_min_epoch_length(spark, folder, monkeypatch):
    monkeypatch.setattr("logrove.sources.journal.EPOCH_BYTES", 0)
    journal = Journal.keyed(folder, struct(id=LONG), ["id"], min_epoch_length=3)
    for batch_id in range(4):
        journal.write(spark.range(batch_id + 1), batch_id)
    assert [epoch.name for epoch in folder.children()] == ["epoch-0", "epoch-3"]
    assert sorted(values(journal.read(), "id")) == [0, 1, 2, 3]


def test_tumbling_windows_use_two_shuffles_and_no_sort(spark, small_data_dir, plan_of):
    plan = plan_of(
        features.sliding_features(load(spark, small_data_dir, "service_logs"), 60)
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2 and "Sort" not in plan


def test_single_version_models_are_imported_without_shuffle(
    spark, small_data_dir, folder, plan_of
):
    saved_df = load(spark, small_data_dir, "saved_models")
    path = (folder / "current").path
    saved_state.get_latest_valid_models(saved_df).write.parquet(path)
    imported_df = saved_state.import_models(spark.read.parquet(path))
    assert "Exchange" not in plan_of(imported_df)
    assert_same_rows(imported_df, saved_state.import_models(saved_df))


def test_model_version_deduplication_does_not_shuffle_unpacked_trees(
    spark, small_data_dir, plan_of, monkeypatch
):
    saved_df = load(spark, small_data_dir, "saved_models")
    duplicated_df = saved_df.union(saved_df).union(
        saved_df.withColumn("service", F.lit(None).cast("string"))
    )
    imported_df = saved_state.import_models(duplicated_df)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(imported_df))
    assert shuffle_inputs and "trees" not in " ".join(shuffle_inputs)
    monkeypatch.setattr(saved_state, "_MAX_BROADCAST_VERSIONS", 0)
    assert_same_rows(imported_df, saved_state.import_models(duplicated_df))
