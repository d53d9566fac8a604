"""Check that approximate aggregations stay within their documented error bounds."""

import pytest

from logrove.operators import estimates, features
from logrove.plans.catalog import PLANS
from logrove.plans.plain_sql import load_sql
from tests.support import assert_same_rows, records, run_sql, values


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


@pytest.fixture(scope="module")
def storm(spark):
    """Return logs for one service in two minutes on different days, with cardinality far above sketch capacity."""
    return spark.range(300_000, numPartitions=5).selectExpr(
        "timestamp_seconds(id % 2 * 86400) AS timestamp",
        "'ERROR' AS level",
        "'a' AS service",
        "string(id % 3001) AS host",
        "if(id % 100 < 5, '', if(id % 1000 BETWEEN 10 AND 48, 'too rare', string(id))) AS message",
        "string(id div 2) AS trace_id",
        "'' AS user_id",
    )


@pytest.mark.parametrize("name", ["approx_minute_features", "stream_approx_features"])
def test_low_cardinality_counts_are_exact(spark, awkward_dir, name):
    assert_same_rows(
        PLANS[name](spark, awkward_dir).drop("unique_messages"),
        run_sql(awkward_dir, load_sql("minute_features")),
    )


def test_high_cardinality_features_are_within_tolerance(storm):
    estimated = features.estimated_minute_features(storm).orderBy("window_end")
    exact = values(
        features.compute_shannon_entropy(storm).orderBy("window_end"), "unique_messages"
    )
    assert all(map(is_close, values(estimated, "unique_messages"), exact))
    assert [
        is_close(host_count, 3001) for host_count in values(estimated, "unique_hosts")
    ] == [True, True]


@pytest.mark.parametrize(
    "estimate", [features.estimated_minute_features, estimates.service_variety]
)
def test_estimates_do_not_depend_on_row_order_or_partitioning(storm, estimate):
    assert_same_rows(
        estimate(storm), estimate(storm.repartition(1).sortWithinPartitions("message"))
    )


def test_overall_distinct_counts_deduplicate_across_days(storm):
    (overall,) = records(estimates.service_variety(storm).filter("period = 'all'"))
    assert overall["log_count"] == 300_000 and overall["unique_users"] == 0
    assert is_close(overall["unique_traces"], 150_000) and is_close(
        overall["unique_hosts"], 3001
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT service, period, count(*) AS log_count, count(DISTINCT host) AS unique_hosts,
               count(DISTINCT message) AS unique_messages, count(DISTINCT nullif(trace_id, '')) AS unique_traces,
               count(DISTINCT nullif(user_id, '')) AS unique_users
        FROM (SELECT *, unnest([strftime("timestamp", '%Y-%m-%d'), 'all']) AS period FROM ({load_sql("logs")}))
        GROUP BY ALL ORDER BY ALL
    """
    estimated = records(
        PLANS["approx_service_variety"](spark, input_dir).orderBy("service", "period")
    )
    for actual, exact in zip(estimated, run_sql(input_dir, query), strict=True):
        assert all(
            (
                is_close(actual[name], exact[name])
                if "unique" in name
                else actual[name] == exact[name]
            )
            for name in exact
        )


def test_finds_heavy_hitter_among_high_cardinality_errors(storm):
    ((message, count, total),) = values(
        estimates.estimate_frequent_errors(storm),
        "message",
        "estimated_count",
        "service_errors",
    )
    assert (message, total) == ("", 300_000) and abs(count - 15_000) <= 3000


def test_approx_top_errors_are_within_tolerance(spark, data_dir):
    query = """
        SELECT service, message, count(*) AS copies, sum(count(*)) OVER (PARTITION BY service)::BIGINT AS total
        FROM service_logs WHERE level = 'ERROR' GROUP BY service, message
    """
    reported = {
        (row["service"], row["message"]): row
        for row in records(PLANS["approx_top_errors"](spark, data_dir))
    }
    for exact in run_sql(data_dir, query):
        row = reported.pop((exact["service"], exact["message"]), None)
        if row is None:
            assert exact["copies"] < 0.05 * exact["total"]
        else:
            assert (
                exact["copies"] >= 0.04 * exact["total"]
                and row["service_errors"] == exact["total"]
            )
            assert (
                abs(row["estimated_count"] - exact["copies"]) <= 0.01 * exact["total"]
            )
    assert not reported
