import pytest

from logrove.operators import calls, rollups, search
from logrove.schemas import ALERT_SCHEMA, API_CALL_SCHEMA, LOG_SCHEMA
from tests.support import make_alert, time_at, make_df, make_log, values

MESSAGES = [
    "Lock_Wait",
    "lock wait",
    "loc\u212a_wait",
    "a\\Eb",
    "1+1 (x) [y]",
    "first\nsecond",
    "Échec",
    "échec",
    "😀 #1",
]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("LOCK_wait", ["Lock_Wait"]),
        ("\\e", ["a\\Eb"]),
        ("+1 (X) [", ["1+1 (x) [y]"]),
        ("T\nS", ["first\nsecond"]),
        ("éCHEC", ["échec"]),
        ("😀 #", ["😀 #1"]),
        (".*", []),
        ("%", []),
        ("", MESSAGES),
    ],
)
def test_search_is_literal_and_case_insensitive_for_ascii_only(spark, text, found):
    logs_df = make_df(
        spark,
        [make_log(time_at(), message=message) for message in MESSAGES],
        LOG_SCHEMA,
    ).repartition(2)
    assert sorted(values(search.filter_message(logs_df, text), "message")) == sorted(
        found
    )


def test_start_defaults_to_one_hour_ago_even_when_end_is_set(spark):
    logs_df = make_df(
        spark,
        [make_log(time_at(minutes=minute)) for minute in (59, 60, 90, 91)],
        LOG_SCHEMA,
    )
    result_df = search.search_logs(
        logs_df, end=time_at(minutes=90), now=time_at(hours=2)
    )
    assert values(result_df, "row_no", "timestamp") == [
        (1, time_at(minutes=90)),
        (2, time_at(minutes=60)),
    ]


def test_limit_and_lookback_are_validated(spark):
    logs_df = make_df(spark, [make_log(time_at())], LOG_SCHEMA)
    alerts_df = make_df(spark, [make_alert(time_at())], ALERT_SCHEMA)
    assert search.search_logs(logs_df, start=time_at(), limit=0).count() == 0
    for limit in (-1, 1001):
        with pytest.raises(ValueError, match="limit"):
            search.search_logs(logs_df, limit=limit)
        with pytest.raises(ValueError, match="limit"):
            search.get_recent_anomalies(alerts_df, limit=limit)
    with pytest.raises(ValueError, match="look-back"):
        search.get_recent_anomalies(alerts_df, hours=169)
    with pytest.raises(ValueError, match="look-back"):
        rollups.hourly_level_counts(logs_df, hours=169)


def test_call_is_rejected_only_for_arguments_its_endpoint_uses(spark):
    rows = [
        {"endpoint": endpoint, "lookback_hours": 169, "row_limit": -1}
        for endpoint in (calls.LOGS, calls.STATS)
    ]
    calls_df = make_df(
        spark,
        [
            *rows,
            {"endpoint": calls.ANOMALIES, "row_limit": 1001},
            {"endpoint": calls.LOGS},
        ],
        API_CALL_SCHEMA,
    )
    reasons = [
        values(calls.refused_calls(calls_df, endpoint), "reason")
        for endpoint in (calls.LOGS, calls.STATS, calls.ANOMALIES)
    ]
    assert reasons == [
        ["limit below 0"],
        ["look-back above 168 hours"],
        ["limit above 1000"],
    ]


def test_error_rate_rounds_half_to_even(spark):
    logs_df = make_df(
        spark,
        [
            make_log(time_at(), level="ERROR"),
            *[make_log(time_at(), level="error")] * 31,
        ],
        LOG_SCHEMA,
    )
    assert values(rollups.error_rate_per_minute(logs_df), "error_rate", "band") == [
        (3.12, "green")
    ]
