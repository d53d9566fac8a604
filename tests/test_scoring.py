import pytest
from pyspark.sql import functions as F

from logrove import schemas
from logrove.jobs.alerting import store_alerts
from logrove.operators import saved_state, scoring
from logrove.operators.history import service_contamination
from logrove.plans.features import minute_features
from logrove.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from logrove.sources.dataset import load
from logrove.sources.tables import ALERT_LAYOUT, Table
from logrove.sources.tables import ALERT_LAYOUT, Table
from tests.support import assert_same_rows, time_at, make_df, records, values

SCORED_SCHEMA = struct(
    service=STRING,
    window_end=TIMESTAMP,
    hour_of_day=INT,
    trained_at=TIMESTAMP,
    raw_score=DOUBLE,
    **schemas.FEATURE_TYPES,
)


def verdicts(spark, raw_scores):
    features = dict(zip(schemas.FEATURES, [1234, 5, 3702, 1 / 3, 2, 700, 0.9183]))
    rows = [
        {
            "service": service,
            "window_end": time_at(),
            "hour_of_day": hour,
            "raw_score": raw_score,
            **features,
        }
        for service, scores_by_hour in raw_scores.items()
        for hour, raw_score in scores_by_hour.items()
    ]
    return scoring.combine_scores(make_df(spark, rows, SCORED_SCHEMA))


def test_combine_scores_uses_lower_score_and_thresholds_on_rounded_confidence(spark):
    raw_scores = {
        "a tie": {-1: -0.03, 0: -0.03},
        "b global": {-1: -0.05, 0: 0.08},
        "c just below": {-1: -0.0249},
        "d rounds up": {0: -0.02496},
        "e capped": {-1: -0.2},
        "f normal": {-1: 0.08},
    }
    assert values(
        verdicts(spark, raw_scores).orderBy("service"),
        "model_used",
        "flagged",
        "confidence",
        "alerted",
    ) == [
        ("seasonal", True, 30.0, True),
        ("global", True, 50.0, True),
        ("global", True, 24.9, False),
        ("seasonal", True, 25.0, True),
        ("global", True, 100.0, True),
        ("global", False, 80.0, False),
    ]


def test_alert_text_includes_model_features_and_score(spark):
    assert values(
        scoring.format_alerts(verdicts(spark, {"50%s ü": {-1: -0.04567}})), "alert_text"
    ) == [
        "Anomaly | model: global | service: 50%s ü | confidence: 45.7% | errors: 1234/min | warnings: 5/min"
        " | logs: 3702/min | error ratio: 33.3% | hosts: 2 | error burst: 700 | message entropy: 0.918"
        " | raw score: -0.0457"
    ]


def test_alert_counts_are_clamped_on_int32_overflow(spark):
    overflow_df = verdicts(spark, {"a": {-1: -0.2}}).withColumn(
        "total_logs", F.lit(10**11)
    )
    assert values(scoring.to_alert_rows(overflow_df), "total_logs", "error_count") == [
        (2**31 - 1, 1234)
    ]


def test_original_counts_of_clamped_alert_are_reported_once(spark, folder, caplog):
    overflow_df = verdicts(spark, {"a": {-1: -0.2}}).withColumn(
        "total_logs", F.lit(10**11)
    )
    for _ in range(2):
        store_alerts(overflow_df, Table(folder, ALERT_LAYOUT))
    assert "1 alerts have counts beyond 32 bits" in caplog.text
    assert values(spark.read.parquet((folder / "_clamped").path), "total_logs") == [
        10**11
    ]
    assert values(Table(folder, ALERT_LAYOUT).read(), "total_logs") == [2**31 - 1]


def test_compute_service_contamination(spark):
    error_counts = {
        "few": [5] * 19,
        "quiet": [0] * 20,
        "steady": [10**9 + 1] * 21,
        "uneven": [5, 15] * 10,
        "wild": [0] * 19 + [100],
    }
    rows = [
        {"service": service, "error_count": count}
        for service, counts in error_counts.items()
        for count in counts
    ]
    history_df = make_df(
        spark, rows, struct(service=STRING, error_count=LONG)
    ).repartition(3)
    result_df = service_contamination(history_df).orderBy("service")
    assert values(result_df, "contamination") == [0.05, 0.02, 0.01, 0.025, 0.05]
    assert values(result_df, "std_errors")[:3] == [0, 0, 0]


def test_model_export_import_round_trip(spark, data_dir):
    imported_df = saved_state.import_models(load(spark, data_dir, "saved_models"))
    exported_df = saved_state.export_models(imported_df)
    assert_same_rows(
        saved_state.import_models(exported_df).drop("model_id"),
        imported_df.drop("model_id"),
    )
    assert all(
        nodes[0]["size"] == model["sample_size"]
        for model in records(exported_df)
        for nodes in model["trees"]
    )


def test_importing_cyclic_tree_raises_instead_of_hanging(spark):
    node = {"feature": 0, "threshold": 1.0, "left_node": 0, "right_node": 0, "size": 20}
    model = {
        "service": "a",
        "hour_of_day": -1,
        "sample_size": 20,
        "score_offset": -0.5,
        "trees": [[node]],
    }
    with pytest.raises(Exception, match="do not form trees"):
        saved_state.import_models(
            make_df(spark, [model], schemas.SAVED_MODEL_SCHEMA)
        ).collect()
