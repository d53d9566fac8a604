"""Tests that feature histories are packed before shuffles and unpacked losslessly."""

import re

from pyspark.sql import functions as F

from logrove.execution import empty
from logrove.operators.packing import pack_vectors, unpack_vectors
from logrove.operators.refits import build_refit_training_sets
from logrove.schemas import FEATURES, HISTORY_SCHEMA
from tests.support import records, values


def steady_vectors(spark, count):
    return spark.range(1, count + 1, numPartitions=3).selectExpr(
        "'api' AS service",
        "id AS slot",
        "0 AS hour_of_day",
        "timestamp_seconds(id * 5) AS window_end",
        "id AS cycle",
        "int(id) AS history_points",
        *(f"id % {period} / 7 AS {name}" for period, name in enumerate(FEATURES, 2)),
    )


def test_round_trip_preserves_nulls_extreme_values_and_order(spark):
    edge_case_columns = {
        "service": F.expr("elt(int(slot % 3 + 1), 'api', '', NULL)"),
        "slot": F.expr("slot * 37 % 101 - 50"),
        "window_end": F.expr(
            "if(slot % 4 = 0, NULL, timestamp_micros(-slot * 1000003))"
        ),
        "cycle": F.expr(f"if(slot % 2 = 0, {2**63 - 1}, {1 - 2**63})"),
        "error_count": F.expr(
            "array(double('inf'), -0.0D, 1e-300, double('nan'), NULL)[int(slot % 5)]"
        ),
    }
    vectors_df = steady_vectors(spark, 100).withColumns(edge_case_columns)
    packed_df = (
        pack_vectors(vectors_df, ["service"])
        .groupBy("service")
        .agg(F.collect_list("pack").alias("packs"))
    )
    histories = records(unpack_vectors(packed_df))
    input_rows = records(vectors_df.orderBy("slot"))
    assert len(histories) == 3
    for history in histories:
        service_rows = [
            row for row in input_rows if row["service"] == history["service"]
        ]
        for array_column, name in {
            "slots": "slot",
            "cycles": "cycle",
            "errors": "error_count",
        }.items():
            assert repr(history[array_column]) == repr(
                [row[name] for row in service_rows]
            )
        assert repr(history["vectors"]) == repr(
            [row[name] for row in service_rows for name in FEATURES]
        )
    window_ends_df = (
        unpack_vectors(packed_df)
        .select(F.inline(F.arrays_zip("slots", "ends")))
        .orderBy("slots")
    )
    assert values(window_ends_df, "ends") == [row["window_end"] for row in input_rows]


def test_steady_traffic_packs_to_under_8_bytes_per_vector(spark):
    packed_df = pack_vectors(
        steady_vectors(spark, 3000).withColumn("block", F.expr("slot div 60")),
        ["service", "block"],
    )
    assert sum(map(len, values(packed_df, "pack"))) < 8 * 3000


def test_training_vectors_are_not_shuffled_unpacked(spark, capsys):
    counter_exprs = {
        "position": "slot",
        "season_position": "slot",
        "global_fit": "nullif(slot div 60 * 60, 0)",
    }
    cycles_df = steady_vectors(spark, 130).withColumns(
        {name: F.expr(expr) for name, expr in counter_exprs.items()}
    )
    training_sets_df = build_refit_training_sets(
        cycles_df.to(HISTORY_SCHEMA), empty(spark, HISTORY_SCHEMA)
    )
    training_sets_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(
        "vectors|error_ratio", " ".join(shuffle_inputs)
    )
    assert sorted(values(training_sets_df, "fit_cycle", "n_points")) == [
        (60, 60),
        (120, 120),
    ]
