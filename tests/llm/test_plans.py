"""Test the built-in plans on synthetic tables that are empty or contain nulls and clashing column names."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from logrove.llm import plans
from tests.llm.support import ids, table, with_clashing_columns
from tests.support import values

DOCUMENT_PLANS = [
    plans.jaccard_join,
    plans.source_mix,
    plans.language_id,
    plans.license_scan,
    plans.line_dedup,
    plans.toxicity,
    plans.decontamination,
]
RESULT_COLUMNS = "held_out predicted lang_pred matches line_counts named weight taken target vector query_id rank".split()
EDGE_CASE_TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        [
            (-3, None, "x", "a"),
            (0, "", None, None),
            (1, "\n", "x", ""),
            (2, "a", "x", None),
            (2**62, "a", "y", "é"),
        ],
    ),
    "labels": ("doc_id long, toxic int", [(-3, 1), (0, None), (2, 0), (99, 1)]),
    "benchmark": (
        "item_id string, text string",
        [("q1", None), ("q2", "A!"), (None, "a")],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (-20, [-0.01, 1.0]),
            (0, None),
            (1, [0.5, 0.5]),
            (2, [nan, 1.0]),
            (3, [None, 1.0]),
            (40, [inf]),
        ],
    ),
}


def write_tables(spark, output_dir, empty):
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        rows = with_clashing_columns(table(spark, [] if empty else rows, schema))
        rows.withColumns(dict.fromkeys(RESULT_COLUMNS, F.lit("other"))).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd"), empty=False)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize("plan", DOCUMENT_PLANS)
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, plan):
    assert ids(plan(spark, odd_corpus)) == [-3, 0, 1, 2, 2**62]


def test_top_k_skips_null_or_non_finite_embeddings_and_floors_components(
    spark, odd_corpus
):
    assert values(
        plans.exact_top_k(spark, odd_corpus), "query_id", "rank", "vec_id", "score"
    ) == [(-20, 1, 1, 63 * 32)]


@pytest.mark.parametrize("plan", [*DOCUMENT_PLANS, plans.exact_top_k])
def test_empty_tables_return_no_rows(spark, empty_corpus, plan):
    assert plan(spark, empty_corpus).collect() == []
