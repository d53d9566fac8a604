"""Tests that every plan with a SQL equivalent returns the same rows as that query."""

import pytest

from logrove.plans.catalog import PLANS
from logrove.plans.plain_sql import load_sql, list_sql_plans
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(input_dir, load_sql(name))
    result_df = PLANS[name](spark, input_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    expected = run_sql(empty_dir, load_sql(name)) if name in list_sql_plans() else []
    assert_same_rows(PLANS[name](spark, empty_dir), expected)
