"""Test that named queries match their reference SQL and avoid physical operators that do not scale."""

import re

import pytest

from loangauge.plans import get_named_plans, load_sql_statement
from tests.support import assert_matches_sql

PLANS = get_named_plans()
QUERIES_WITH_SQL = [name for name in PLANS if load_sql_statement(name)]
# An empty portfolio has a value at risk of zero at every confidence level.
NEVER_EMPTY_QUERIES = ["default_value_at_risk"]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder", "empty_folder"])
def test_query_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = PLANS[name](spark, folder)
    assert_matches_sql(df, folder, load_sql_statement(name))
    assert not UNSCALABLE_OPERATORS.search(
        df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "name",
    [name for name in PLANS if name not in (*QUERIES_WITH_SQL, *NEVER_EMPTY_QUERIES)],
)
def test_model_query_returns_no_rows_for_empty_input(spark, empty_folder, name):
    assert PLANS[name](spark, empty_folder).collect() == []
