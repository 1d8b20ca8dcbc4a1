"""Tests that compare each model's output rows and non-prediction columns with reference SQL."""

import pytest

from loangauge.plans import get_named_plans, load_sql_statement
from tests.support import assert_matches_sql

# Maps each model to its prediction column and the reference SQL statement for its remaining columns.
FACTS = {
    "npa_risk_model": ("probability", "held_out_defaults"),
    "collection_ratio_model": ("predicted_ratio", "held_out_paid_ratios"),
    "repayment_clusters": ("cluster", "repayment_profiles"),
    "disbursement_forecast": ("forecast_crores", "held_out_lending"),
}


@pytest.mark.parametrize("name", FACTS)
@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_model_rows_match_sql_and_have_valid_predictions(spark, request, tables, name):
    folder, (prediction_col, statement_name) = (
        request.getfixturevalue(tables),
        FACTS[name],
    )
    predictions = get_named_plans()[name](spark, folder)
    assert_matches_sql(
        predictions.drop(prediction_col), folder, load_sql_statement(statement_name)
    )
    assert (
        predictions.filter(
            f"{prediction_col} >= 0 AND NOT isnan({prediction_col})"
        ).count()
        == predictions.count()
        > 0
    )
