"""Test the plan properties that drive cost at scale: column and partition pruning, pushdown and shuffles."""

import re

import pytest

from loangauge.jobs.colocate import write_bucketed_tables
from loangauge.operators import kpis, movement, quality, receivables
from loangauge.operators.book import current_book, get_live_loans
from loangauge.plans import get_named_plans, load_sql_statement
from loangauge.sources.parquet import read_input, read_inputs
from tests.support import assert_matches_sql


def physical_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def scan_details(df, field):
    return re.findall(f"^{field}: (.*)$", physical_plan(df), re.MULTILINE)


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scan up to the root."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.fixture
def loans(spark, small_folder):
    return read_input(spark, small_folder, "loan_portfolio")


def test_aum_trend_prunes_columns_and_pushes_down_status_filter(loans):
    trend = kpis.aum_trend(loans)
    (read_schema,) = scan_details(trend, "ReadSchema")
    assert re.findall(r"(\w+):", read_schema) == [
        "month",
        "year",
        "outstanding_amount",
        "status",
    ]
    assert scan_details(trend, "PushedFilters") == ["[In(status, [Active,NPA])]"]


def test_reporting_year_filter_is_pushed_down_to_both_scans(spark, small_folder):
    filters = scan_details(
        get_named_plans()["collection_by_product"](spark, small_folder), "PushedFilters"
    )
    assert len(filters) == 2 and all(
        "EqualTo(year,2024)" in pushed for pushed in filters
    )


def test_live_loans_scan_is_pruned_to_latest_partition(spark, loans, tmp_path):
    loans.filter("year = 2024").write.partitionBy("year", "month").parquet(
        str(tmp_path / "loan_portfolio.parquet")
    )
    live_loans = get_live_loans(read_input(spark, str(tmp_path), "loan_portfolio"))
    (partition_filters,) = scan_details(live_loans, "PartitionFilters")
    assert "= 2024)" in partition_filters and "= 12)" in partition_filters
    assert live_loans.columns == loans.columns


def test_duplicates_are_dropped_before_shuffle(loans):
    operators = get_plan_operators(current_book(loans))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("name", ["top_borrowers", "collections_worklist"])
def test_top_n_limit_is_applied_before_final_shuffle(spark, small_folder, name):
    operators = get_plan_operators(get_named_plans()[name](spark, small_folder))[::-1]
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


@pytest.mark.parametrize(
    "name",
    [
        "par",
        "kpi_cube",
        "aum_bridge",
        "top_borrowers",
        "vintage_npa_curves",
        "disbursement_forecast",
    ],
)
def test_plan_has_single_scan_and_no_joins(spark, small_folder, name):
    operators = get_plan_operators(get_named_plans()[name](spark, small_folder))
    assert operators.count("Scan") == 1 and not any(
        operator.endswith("Join") for operator in operators
    )


def test_csv_scan_splits_each_line_once(spark, small_folder):
    assert (
        physical_plan(get_named_plans()["csv_scan"](spark, small_folder)).count(
            "split("
        )
        == 1
    )


def test_bucketed_tables_give_same_results_with_minimal_loan_id_shuffles(
    spark, awkward_folder, tmp_path
):
    inputs = read_inputs(spark, awkward_folder, "loan_portfolio", "collections")
    book, postings = write_bucketed_tables(
        *inputs, name="awkward", folder=str(tmp_path), buckets=8
    )
    results = {
        "roll_rate_matrix": movement.roll_rate_matrix(book),
        "arrears_ledger": receivables.arrears_ledger(postings),
        "early_warning_loans": receivables.early_warning_loans(book, postings),
        "collections_reconciliation": quality.collections_reconciliation(
            book, postings
        ),
    }
    assert [
        physical_plan(df).count("hashpartitioning(loan_id") for df in results.values()
    ] == [0, 0, 0, 1]
    for name, df in results.items():
        assert_matches_sql(df, awkward_folder, load_sql_statement(name))
