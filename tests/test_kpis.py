"""Tests of KPIs, summaries and ratios against hand-calculated values, to catch errors shared with the reference SQL."""

import pytest
from loangauge.operators import kpis, margins, prudential, receivables, summaries
from loangauge.sources.parquet import read_inputs
from tests.hand_worked import make_hand_calculated_tables
from tests.support import make_monthly_row, loan, loan_table, periods, table, values


@pytest.fixture(scope="module")
def tables(spark):
    return make_hand_calculated_tables(spark)


def test_aum_excludes_months_without_live_loans(tables):
    assert values(kpis.aum_trend(tables.loan_portfolio), "period", "aum_crores") == [
        ("2024-01", 10),
        ("2024-02", 5.01),
    ]


def test_npa_trend_keeps_reported_months_without_loans(tables):
    trend = kpis.npa_trend(tables.risk_metrics, tables.loan_portfolio)
    assert values(trend, "portfolio_gnpa_pct") == [20, 39.96, None]


def test_efficiency_drops_unmatched_postings_and_sorts_nulls_last(tables):
    efficiency = kpis.collection_efficiency(tables.collections, tables.loan_portfolio)
    assert values(
        efficiency, "product_type", "geography", "collection_efficiency_pct"
    ) == [
        ("Home", "Metro", 100),
        ("Vehicle", "Metro", 90.18),
        ("Home", "Rural", 50),
        ("Personal", "Tier1", None),
    ]


def test_efficiency_counts_all_pairs_for_skewed_key_without_join_explosion(spark):
    base_df = spark.range(200_000)
    loans = base_df.selectExpr(
        "1L AS loan_id", "2024 AS year", "1 AS month", "'Home' AS product_type"
    )
    postings = loans.selectExpr(
        "loan_id", "year", "month", "1.00 AS amount_due", "0.25 AS amount_collected"
    )
    efficiency = kpis.collection_efficiency(postings, loans, by=["product_type"])
    assert values(efficiency) == [(2024, "Home", 1, 4e10, 1e10, 25)]


def test_nim_requires_both_profit_loss_and_aum(tables):
    margin = kpis.nim(tables.profit_loss, tables.loan_portfolio)
    assert values(margin, "month", "nim_monthly_pct", "nim_annualised_pct") == [
        (1, 2, 24),
        (2, 0, 0),
    ]


def test_nim_divides_by_unrounded_aum(spark, tables):
    profit_loss = table(
        spark, "profit_loss", [make_monthly_row("2024-02", net_interest_income=0.2)]
    )
    margin = kpis.nim(profit_loss, tables.loan_portfolio)
    assert values(margin, "nim_monthly_pct", "nim_annualised_pct") == [(3.996, 47.95)]


def test_average_aum_uses_current_and_previous_month(tables):
    assert values(
        margins.nim_average_aum(tables.profit_loss, tables.loan_portfolio),
        "average_aum_crores",
    ) == [10, 7.5]


def test_average_aum_falls_back_to_opening_aum_when_balances_are_null(spark, tables):
    loans = loan_table(
        spark,
        [loan(1, "2023-12", 400), loan(1, "2024-01", None), loan(1, "2024-02", None)],
    )
    assert values(
        margins.nim_average_aum(tables.profit_loss, loans), "average_aum_crores"
    ) == [4, None]


def test_portfolio_mix_uses_latest_month_with_live_loans(spark):
    rows = [
        loan(1, "2024-01", 300),
        loan(2, "2024-01", geography=None),
        loan(1, "2024-02", 0, "Closed"),
    ]
    mix = summaries.portfolio_mix(loan_table(spark, rows), dimensions=["geography"])
    assert set(values(mix, "member", "aum_crores", "share_pct")) == {
        ("Metro", 3, 75),
        (None, 1, 25),
    }


def test_cost_to_income_is_null_without_income(tables):
    assert values(kpis.cost_to_income(tables.profit_loss), "cost_to_income_pct") == [
        40,
        None,
        25,
    ]


def test_45_dpd_counts_towards_par_but_matches_no_bucket(tables):
    par = kpis.par(tables.loan_portfolio)
    assert values(par, "par_30_pct", "par_60_pct", "par_90_pct") == [
        (20, 20, 20),
        (100, 39.96, 39.96),
    ]
    assert values(summaries.par_buckets_latest(par)) == [(0, 0, 0, 0, 0, 2)]


def test_par_accepts_custom_thresholds_and_buckets(tables):
    par = kpis.par(tables.loan_portfolio, thresholds=[100], buckets=[45])
    assert values(par, "par_100_pct", "dpd_45_cr") == [(0, 0), (39.96, 3.01)]


def test_growth_skips_missing_months_except_in_calendar_mode(tables):
    row_based_growth = kpis.disbursement_growth(tables.loan_portfolio)
    assert values(row_based_growth, "disbursement_crores", "mom_growth_pct") == [
        (20, None),
        (10, -50),
        (15, 50),
    ]
    assert values(
        kpis.disbursement_growth(tables.loan_portfolio, calendar=True), "mom_growth_pct"
    ) == [None, -50, None]


def test_yoy_growth_starts_in_thirteenth_month(spark):
    rows = [
        loan(n, period, disbursed_amount=800 + 100 * n)
        for n, period in enumerate(periods("2023-01", 13))
    ]
    assert values(
        kpis.disbursement_growth(loan_table(spark, rows)), "yoy_growth_pct"
    ) == [None] * 12 + [150]


def test_provisions_accumulate(tables):
    assert values(
        kpis.pcr(tables.risk_metrics, tables.profit_loss), "cumulative_provisions_cr"
    ) == [0.04, 0.1, 0.2]


def test_tied_geographies_share_a_rank(tables):
    assert values(kpis.top_geo_npa(tables.loan_portfolio)) == [
        ("Rural", 2, 1, 50, 1),
        ("Tier1", 2, 1, 50, 1),
    ]


def test_top_geo_npa_breaks_ties_by_code_point_with_nulls_last(spark):
    loans = loan_table(
        spark,
        [
            loan(1, "2024-01", 100, "NPA", geography=name)
            for name in (None, "é", "a", "Z")
        ],
    )
    assert values(kpis.top_geo_npa(loans, n=3), "geography") == ["Z", "a", "é"]


def test_negative_npa_total_reverses_sort_order_but_not_ranks(spark):
    balances = {"A": 100, "B": -100, "C": -200, "D": None}
    loans = loan_table(
        spark,
        [
            loan(1, "2024-01", balance, "NPA", geography=geo)
            for geo, balance in balances.items()
        ],
    )
    assert values(kpis.top_geo_npa(loans, n=2)) == [
        ("C", -2, 1, 100, 3),
        ("B", -1, 1, 50, 2),
    ]


def test_mean_efficiency_is_unweighted(tables):
    efficiency = kpis.collection_efficiency(tables.collections, tables.loan_portfolio)
    by_product = dict(values(summaries.mean_efficiency_by(efficiency, "product_type")))
    by_geography = dict(values(summaries.mean_efficiency_by(efficiency, "geography")))
    assert by_product == {"Home": 75, "Vehicle": 90.18, "Personal": None}
    assert by_geography == {"Metro": 95.09, "Rural": 50, "Tier1": None}
    assert (
        values(summaries.mean_efficiency_by(efficiency, "geography", year=2023)) == []
    )


def test_collection_trend_includes_unmatched_postings(tables):
    assert values(
        receivables.collection_trend(tables.collections), "collection_efficiency_pct"
    ) == [89.57, 93.46]


def test_derived_ratios_convert_between_lakhs_and_crores(tables):
    assert values(
        prudential.nnpa_derived(tables.loan_portfolio, tables.profit_loss), "nnpa_pct"
    ) == [19.68, 38.74]
    assert values(
        prudential.pcr_derived(tables.loan_portfolio, tables.profit_loss), "pcr_pct"
    ) == [2, 5]


def test_prudential_limits_are_inclusive(tables):
    assert values(prudential.car_compliance(tables.risk_metrics), "compliant") == [
        True,
        False,
        True,
    ]
    flags = values(
        prudential.risk_flags(tables.risk_metrics), "gnpa_stress", "pcr_band"
    )
    assert flags == [(False, "within"), (True, "below"), (False, "within")]


def test_cube_total_counts_distinct_loans_across_geographies(spark):
    rows = [
        loan(1, "2024-01"),
        loan(1, "2024-01", geography="Rural"),
        loan(2, "2024-01"),
        loan(2, "2024-01"),
    ]
    cube = summaries.kpi_cube(loan_table(spark, rows)).filter("grain IN ('---', '--G')")
    cells = values(cube, "geography", "loan_count", "aum_crores")
    assert set(cells) == {(None, 2, 4), ("Metro", 2, 3), ("Rural", 1, 1)}


@pytest.mark.usefixtures("many_partitions")
def test_aum_is_consistent_across_kpis_and_partitioning(spark, medium_folder):
    loans, profit_loss = read_inputs(
        spark, medium_folder, "loan_portfolio", "profit_loss"
    )
    aum = values(kpis.aum_trend(loans), "period", "aum_crores")
    par = kpis.par(loans)
    assert values(par, "period", "total_aum_crores") == aum
    assert set(values(kpis.nim(profit_loss, loans), "period", "aum_crores")) <= set(aum)
    assert values(kpis.par(loans.repartition(13, "geography"))) == values(par)
    assert par.filter("par_30_pct < par_60_pct OR par_60_pct < par_90_pct").isEmpty()
