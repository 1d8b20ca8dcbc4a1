"""Loan-level tests of the history, movement and receivables operators against hand-calculated results."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from loangauge.operators import (
    cashflows,
    concentration,
    history,
    movement,
    prudential,
    quality,
    receivables,
)
from loangauge.operators.book import monthly_postings
from loangauge.plans import load_sql_statement
from loangauge.plans.receivables import realised_loan_yield
from tests.support import (
    assert_same_rows,
    loan,
    loan_table,
    periods,
    posting,
    run_sql,
    table,
    arrow_to_tuples,
    values,
)


@pytest.fixture(scope="module")
def troubled_loan(spark):
    """Return a delinquent loan with a reporting gap in April, an NPA restatement for May and a write-off in June."""
    rows = [
        loan(1, "2024-01", 100),
        loan(1, "2024-02", 90, dpd=30),
        loan(1, "2024-03", 80, dpd=30),
        loan(1, "2024-05", 70, dpd=60),
        loan(1, "2024-05", 60, "NPA", 90, loaded_at=datetime(2024, 8, 1)),
        loan(1, "2024-06", 0, "Written-off", 180),
    ]
    return loan_table(spark, rows)


def test_aum_bridge_records_reporting_gap_as_exit_and_reentry(troubled_loan):
    assert values(
        movement.aum_bridge(troubled_loan).drop("year", "month", "closed")
    ) == [
        (0, 100, 0, 0, 0, 0, 100),
        (100, 0, 0, -10, 0, 0, 90),
        (90, 0, 0, -10, 0, 0, 80),
        (80, 0, 0, 0, 0, 80, 0),
        (0, 0, 60, 0, 0, 0, 60),
        (60, 0, 0, 0, 60, 0, 0),
    ]


def test_reporting_gap_has_no_roll_transition_and_ends_delinquency_spell(troubled_loan):
    transitions = values(
        movement.roll_rate_matrix(troubled_loan), "month", "from_state", "to_state"
    )
    assert sorted(transitions) == [
        (1, "0", "30"),
        (2, "30", "30"),
        (5, "90", "Written-off"),
    ]
    assert sorted(values(history.delinquency_spells(troubled_loan))) == [
        (1, 1, "2024-02", "2024-03", 2, 30, False, "unknown"),
        (1, 2, "2024-05", "2024-05", 1, 90, True, "written_off"),
    ]


def test_reporting_gap_is_detected_and_interpolated_without_ending_validity_interval(
    troubled_loan,
):
    assert values(history.find_reporting_gaps(troubled_loan)) == [
        (1, 2024, 4, "Active", 80, 1)
    ]
    assert values(
        history.interpolate_balances(troubled_loan).filter("NOT is_anchor"),
        "month",
        "balance",
    ) == [(4, 70)]
    interval = history.build_status_history(troubled_loan).filter("dpd_bucket = 30")
    assert values(interval, "valid_from", "valid_to", "months_reported") == [
        (date(2024, 2, 1), date(2024, 5, 1), 2)
    ]


def test_recoveries_start_in_month_after_writeoff(spark, troubled_loan):
    receipts = [
        posting(1, "2024-06", 0, 5),
        posting(1, "2024-07", 0, 20),
        posting(1, "2024-08", 0, -5),
    ]
    recovery = receivables.writeoff_recovery(
        troubled_loan, table(spark, "collections", receipts * 2)
    )
    assert values(recovery) == [("2024-Q2", "Home", 1, 60, 15, 25)]


def test_credit_carries_forward_and_payments_are_allocated_fifo(spark):
    payments = dict(zip(periods("2024-01", 4), [15, 0, 0, 2]))
    postings = table(
        spark,
        "collections",
        [posting(1, period, 10, amount) for period, amount in payments.items()],
    )
    ledger = receivables.arrears_ledger(postings).orderBy("month")
    assert values(ledger, "net_balance", "months_in_arrears") == [
        (-5, 0),
        (5, 1),
        (15, 2),
        (23, 3),
    ]
    ageing = receivables.arrears_ageing(postings).orderBy("month")
    assert values(ageing, "month", "unpaid_amount", "age_months") == [
        (2, 3, 2),
        (3, 10, 1),
        (4, 10, 0),
    ]


def test_npa_propagates_within_borrower_but_not_across_null_customer_ids(spark):
    cases = [("NPA", 7), ("Active", 7), ("NPA", None), ("Active", None), ("Active", 8)]
    rows = [
        loan(n, "2024-01", 100, status, customer_id=borrower)
        for n, (status, borrower) in enumerate(cases)
    ]
    assert values(concentration.borrower_level_npa(loan_table(spark, rows))) == [
        (2024, 1, 5, 2, 1, 40, 60)
    ]


def test_runoff_schedule_ends_with_smaller_payment(spark):
    runoff = cashflows.cashflow_runoff(loan_table(spark, [loan(1, "2024-01", 20.5)]))
    assert values(
        runoff.orderBy("months_ahead"), "interest", "principal", "closing_balance"
    ) == [
        (0.21, 9.79, 10.71),
        (0.11, 9.89, 0.82),
        (0.01, 0.82, 0),
    ]


@pytest.mark.parametrize("rate", [100, Decimal("12.07")])
def test_runoff_schedule_is_exact_for_max_storable_balance(spark, rate):
    balance, expected = Decimal("9999999999999999.99"), []
    loans = loan_table(
        spark, [loan(n, "2024-01", balance, interest_rate=rate) for n in range(20)]
    )
    for _ in range(36):
        interest = (balance * rate / 1200).quantize(Decimal("0.01"), ROUND_HALF_UP)
        balance += interest - 10
        expected.append(
            tuple(float(20 * amount) for amount in (interest, 10 - interest, balance))
        )
    runoff = cashflows.cashflow_runoff(loans).orderBy("months_ahead")
    assert values(runoff, "interest", "principal", "closing_balance") == expected


def test_prepayment_counts_only_amounts_paid_above_schedule(spark):
    """Each balance is scheduled to fall from 100 to 91: one does, one is unpaid, one prepays 20 and one closes."""
    outcomes = [(91, "Active"), (100, "Active"), (71, "Active"), (0, "Closed")]
    rows = [
        row
        for n, outcome in enumerate(outcomes)
        for row in (loan(n, "2024-01"), loan(n, "2024-02", *outcome))
    ]
    rates = cashflows.prepayment_rates(loan_table(spark, rows))
    assert values(rates, "month", "scheduled", "prepaid", "monthly_pct") == [
        (2, 364, 111, 30.4945)
    ]


def test_npa_ageing_continues_across_gap_and_resets_after_upgrade(spark):
    statuses = dict.fromkeys(["2023-01", "2023-12", "2024-01", "2024-03"], "NPA") | {
        "2023-06": None,
        "2024-02": "Active",
    }
    loans = loan_table(
        spark, [loan(1, period, status=status) for period, status in statuses.items()]
    )
    classification = prudential.asset_classification(loans).orderBy("year", "month")
    assert values(classification, "provision_due") == [10, 10, 20, 0.4, 10]


def test_redefault_starts_new_episode_counted_only_within_observation_window(spark):
    statuses = zip(
        periods("2024-01", 5), ["NPA", "Active", "NPA", "NPA", "Written-off"]
    )
    curves = movement.npa_resolution_curves(
        loan_table(
            spark, [loan(1, period, status=status) for period, status in statuses]
        )
    )
    assert sorted(
        values(
            curves, "months_since_npa", "episodes", "upgraded_pct", "written_off_pct"
        )
    ) == [
        (1, 2, 50, 0),
        (2, 2, 50, 50),
        (3, 1, 100, 0),
        (4, 1, 100, 0),
    ]


def test_two_unpaid_instalments_imply_60_dpd(spark):
    loans = loan_table(spark, [loan(1, "2024-03", dpd=30), loan(2, "2024-03")])
    payments = dict(zip(periods("2024-01", 4), [10, 0, 5, 99]))
    postings = table(
        spark,
        "collections",
        [posting(1, period, 10, amount) for period, amount in payments.items()],
    )
    assert sorted(values(quality.dpd_reconciliation(loans, postings))) == [
        (0, 0, 1, 100, 0, False, False),
        (30, 60, 1, 100, 15, False, True),
    ]


def test_dpd_is_not_understated_when_only_latest_bill_has_shortfall(spark):
    loans = loan_table(spark, [loan(1, "2024-03"), loan(2, "2024-03")])
    postings = table(
        spark,
        "collections",
        [posting(1, "2024-03", 10, 9.5), posting(2, "2024-03", 10, 4)],
    )
    actual = values(
        quality.dpd_reconciliation(loans, postings),
        "implied_dpd",
        "latest_bill_open",
        "understated",
    )
    assert sorted(actual) == [(0, False, False), (30, True, False)]


def test_monthly_postings_deduplicates_despite_column_name_collision(spark):
    postings = table(
        spark, "collections", [posting(1, "2024-03", 10, 4)] * 2
    ).selectExpr("*", "7 AS posting_count")
    assert values(monthly_postings(postings), "posting_count", "amount_due") == [
        (1, 10)
    ]


def test_restatement_delays_final_figures_but_is_not_a_late_delivery(troubled_loan):
    assert values(quality.delivery_timeliness(troubled_loan).filter("month = 5")) == [
        (2024, 5, 1, 0, 100, -3, 62)
    ]


def annual_factor_by_bisection(disbursement, inflows, month_offsets):
    low, high = -15.0, 15.0
    for _ in range(100):
        mid = (low + high) / 2
        present_value = sum(
            float(inflow) * math.exp(-mid * offset)
            for inflow, offset in zip(inflows, month_offsets)
        )
        low, high = (mid, high) if present_value > disbursement else (low, mid)
    return math.exp(12 * low)


@pytest.mark.parametrize("tables", ["medium_folder", "awkward_folder"])
def test_realised_yield_matches_bisection(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        (
            loan_id,
            status,
            disbursement,
            sum(inflows),
            math.log(
                annual_factor_by_bisection(float(disbursement), inflows, month_offsets)
            ),
        )
        for loan_id, status, disbursement, inflows, month_offsets in arrow_to_tuples(
            run_sql(folder, load_sql_statement("ended_loan_cashflows"))
        )
    ]
    assert expected
    assert_same_rows(
        [
            (*row[:-1], math.log(row[-1]))
            for row in values(realised_loan_yield(spark, folder))
        ],
        expected,
    )


def test_realised_yield_for_near_total_loss_over_many_years(spark):
    loans = loan_table(
        spark,
        [loan(1, "2000-01", disbursed_amount=10**9), loan(1, "2024-01", 0, "Closed")],
    )
    postings = table(
        spark,
        "collections",
        [posting(1, "2000-02", 0, 1000), posting(1, "2024-01", 0, 0.01)],
    )
    (factor,) = values(cashflows.realised_loan_yield(loans, postings), "annual_factor")
    assert 1000 / factor ** (1 / 12) + 0.01 / factor**24 == pytest.approx(
        10**9, rel=1e-10
    )
