"""Test pricing inversions against brute force, and P&L allocation and the interest ledger against worked examples."""

import numpy as np
import pyarrow as pa
import pytest

from loangauge.operators import joins
from loangauge.operators.dominance import count_inversions
from loangauge.operators.interest import LEDGER_AMOUNT_COLUMNS, build_interest_ledger
from loangauge.operators.pricing import pricing_inversions, segment_profitability
from loangauge.sources.parquet import read_inputs
from tests.support import (
    assert_same_rows,
    make_monthly_row,
    loan,
    loan_table,
    posting,
    measure_shuffle_writes,
    table,
    values,
)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("highest", "can_broadcast"), [(0, True), (8, False), (10_000, True)]
)
def test_inversion_counts_match_brute_force(spark, monkeypatch, highest, can_broadcast):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: can_broadcast)
    rng = np.random.default_rng(highest)
    group = rng.integers(3, size=900)
    x = rng.integers(highest + 1, size=900)
    y = rng.integers(-20, 20, 900) / 4
    df = spark.createDataFrame(
        pa.table(
            {"n": np.arange(900), "g": pa.array(group, mask=group == 0), "x": x, "y": y}
        )
    )
    same_group = group[:, None] == group
    upper_left = same_group & (x < x[:, None]) & (y > y[:, None])
    actual = count_inversions(df, ["g"], "x", "y", highest).orderBy("n")
    expected = zip(
        upper_left.sum(axis=1), upper_left.sum(axis=0), same_group.sum(axis=1)
    )
    assert values(actual, "upper_left", "lower_right", "group_size") == list(expected)


def test_counts_billions_of_inversions_without_shuffling_input_rows(spark):
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "0 AS g", "int(id % 100) AS x", "-(id % 100) AS y"
    )
    counts, shuffle_writes, _ = measure_shuffle_writes(
        spark, lambda: count_inversions(df, ["g"], "x", "y", 99).toArrow()
    )
    assert (
        counts["upper_left"].to_numpy().sum() == 2000 * 2000 * 100 * 99 // 2
        and shuffle_writes < 10_000
    )


def test_risk_is_clamped_and_rounded_before_comparing_loans(spark):
    rates = {1: 15, 2: 10, 3: 10, 4: 12, 5: 11, 6: None, 7: 1}
    payments = {1: 120_000, 2: 50_000, 3: -1, 4: 99_995, 5: 99_996, 6: 0}
    loans = loan_table(
        spark,
        [
            loan(loan_id, "2024-02", interest_rate=rate)
            for loan_id, rate in rates.items()
        ],
    )
    postings = [
        posting(loan_id, "2024-01", 100_000, amount)
        for loan_id, amount in payments.items()
    ]
    ignored = [postings[1], posting(7, "2024-03", 9, 0)]
    actual = pricing_inversions(loans, table(spark, "collections", postings + ignored))
    assert sorted(values(actual.drop("product_type", "interest_rate"))) == [
        (1, 0, 4, 0, 3),
        (2, 50, 4, 3, 0),
        (3, 100, 4, 3, 0),
        (4, 0.01, 4, 1, 2),
        (5, 0, 4, 0, 2),
    ]


def test_allocation_uses_line_item_weights_and_falls_back_to_balances(spark):
    def make_loan(loan_id, period, geography, balance, status="Active", rate=10):
        return loan(
            loan_id, period, balance, status, geography=geography, interest_rate=rate
        )

    january = [
        make_loan(1, "2024-01", "A", 100, rate=30),
        make_loan(2, "2024-01", "B", 100),
        make_loan(3, "2024-01", "B", 200, "NPA"),
    ]
    february = [
        make_loan(1, "2024-02", "A", 100, rate=0),
        make_loan(2, "2024-02", "B", 300, rate=None),
    ]
    excluded = [
        make_loan(4, "2024-01", "C", 0),
        make_loan(5, "2024-01", "C", 9, "Closed"),
        make_loan(1, "2024-03", "A", 9),
    ]
    pnl_rows = [
        make_monthly_row("2024-01", net_interest_income=8, opex=3, provisions=1),
        make_monthly_row("2024-02", net_interest_income=8, opex=None, provisions=4),
    ]
    loans = loan_table(spark, january + february + excluded)
    actual = segment_profitability(loans, table(spark, "profit_loss", pnl_rows))
    assert_same_rows(
        values(actual.drop("year", "product_type", "customer_segment")),
        [
            (1, "A", 1, 1.0, 6.0, 1.0, 0.0, 5.0, 7200.0, 6000.0),
            (1, "B", 2, 3.0, 2.0, 2.0, 1.0, -1.0, 800.0, -400.0),
            (2, "A", 1, 1.0, 2.0, None, 1.0, None, 2400.0, None),
            (2, "B", 1, 3.0, 6.0, None, 3.0, None, 2400.0, None),
        ],
    )


def test_allocations_reconcile_with_profit_and_loss(spark, medium_folder):
    loans, profit_loss = read_inputs(
        spark, medium_folder, "loan_portfolio", "profit_loss"
    )
    allocated_columns = ["nii_crores", "opex_crores", "provisions_crores"]
    totals = (
        segment_profitability(loans, profit_loss)
        .groupBy("year", "month")
        .sum(*allocated_columns)
    )
    reported = profit_loss.filter("year >= 2022").select(
        "year", "month", "net_interest_income", "opex", "provisions"
    )
    assert_same_rows(
        values(totals), values(reported.toDF(*totals.columns).to(totals.schema))
    )


def test_unpaid_interest_is_suspended_during_npa_and_recognised_on_cure(spark):
    statuses = {
        1: "Active",
        2: "Active",
        3: "Active",
        4: "NPA",
        6: "NPA",
        7: "Active",
        8: "Closed",
    }
    loans = loan_table(
        spark,
        [loan(1, f"2024-0{month}", 1000, status) for month, status in statuses.items()],
    )
    receipts = {2: 500, 3: 4, 4: -9, 5: 7, 6: -2, 9: 99}.items()
    postings = table(
        spark,
        "collections",
        [posting(1, f"2024-0{month}", 0, amount) for month, amount in receipts] * 2,
    )
    assert values(
        build_interest_ledger(loans, postings).orderBy("month"), *LEDGER_AMOUNT_COLUMNS
    ) == [
        (1000, 0, 0, 0, 0, 0),
        (1000, 10, 500, 0, 0, 10),
        (1000, 10, 4, 6, 0, 10),
        (1000, 10, 0, 16, 16, -6),
        (1000, 20, 5, 31, 31, 5),
        (1000, 10, 0, 41, 0, 41),
        (0, 10, 0, 51, 0, 10),
    ]
