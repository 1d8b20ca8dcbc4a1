"""Tests for the derived columns in the prepared tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loangauge.functions.months import Month
from loangauge.operators import derivations, planning, series
from tests.hand_worked import make_hand_calculated_tables
from tests.support import make_monthly_row, table, values


def to_decimals(*texts):
    return [text and Decimal(text) for text in texts]


def test_only_active_and_npa_loans_have_outstanding_balance(spark):
    statuses = ["Active", "NPA", "Closed", "active", None]
    rows = [
        {"status": status, "disbursed_amount": 10.01, "outstanding_factor": 0.5}
        for status in statuses
    ]
    loans_df = derivations.with_outstanding_amount(table(spark, "loan_tape", rows))
    assert values(loans_df, "outstanding_amount") == to_decimals(
        "5.01", "5.01", "0", "0", "0"
    )


def test_amount_due_falls_back_to_share_of_balance_without_emi(spark):
    dues_df = derivations.collection_dues(
        make_hand_calculated_tables(spark).loan_portfolio
    )
    assert values(dues_df, "loan_id", "amount_due") == list(
        zip([1, 2, 4, 5], to_decimals("26.57", "7", "9.98", "10"))
    )


def test_collection_ratio_is_clamped_and_capped_for_npa(spark):
    cases = [
        ("Active", 1.01, 0.5),
        ("Active", -0.1, 0.5),
        ("NPA", 0.9, 0.55),
        ("NPA", 0.9, None),
        ("NPA", None, 0.55),
    ]
    loan_tape_df = table(
        spark,
        "loan_tape",
        [dict(zip(("status", "collection_ratio", "npa_cap"), case)) for case in cases],
    )
    receipts_df = derivations.collection_receipts(
        loan_tape_df.withColumn("amount_due", F.lit(10))
    )
    assert values(receipts_df, "amount_collected") == to_decimals(
        "10", "0", "5.5", "9", None
    )


@pytest.mark.parametrize(
    ("income", "opex", "provisions", "expected"),
    [
        (3.75, 1.72, 0.44, ("0.40", "1.19", "31.73")),
        (3.69, 1.51, 0.44, ("0.44", "1.30", "35.23")),
        (0, 0.05, 0.06, ("0", "-0.11", "0")),
        (0, None, 0.06, (None, None, "0")),
        (2, None, 0.06, (None, None, None)),
    ],
)
def test_pnl_waterfall(spark, income, opex, provisions, expected):
    pnl_df = table(
        spark,
        "profit_loss",
        [{"net_interest_income": income, "opex": opex, "provisions": provisions}],
    )
    assert values(derivations.pnl_waterfall(pnl_df), "tax", "pat", "net_margin") == [
        tuple(to_decimals(*expected))
    ]


def test_interpolation_is_linear_between_anchors_and_constant_outside(spark):
    anchors = [
        make_monthly_row("2022-01", unit_id=1, gnpa_pct=3.2),
        make_monthly_row("2022-06", unit_id=1, gnpa_pct=3.8),
    ]
    month_range = Month(2021, 12), Month(2022, 7)
    interpolated_df = series.interpolate_monthly(
        table(spark, "gnpa_anchors", anchors), "gnpa_pct", ["unit_id"], month_range
    )
    expected = [3.2, 3.2, 3.32, 3.44, 3.56, 3.68, 3.8, 3.8]
    assert values(
        interpolated_df.orderBy("year", "month"), "gnpa_pct"
    ) == pytest.approx(expected)


def test_month_spine_returns_no_rows_for_empty_range(spark):
    assert values(
        series.expand_to_month_spine(spark.range(1), Month(2023, 12), Month(2024, 1))
    ) == [(0, 2023, 12), (0, 2024, 1)]
    assert (
        values(
            series.expand_to_month_spine(
                spark.range(1), Month(2024, 1), Month(2023, 12)
            )
        )
        == []
    )


def test_volume_projection_applies_linear_growth(spark):
    plans_df = table(
        spark,
        "volume_plans",
        [{"unit_id": 1, "product_type": "Home", "base_amount": 250}] * 2,
    )
    projected = {
        (row.year, row.month): row.projected_amount
        for row in planning.volume_projection(plans_df).collect()
    }
    assert len(projected) == 36
    assert [projected[2023, 3], projected[2024, 9]] == pytest.approx([318.6, 312.8])
