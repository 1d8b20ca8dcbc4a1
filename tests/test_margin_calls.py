"""Tests of margin calls against hand-calculated results and an iterative reference implementation."""

import random
from decimal import Decimal

import pytest

from loangauge.functions.months import Month
from loangauge.operators.collateral import collateral_cover, margin_calls
from tests.support import loan, loan_table, periods, table, valuation, values

MONTHS = periods("2023-01", 12)


def compute_margin_calls(spark, histories, **thresholds):
    """Return sorted margin calls for loan histories given as monthly (balance, collateral value) pairs."""
    rows = [
        (n, period, *amounts)
        for n, history in enumerate(histories)
        for period, amounts in zip(MONTHS, history)
    ]
    loans = loan_table(
        spark, [loan(n, period, balance) for n, period, balance, _ in rows]
    )
    valuations = table(
        spark,
        "collateral_valuations",
        [
            valuation(n, 1, period, collateral_value)
            for n, period, _, collateral_value in rows
        ],
    )
    return sorted(
        values(
            margin_calls(
                collateral_cover(loans, valuations), Month(2023, 12), **thresholds
            )
        )
    )


def test_margin_call_causes_and_outcomes(spark):
    near_threshold = [
        (100, 100),
        (101, 100),
        (95, 100),
        (None, 100),
        (102, 100),
        (90, 100),
        (95, 100),
    ]
    revalued = [(80, 100), (80, 70), (80, 100), *[(80, None)] * 8, (80, 0)]
    pledged_late = [(50, None), (50, 10.05)]
    assert compute_margin_calls(spark, [near_threshold, revalued, pledged_late]) == [
        (0, 1, "2023-02", "2023-05", 3, 12, "balance", "repaid"),
        (1, 1, "2023-02", "2023-02", 1, 17, "revaluation", "topped_up"),
        (1, 2, "2023-12", "2023-12", 1, 80, "revaluation", "open"),
        (
            2,
            1,
            "2023-02",
            "2023-02",
            1,
            Decimal("40.96"),
            "first_valuation",
            "left_book",
        ),
    ]


@pytest.mark.parametrize(("call_pct", "release_pct"), [(100, 62.5), (75, 75)])
def test_margin_calls_match_reference_implementation(spark, call_pct, release_pct):
    rng = random.Random(2)
    histories = [
        [(rng.randint(-1, 8), rng.randint(0, 8)) for _ in MONTHS] for _ in range(60)
    ]
    expected = []
    for n, history in enumerate(histories):
        loan_calls, is_call_open = [], False
        for period, (balance, collateral_value) in zip(MONTHS, history):
            if not is_call_open and 100 * balance > call_pct * collateral_value:
                loan_calls.append([])
            is_call_open = (
                100 * balance
                > (release_pct if is_call_open else call_pct) * collateral_value
            )
            if is_call_open:
                loan_calls[-1].append(period)
        expected += [
            (n, call_no, months[0], months[-1], len(months))
            for call_no, months in enumerate(loan_calls, 1)
        ]
    assert [
        row[:5]
        for row in compute_margin_calls(
            spark, histories, call_pct=call_pct, release_pct=release_pct
        )
    ] == expected


def test_rejects_release_threshold_above_call_threshold(spark):
    with pytest.raises(ValueError, match="cannot be released"):
        compute_margin_calls(spark, [], call_pct=80, release_pct=90)
