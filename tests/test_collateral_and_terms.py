"""Test collateral cover and loan terms against hand-calculated and brute-force results."""

import random

import pytest

from loangauge.functions.months import Month
from loangauge.operators.collateral import (
    EligibilityPolicy,
    collateral_cover,
    unsecured_bridge,
)
from loangauge.operators.intervals import interval_join
from loangauge.operators.terms import term_overruns
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_monthly_row,
    loan,
    loan_table,
    periods,
    measure_shuffle_writes,
    table,
    valuation,
    values,
)


def compute_cover(spark, loans, valuations, eligibility=EligibilityPolicy()):
    return collateral_cover(
        loan_table(spark, loans),
        table(spark, "collateral_valuations", valuations),
        eligibility,
    )


def number(row):
    return row["year"] * 12 + row["month"] - 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_nested_loop_join(spark, how):
    rng = random.Random(0)
    rows = [
        (key, year, month)
        for key in range(4)
        for year in (2022, 2023, 2024)
        for month in (1, 6, 12)
    ]
    starts = [rng.randrange(2019 * 12, 2026 * 12) for _ in range(60)]
    intervals = [
        (rng.randrange(3), start, rng.choice([None, start, start + 11, start + 40]))
        for start in starts
    ]
    expected = []
    for key, year, month in rows:
        month_index = year * 12 + month - 1
        matches = [
            (start, end)
            for interval_key, start, end in intervals
            if interval_key == key and start <= month_index <= (end or month_index)
        ]
        expected += [
            (key, year, month, *interval)
            for interval in matches or [(None, None)] * (how == "left")
        ]
    monthly_df = spark.createDataFrame(rows, "key int, year int, month int")
    intervals_df = spark.createDataFrame(
        intervals, "key int, valid_from int, valid_to int"
    )
    actual = values(
        interval_join(monthly_df, intervals_df, ["key"], range(2022, 2025), how)
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_valuation_is_forward_filled_until_next_non_null_value(spark):
    loans = [
        *(loan(1, period, 100) for period in periods("2023-10", 5)),
        loan(2, "2024-01", None),
        loan(3, "2024-01"),
    ]
    house_valuations = [
        valuation(1, 1, "2023-11", 80),
        valuation(1, 1, "2023-12", None),
        valuation(1, 1, "2024-02", -5),
    ]
    other_valuations = [
        valuation(1, 2, "2024-01", 720),
        valuation(2, 1, "2020-01", 9),
        valuation(9, 1, "2020-01", 9),
    ]
    cover_df = compute_cover(
        spark, loans, house_valuations * 2 + other_valuations
    ).orderBy("loan_id", "year", "month")
    assert [row[4:] for row in values(cover_df)] == [
        (0, 0, None, None, 100),
        (1, 80, 0, 125, 20),
        (1, 80, 1, 125, 20),
        (2, 800, 2, 12.5, 0),
        (2, 720, 1, 13.89, 0),
        (1, 9, 48, None, None),
        (0, 0, None, None, 100),
    ]


def test_applies_haircuts_by_asset_type_and_expires_stale_valuations(spark):
    loans = [loan(1, period) for period in periods("2023-11", 5)]
    valuations = [
        valuation(1, 1, "2023-11", 80.02),
        valuation(1, 2, "2023-12", 10) | {"asset_type": None},
    ]
    cover_df = compute_cover(
        spark,
        loans,
        valuations,
        EligibilityPolicy({"Property": 0.25}, max_age_months=2),
    ).orderBy("year", "month")
    assert list(map(float, values(cover_df, "collateral_value"))) == [
        60.02,
        70.02,
        70.02,
        10,
        0,
    ]


def test_cover_matches_brute_force_as_of_lookup(spark):
    tables = generate_edge_case_tables(seed=11)
    valuations = sorted(tables["collateral_valuations"], key=number)
    rows = compute_cover(spark, tables["loan_portfolio"], valuations).collect()
    for row in rows:
        history = (
            record
            for record in valuations
            if record["loan_id"] == row.loan_id and number(record) <= number(row)
        )
        latest = {
            record["asset_id"]: record
            for record in history
            if record["realisable_value"] is not None
        }.values()
        assert row.asset_count == len(latest)
        assert float(row.collateral_value) == pytest.approx(
            sum(max(record["realisable_value"], 0) for record in latest)
        )
        assert row.oldest_valuation_months == max(
            (number(row) - number(record) for record in latest), default=None
        )
    assert max(row.asset_count for row in rows) > 15


def test_cover_aggregates_assets_before_joining_loan_months(spark):
    loans = [loan(1, period) for period in periods("2022-01", 36)]
    valuations = [
        valuation(1, asset_id, f"{year}-0{1 + asset_id % 3}", 1)
        for asset_id in range(3000)
        for year in (2022, 2023)
    ]
    actual, shuffle_records, _ = measure_shuffle_writes(
        spark,
        lambda: values(compute_cover(spark, loans, valuations), "collateral_value"),
    )
    assert sorted(actual) == [1000, 2000, *[3000] * 34] and shuffle_records < 2.1 * len(
        valuations
    )


def test_unsecured_bridge_separates_repayment_from_revaluation(spark):
    secured_rows = [
        loan(1, period, balance)
        for period, balance in zip(periods("2023-12", 3), (100, 90, 50))
    ]
    rows_with_gap = [
        loan(2, "2023-12", 7),
        loan(2, "2024-01", None),
        loan(2, "2024-02", 5),
    ]
    cover_df = compute_cover(
        spark,
        secured_rows + rows_with_gap,
        [valuation(1, 1, "2023-12", 80), valuation(1, 1, "2024-01", 60)],
    )
    assert values(unsecured_bridge(cover_df, Month(2024, 2))) == [
        (2023, 12, 0, 27, 0, 0, 0, 27),
        (2024, 1, 27, 0, -7, -10, 20, 30),
        (2024, 2, 30, 5, 0, -30, 0, 5),
    ]


def test_term_overruns_handles_month_day_and_unknown_tenures(spark):
    tenures = {1: 12, 2: 360, 3: 240, 4: 241, 5: 0, 6: None, 7: -30, 99: 1}
    agreements = [
        make_monthly_row("2023-01", loan_id=loan_id, tenure_months=tenure)
        for loan_id, tenure in tenures.items()
    ]
    active_loans = [
        loan(loan_id, period)
        for loan_id in range(1, 9)
        for period in ("2023-12", "2024-01", "2024-03")
    ]
    closed_loans = [loan(loan_id, "2024-04", 0, "Closed") for loan_id in range(1, 10)]
    overruns_df = term_overruns(
        loan_table(spark, active_loans * 2 + closed_loans),
        table(spark, "loan_agreements", agreements),
    )
    assert sorted(
        values(
            overruns_df,
            "loan_id",
            "month",
            "finding",
            "term_months",
            "maturity_period",
            "months_over",
        )
    ) == [
        *(
            (loan_id, month, "overrun", 12, "2024-01", month - 1)
            for loan_id in (1, 2)
            for month in (1, 3)
        ),
        *((loan_id, 3, "unknown_term", None, None, None) for loan_id in range(4, 9)),
    ]
    assert (
        overruns_df._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    )
