"""Test the collateral price index against synthetic prices, a reference least-squares fit and held-out valuations."""

import math
import random

import numpy as np
import pytest

from loangauge.models.collateral_prices import (
    PriceIndex,
    PricePath,
    collateral_price_index,
    fit_price_index,
    backtest_price_index,
    indexed_cover,
    build_revaluation_pairs,
)
from loangauge.operators.collateral import collateral_cover
from loangauge.plans.forecasts import collateral_index_backtest
from loangauge.sources.parquet import read_inputs
from tests.support import (
    assert_same_rows,
    loan,
    loan_table,
    periods,
    measure_shuffle_writes,
    table,
    valuation,
    values,
)

MONTHS = periods("2022-01", 24)
FIRST_MONTH_INDEX = 2022 * 12


def make_valuations_df(spark, rows):
    return table(spark, "collateral_valuations", rows)


def generate_valuations(prices, asset_type, asset_ids, seed=0):
    """Generate valuations in three random months per asset, scaling ``prices`` by a random asset size."""
    rng = random.Random(seed)
    return [
        valuation(
            asset_id % 7, asset_id, MONTHS[offset], round(size * prices[offset], 2)
        )
        | {"asset_type": asset_type}
        for asset_id in asset_ids
        for size in [rng.uniform(1e3, 1e5)]
        for offset in rng.sample(range(len(prices)), 3)
    ]


def test_index_recovers_crash_and_steady_decline_regardless_of_asset_mix(spark):
    crash_prices = [100] * 10 + [70] * 14
    decline_prices = [100 * 0.98**offset for offset in range(24)]
    rows = generate_valuations(
        crash_prices, "Property", range(300)
    ) + generate_valuations(decline_prices, "Vehicle", range(300, 600))
    actual = values(
        collateral_price_index(make_valuations_df(spark, rows * 2), stiffness=1e-6)
    )
    assert [row[3] for row in actual] == pytest.approx(
        crash_prices + decline_prices, abs=0.01
    )
    assert (
        actual[0][:3] == ("Property", 2022, 1) and sum(row[4] for row in actual) == 1200
    )


def test_fit_matches_least_squares_on_unaggregated_pairs(spark):
    rng, stiffness = random.Random(1), 3
    intervals = [
        sorted(rng.sample([0, 1, 2, 5, 6, 11, 12, 13, 20], 2)) for _ in range(200)
    ]
    log_changes = [rng.gauss(0.01 * (end - start), 0.1) for start, end in intervals]
    rows = [
        ("Stock", FIRST_MONTH_INDEX + start, FIRST_MONTH_INDEX + end, log_change)
        for (start, end), log_change in zip(intervals, log_changes)
    ]
    pairs_df = spark.createDataFrame(
        rows, "asset_class string, before int, after int, log_change double"
    )
    price_path = fit_price_index(pairs_df, stiffness).paths["Stock"]

    design_matrix = [
        [end - start, *(start <= offset < end for offset in range(20))]
        for start, end in intervals
    ]
    ridge_penalty = math.sqrt(stiffness) * np.eye(21)[1:]
    drift, *monthly_deviations = np.linalg.lstsq(
        np.vstack([design_matrix, ridge_penalty]), [*log_changes, *[0] * 20], rcond=None
    )[0]
    assert (price_path.first, price_path.drift) == (
        FIRST_MONTH_INDEX,
        pytest.approx(drift),
    )
    assert price_path.departures == pytest.approx(
        [0, *np.cumsum(monthly_deviations)], abs=1e-9
    )


def test_skips_invalid_valuations_and_clips_outliers(spark):
    history = [
        valuation(1, 1, period, value)
        for period, value in zip(MONTHS, (10, None, 0, -5, 1000))
    ]
    mixed_type_rows = [
        valuation(2, 1, MONTHS[0], 8) | {"asset_type": None},
        valuation(2, 1, MONTHS[1], 4),
    ]
    price_paths = fit_price_index(
        build_revaluation_pairs(make_valuations_df(spark, history + mixed_type_rows))
    ).paths
    drifts = {
        asset_class: price_path.drift for asset_class, price_path in price_paths.items()
    }
    assert drifts == pytest.approx(
        {"Property": math.log(3) / 4, "Other": math.log(0.5)}
    )


def test_value_tracks_asset_class_index_until_next_valuation(spark):
    index = PriceIndex({"Vehicle": PricePath(math.log(0.5), FIRST_MONTH_INDEX, [0.0])})
    vehicle_valuations = [
        valuation(1, 1, MONTHS[offset], value) | {"asset_type": "Vehicle"}
        for offset, value in ((1, 80), (4, 30))
    ]
    loans = [*(loan(1, period, 60) for period in MONTHS[:5]), loan(1, MONTHS[5], None)]
    cover_df = indexed_cover(
        loan_table(spark, loans),
        make_valuations_df(
            spark, [*vehicle_valuations, valuation(1, 2, MONTHS[2], 10)]
        ),
        index,
    )
    assert [row[4:] for row in values(cover_df.orderBy("month"))] == [
        (0, 0, None, 60),
        (80, 80, 75, 0),
        (90, 50, 120, 10),
        (90, 30, 200, 30),
        (40, 40, 150, 20),
        (40, 25, None, None),
    ]


def test_flat_index_matches_unindexed_cover(spark, awkward_folder):
    tables = read_inputs(
        spark, awkward_folder, "loan_portfolio", "collateral_valuations"
    )
    unindexed_rows = values(
        collateral_cover(*tables).drop("asset_count", "oldest_valuation_months")
    )
    assert_same_rows(
        values(indexed_cover(*tables, PriceIndex({})).drop("collateral_value")),
        unindexed_rows,
    )
    indexed_rows = values(indexed_cover(*tables))
    assert_same_rows(
        [row[:5] for row in indexed_rows], [row[:5] for row in unindexed_rows]
    )
    assert min(row[5] for row in indexed_rows) == 0


def test_indexed_cover_aggregates_assets_before_joining_loan_months(spark):
    loans_df = loan_table(spark, [loan(1, period) for period in MONTHS])
    valuations = [
        valuation(1, asset_id, MONTHS[asset_id % 3 + offset], 1)
        for asset_id in range(3000)
        for offset in (0, 12)
    ]
    cover_df = indexed_cover(loans_df, make_valuations_df(spark, valuations))
    actual, shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: values(cover_df, "indexed_value")
    )
    assert sorted(actual) == [1000, 2000, *[3000] * 22] and shuffle_records < 2.1 * len(
        valuations
    )


def test_backtest_excludes_holdout_months_from_training(spark):
    flat_valuations = [valuation(1, 1, MONTHS[offset], 100) for offset in (0, 12)]
    actual = values(
        backtest_price_index(
            make_valuations_df(
                spark, [*flat_valuations, valuation(1, 1, MONTHS[23], 50)]
            )
        )
    )
    assert actual == [("Property", 1, 69.31, 69.31, 69.31, 69.31)]


def test_indexed_values_predict_revaluations_better_than_carried_values(
    spark, large_folder
):
    rows = collateral_index_backtest(spark, large_folder).collect()
    carried_error, indexed_error = (
        sum(row.revaluation_count * row[f"{method}_error_pct"] for row in rows)
        for method in ("carried", "indexed")
    )
    assert indexed_error < 0.75 * carried_error
    assert all(
        abs(row.indexed_bias_pct) < 3 for row in rows if row.revaluation_count > 300
    )
