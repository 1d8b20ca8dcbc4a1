"""Test value at risk against the closed-form solution, small exact cases and an independent Monte Carlo simulation."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from loangauge.functions.normal import normal_cdf, normal_quantile
from loangauge.models.value_at_risk import (
    ASSET_CORRELATION,
    CONFIDENCE_LEVELS_PCT,
    default_value_at_risk,
)
from loangauge.plans import load_sql_statement
from loangauge.sources.parquet import read_input
from tests.support import loan, loan_table, run_sql, values

NORMAL = NormalDist()
# Three of forty performing loans default within a year; a fourth defaults only after thirteen months.
HISTORY = [
    *(loan(-n, "2022-12") for n in range(1, 41)),
    *(loan(-n, "2023-12", status="NPA") for n in range(1, 4)),
    loan(-4, "2024-01", status="Written-off"),
]


def test_normal_cdf_matches_reference_and_quantile_inverts_it(spark):
    x = F.col("id") / 4
    for z_score, probability, quantile in values(
        spark.range(-16, 17), x, normal_cdf(x), normal_quantile(normal_cdf(x))
    ):
        assert probability == pytest.approx(
            NORMAL.cdf(z_score), abs=1e-7
        ) and quantile == pytest.approx(z_score, abs=1e-7)


def test_loans_of_same_borrower_default_together(spark):
    portfolio = [loan(n, "2024-01", 100, customer_id=1) for n in range(50)]
    result_df = default_value_at_risk(
        loan_table(
            spark, [*HISTORY, *portfolio, loan(99, "2024-01", 300, product_type="New")]
        )
    )
    assert values(result_df, "level_pct", "at_risk_crores") == [
        (50, 0),
        (90, 0),
        (95, 50),
        (99, 50),
    ]
    assert values(result_df, "exposure_crores", "expected_crores")[0] == pytest.approx(
        (53, 50 * 0.075)
    )


def test_granular_portfolio_converges_to_vasicek_closed_form(spark):
    portfolio = [loan(n, "2024-01", 100, customer_id=None) for n in range(3000)]
    actual = values(
        default_value_at_risk(loan_table(spark, [*HISTORY, *portfolio])),
        "at_risk_crores",
    )
    stressed_thresholds = (
        NORMAL.inv_cdf(0.075) + ASSET_CORRELATION**0.5 * NORMAL.inv_cdf(level / 100)
        for level in CONFIDENCE_LEVELS_PCT
    )
    assert actual == pytest.approx(
        [
            3000 * NORMAL.cdf(threshold / (1 - ASSET_CORRELATION) ** 0.5)
            for threshold in stressed_thresholds
        ],
        rel=0.02,
    )


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_quantiles_match_reference_simulation_regardless_of_row_order(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    rng = np.random.default_rng(0)
    exposures_pdf = (
        run_sql(folder, load_sql_statement("default_chances"))
        .to_pandas()
        .sort_values("borrower")
    )
    systematic_factor = ASSET_CORRELATION**0.5 * rng.normal(size=200_000)
    defaulted_exposure = np.zeros(200_000)
    for _, borrower_pdf in exposures_pdf.groupby("borrower"):
        asset_value = systematic_factor + (1 - ASSET_CORRELATION) ** 0.5 * rng.normal(
            size=len(systematic_factor)
        )
        for crores, default_probability in zip(
            borrower_pdf.crores, borrower_pdf.chance.clip(1e-15, 1 - 1e-15)
        ):
            defaulted_exposure += crores * (
                asset_value < NORMAL.inv_cdf(default_probability)
            )

    loans_df = read_input(spark, folder, "loan_portfolio")
    actual = default_value_at_risk(loans_df).collect()
    for level, exposure, expected_defaulted, value_at_risk in actual:
        tolerance = 0.05 * (level * (100 - level)) ** 0.5
        lower_bound, upper_bound = np.percentile(
            defaulted_exposure, [level - tolerance, level + tolerance]
        )
        assert (exposure, expected_defaulted) == pytest.approx(
            (exposures_pdf.crores.sum(), exposures_pdf.crores @ exposures_pdf.chance)
        )
        assert lower_bound - 1e-9 <= value_at_risk <= upper_bound + 1e-9
    assert default_value_at_risk(loans_df.repartition(5)).collect() == actual


def test_empty_portfolio_has_zero_value_at_risk(spark):
    assert values(default_value_at_risk(loan_table(spark, []))) == [
        (level, 0, 0, 0) for level in CONFIDENCE_LEVELS_PCT
    ]
