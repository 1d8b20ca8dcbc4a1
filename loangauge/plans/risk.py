"""Credit risk: portfolio movements and risk concentration."""

from pyspark.sql import DataFrame, SparkSession

from loangauge.operators import (
    collateral,
    concentration,
    history,
    movement,
    prudential,
    sketches,
    terms,
)
from loangauge.operators.book import get_latest_month
from loangauge.sources.parquet import read_input, read_inputs


def aum_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the monthly change in AUM into inflows and outflows."""
    return movement.aum_bridge(read_input(spark, folder, "loan_portfolio"))


def npa_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly change in non-performing balances and the slippage ratio."""
    return movement.npa_movement(read_input(spark, folder, "loan_portfolio"))


def roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-to-month loan transitions between days-past-due buckets, closure and write-off."""
    return movement.roll_rate_matrix(read_input(spark, folder, "loan_portfolio"))


def vintage_npa_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative NPA formation by disbursement quarter and months on book."""
    return movement.vintage_npa_curves(read_input(spark, folder, "loan_portfolio"))


def npa_resolution_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of non-performing loans upgraded, closed and written off, by months since becoming NPA."""
    return movement.npa_resolution_curves(read_input(spark, folder, "loan_portfolio"))


def par90_npa_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether PAR 90 is a leading indicator of the gross NPA ratio, by product and lag."""
    return movement.par90_npa_lead(read_input(spark, folder, "loan_portfolio"))


def delinquency_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's continuous delinquency periods and their outcomes."""
    return history.delinquency_spells(read_input(spark, folder, "loan_portfolio"))


def asset_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each month's loan book into standard, substandard and doubtful assets, with required provisions."""
    return prudential.asset_classification(read_input(spark, folder, "loan_portfolio"))


def collateral_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loan-to-value and unsecured balance for each live loan and month."""
    return collateral.collateral_cover(
        *read_inputs(spark, folder, "loan_portfolio", "collateral_valuations")
    )


def forced_sale_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each month's loan book by loan-to-value band, applying haircuts and excluding stale valuations."""
    loans, valuations = read_inputs(
        spark, folder, "loan_portfolio", "collateral_valuations"
    )
    return collateral.cover_by_ltv_band(
        collateral.collateral_cover(loans, valuations, collateral.FORCED_SALE_POLICY)
    )


def unsecured_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute the monthly change in unsecured balance to entries, exits, and balance and collateral changes."""
    loans, valuations = read_inputs(
        spark, folder, "loan_portfolio", "collateral_valuations"
    )
    return collateral.unsecured_bridge(
        collateral.collateral_cover(loans, valuations), get_latest_month(loans)
    )


def margin_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period in which a secured loan breached its loan-to-value limit, with the cause and outcome."""
    loans, valuations = read_inputs(
        spark, folder, "loan_portfolio", "collateral_valuations"
    )
    return collateral.margin_calls(
        collateral.collateral_cover(loans, valuations), get_latest_month(loans)
    )


def term_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months in which loans were live past contractual maturity, and loans with an unknown term."""
    return terms.term_overruns(
        *read_inputs(spark, folder, "loan_portfolio", "loan_agreements")
    )


def projected_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Project whether each live loan's instalments will repay it by maturity, and the residual balance."""
    return terms.projected_overruns(
        *read_inputs(spark, folder, "loan_portfolio", "loan_agreements")
    )


def maturity_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the latest live book by product and months to contractual maturity."""
    return terms.maturity_ladder(
        *read_inputs(spark, folder, "loan_portfolio", "loan_agreements")
    )


def geo_npa_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each geography's share of non-performing balances with its share of the loan book."""
    return concentration.geo_npa_concentration(
        read_input(spark, folder, "loan_portfolio")
    )


def borrower_level_npa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross NPA, treating all of a borrower's loans as non-performing if any one of them is."""
    return concentration.borrower_level_npa(read_input(spark, folder, "loan_portfolio"))


def top_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 borrowers by exposure for each month."""
    return concentration.top_borrowers(read_input(spark, folder, "loan_portfolio"))


def npa_by_size_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute risk metrics for the latest live book by loan size decile."""
    return concentration.npa_by_size_decile(read_input(spark, folder, "loan_portfolio"))


def approx_distinct_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct borrower counts, total and overdue, by geography over the trailing twelve months."""
    return sketches.approx_distinct_borrowers(
        read_input(spark, folder, "loan_portfolio")
    )


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of live balances by month and product."""
    return sketches.approx_balance_quantiles(
        read_input(spark, folder, "loan_portfolio")
    )


def approx_heavy_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: borrowers with a disproportionate share of a year's live loan rows."""
    return sketches.approx_heavy_borrowers(read_input(spark, folder, "loan_portfolio"))
