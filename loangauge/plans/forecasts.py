"""Loan book forecasts and models trained on its history."""

from pyspark.sql import DataFrame, SparkSession

from loangauge.models import (
    behaviour,
    clusters,
    collateral_prices,
    credit_loss,
    migration,
    value_at_risk,
    volumes,
)
from loangauge.operators import cashflows
from loangauge.sources.parquet import read_input, read_inputs


def cashflow_runoff(spark: SparkSession, folder: str) -> DataFrame:
    """Project interest, principal and balance of the performing book over the next three years."""
    return cashflows.cashflow_runoff(read_input(spark, folder, "loan_portfolio"))


def dpd_migration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the latest book's migration between DPD buckets over twelve months."""
    return migration.dpd_migration_forecast(read_input(spark, folder, "loan_portfolio"))


def lifetime_writeoff_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lifetime write-off probability and balance at risk for each DPD bucket."""
    return migration.lifetime_writeoff_risk(read_input(spark, folder, "loan_portfolio"))


def expected_credit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each live loan's expected credit loss and compare the total with booked provisions."""
    return credit_loss.expected_credit_loss(
        *read_inputs(spark, folder, "loan_portfolio", "collections", "profit_loss")
    )


def default_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the performing book's one-year default value at risk at four confidence levels."""
    return value_at_risk.default_value_at_risk(
        read_input(spark, folder, "loan_portfolio")
    )


def collateral_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly price index for each collateral class from repeat valuations."""
    return collateral_prices.collateral_price_index(
        read_input(spark, folder, "collateral_valuations")
    )


def collateral_index_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest indexed and unadjusted collateral values against the revaluations of the last six months."""
    return collateral_prices.backtest_price_index(
        read_input(spark, folder, "collateral_valuations")
    )


def indexed_collateral_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loan-to-value and unsecured balance per live loan and month, at that month's collateral prices."""
    return collateral_prices.indexed_cover(
        *read_inputs(spark, folder, "loan_portfolio", "collateral_valuations")
    )


def npa_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each performing loan's six-month default probability, evaluated on the last six months."""
    return behaviour.npa_risk_model(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )


def npa_risk_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gains table of predicted and actual default rates, and defaults captured, by risk score decile."""
    return behaviour.risk_gains(npa_risk_model(spark, folder))


def collection_ratio_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each loan's collection ratio (collected / due), evaluated on the latest month."""
    return behaviour.collection_ratio_model(
        *read_inputs(spark, folder, "collections", "loan_portfolio")
    )


def repayment_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group loans into four clusters by repayment behaviour."""
    return clusters.repayment_clusters(read_input(spark, folder, "collections"))


def volume_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the volume planning curve to each product's disbursements."""
    return volumes.volume_model_fit(read_input(spark, folder, "loan_portfolio"))


def disbursement_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each product's disbursements six months ahead, backtested on the last six months."""
    return volumes.disbursement_forecast(read_input(spark, folder, "loan_portfolio"))
