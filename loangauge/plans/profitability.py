"""Loan profitability and risk-based pricing analysis."""

from pyspark.sql import DataFrame, SparkSession

from loangauge.jobs.income import recognise_income
from loangauge.operators import pricing
from loangauge.session import new_checkpoint_path
from loangauge.sources.parquet import read_inputs, read_reporting_tables


def pricing_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each live loan with loans of the same product that have lower risk but a higher rate, or vice versa."""
    return pricing.pricing_inversions(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )


def segment_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate the monthly P&L across products, segments and geographies."""
    return pricing.segment_profitability(
        *read_inputs(spark, folder, "loan_portfolio", "profit_loss")
    )


def interest_income_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each loan's interest ledger and reconcile it with the reported net interest income."""
    return recognise_income(
        read_reporting_tables(spark, folder), new_checkpoint_path(spark, "income")
    ).read("reconciliation")
