"""Collections, arrears and recoveries."""

from pyspark.sql import DataFrame, SparkSession

from loangauge.operators import cashflows, receivables
from loangauge.sources.parquet import read_input, read_inputs


def collection_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute company-wide collection efficiency by month."""
    return receivables.collection_trend(read_input(spark, folder, "collections"))


def collection_by_dpd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute collection efficiency by days past due at the start of the month."""
    return receivables.collection_by_dpd(
        *read_inputs(spark, folder, "collections", "loan_portfolio")
    )


def arrears_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan's running arrears balance."""
    return receivables.arrears_ledger(read_input(spark, folder, "collections"))


def arrears_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Return unpaid instalments with their age."""
    return receivables.arrears_ageing(read_input(spark, folder, "collections"))


def collections_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 overdue loans by arrears in each geography."""
    return receivables.collections_worklist(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )


def early_warning_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Find loans reported as current that were underpaid for three consecutive months."""
    return receivables.early_warning_loans(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )


def writeoff_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate write-offs and subsequent recoveries by quarter and product."""
    return receivables.writeoff_recovery(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )


def prepayment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly and annualised prepayment rates as a share of each product's scheduled balance."""
    return cashflows.prepayment_rates(read_input(spark, folder, "loan_portfolio"))


def realised_loan_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the internal rate of return of each terminated loan."""
    return cashflows.realised_loan_yield(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )
