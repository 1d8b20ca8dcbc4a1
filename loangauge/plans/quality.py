"""Data quality checks for incoming files and records."""

from pyspark.sql import DataFrame, SparkSession

from loangauge.jobs.screening import screen_loans, screen_received_lines
from loangauge.models import anomalies
from loangauge.operators import differences, history, quality
from loangauge.session import new_checkpoint_path
from loangauge.sources.csv_lines import accepted_records, validate_lines
from loangauge.sources.parquet import read_input, read_inputs


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incoming loan files and return the valid records with typed columns."""
    return accepted_records(validate_lines(read_input(spark, folder, "loan_csv_lines")))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid records from incoming loan files and return the quarantined lines."""
    lines = read_input(spark, folder, "loan_csv_lines")
    return screen_received_lines(
        lines, new_checkpoint_path(spark, "received")
    ).quarantine


def validate_loan_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid loan rows separately and count the violations of each rule."""
    validation_result = screen_loans(
        read_input(spark, folder, "loan_portfolio"),
        new_checkpoint_path(spark, "validated"),
    )
    return quality.count_rule_breaches(validation_result.quarantine)


def collections_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find unbilled live loans and postings with no matching live loan."""
    return quality.collections_reconciliation(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )


def dpd_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported days past due with those derived from unpaid instalments."""
    return quality.dpd_reconciliation(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )


def delivery_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each month's data arrived on time and how long it took to become final."""
    return quality.delivery_timeliness(read_input(spark, folder, "loan_portfolio"))


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the impact of restatements on each month's loan book and gross NPA ratio."""
    return quality.restatement_impact(read_input(spark, folder, "loan_portfolio"))


def book_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the current loan book against its snapshot as of the start of the latest month."""
    return differences.book_diff(read_input(spark, folder, "loan_portfolio"))


def restated_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of each loan-month field restated since the start of the latest month."""
    return differences.get_changed_fields(book_diff(spark, folder))


def month_spine_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months in which a live loan was not reported."""
    return history.find_reporting_gaps(read_input(spark, folder, "loan_portfolio"))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic stratified sample of the latest live book, with sampling weights."""
    return quality.audit_sample(read_input(spark, folder, "loan_portfolio"))


def loan_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan-month's anomaly score relative to its peer group, with the reason for the score."""
    return anomalies.loan_anomaly_scores(
        *read_inputs(spark, folder, "loan_portfolio", "collections")
    )
