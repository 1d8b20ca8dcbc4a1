"""Maintenance of the loan book and its history: upserts, incremental refreshes, exports and gap filling."""

from pyspark.sql import DataFrame, SparkSession

from loangauge.jobs.bureau import export_to_bureau, exported_months
from loangauge.jobs.deliveries import (
    KPI_COLUMNS,
    IncrementalKpiTable,
    quarterly_deliveries,
    get_loan_book_table,
)
from loangauge.jobs.managed_book import consolidate_book
from loangauge.operators import history
from loangauge.session import new_checkpoint_path
from loangauge.sources.parquet import publish, read_input, read_inputs


def loan_book_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the quarterly deliveries sequentially into a table with one row per loan and month."""
    book_table = get_loan_book_table(spark, new_checkpoint_path(spark, "book"))
    with quarterly_deliveries(
        read_input(spark, folder, "loan_portfolio")
    ) as deliveries:
        for delivery in deliveries.values():
            book_table.merge(delivery)
    return book_table.read()


def incremental_kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the monthly KPI table after each quarterly delivery."""
    kpi_table = IncrementalKpiTable(spark, new_checkpoint_path(spark, "monthly-kpis"))
    loans = read_input(spark, folder, "loan_portfolio").select(*KPI_COLUMNS.names)
    with quarterly_deliveries(loans) as deliveries:
        for quarter, delivery in deliveries.items():
            kpi_table.refresh(quarter, delivery)
    return kpi_table.read()


def managed_book_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write own, purchased and partner loans as one consolidated book and return its monthly KPIs by source."""
    sources = read_inputs(
        spark, folder, "loan_portfolio", "loan_tape", "loan_csv_lines"
    )
    return consolidate_book(*sources, new_checkpoint_path(spark, "managed-book")).read(
        "kpis"
    )


def bureau_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every borrower's loan histories as yearly credit-bureau submissions, and read them back."""
    loans, collections = read_inputs(spark, folder, "loan_portfolio", "collections")
    return exported_months(
        export_to_bureau(loans, collections, new_checkpoint_path(spark, "bureau"))
    )


def loan_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each loan's history as intervals of unchanged status and days-past-due bucket."""
    status_history = history.build_status_history(
        read_input(spark, folder, "loan_portfolio")
    )
    return publish(status_history, new_checkpoint_path(spark, "status-history"))


def latest_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest non-null value of each field for each loan."""
    return history.get_last_known_values(read_input(spark, folder, "loan_portfolio"))


def interpolate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's monthly balances, with missing values interpolated."""
    return history.interpolate_balances(read_input(spark, folder, "loan_portfolio"))
