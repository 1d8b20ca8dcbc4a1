"""Tables derived from the loan tape and financial plans, and planned versus actual disbursements."""

from pyspark.sql import DataFrame, SparkSession

from loangauge.jobs import prepare
from loangauge.operators import derivations, planning
from loangauge.session import new_checkpoint_path
from loangauge.sources.csv_tables import export_csv, write_csv
from loangauge.sources.parquet import read_input, read_inputs


def prepare_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four reporting tables as CSV and return their control totals."""
    output_path = new_checkpoint_path(spark, "prepared")
    prepare.prepare_source_tables(spark, folder, output_path)
    return prepare.compute_control_totals(spark, output_path)


def build_loan_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tape's loans, with balances and instalments, as CSV. The returned DataFrame preserves empty strings."""
    loans = derivations.build_tape_tables(read_input(spark, folder, "loan_tape"))[
        "loan_portfolio"
    ]
    write_csv(loans, new_checkpoint_path(spark, "loan-portfolio"))
    return loans


def build_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Write the amounts due and collected for the tape's live loans as CSV."""
    collections = derivations.build_tape_tables(read_input(spark, folder, "loan_tape"))[
        "collections"
    ]
    return export_csv(collections, new_checkpoint_path(spark, "collections"))


def build_profit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Write each unit's planned monthly P&L as CSV."""
    profit_loss = derivations.build_profit_loss(
        *read_inputs(spark, folder, "income_plans", "plan_ratios")
    )
    return export_csv(profit_loss, new_checkpoint_path(spark, "profit-loss"))


def build_risk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write each unit's planned monthly NPA ratios as CSV."""
    risk_metrics = derivations.build_risk_metrics(
        *read_inputs(spark, folder, "gnpa_anchors", "plan_ratios")
    )
    return export_csv(risk_metrics, new_checkpoint_path(spark, "risk-metrics"))


def consolidated_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate the units' planned P&L and NPA ratios into a company-level plan."""
    income, ratios, anchors = read_inputs(
        spark, folder, "income_plans", "plan_ratios", "gnpa_anchors"
    )
    profit_loss = derivations.build_profit_loss(income, ratios)
    risk_metrics = derivations.build_risk_metrics(anchors, ratios)
    return planning.consolidated_plan(profit_loss, risk_metrics)


def loan_emi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 36-month EMI of each loan in the latest live book, at its own rate and two percentage points higher."""
    return derivations.reprice_loans(read_input(spark, folder, "loan_portfolio"))


def volume_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project monthly disbursements by unit and product."""
    return planning.volume_projection(read_input(spark, folder, "volume_plans"))


def plan_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare planned and actual new disbursements by product and month."""
    return planning.plan_vs_actual(
        *read_inputs(spark, folder, "volume_plans", "loan_portfolio")
    )


def new_disbursement_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return new disbursements by product and month, with growth measured over calendar months."""
    return planning.new_disbursement_growth(read_input(spark, folder, "loan_portfolio"))
