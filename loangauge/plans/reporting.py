"""KPIs, summaries and ratios for the monthly report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loangauge.functions.lending import is_live
from loangauge.jobs.dashboard import publish_dashboard_feed
from loangauge.jobs.kpi_batch import STANDARD_KPIS, KpiInputs, run_kpi_batch, sql_kpi
from loangauge.operators import kpis, margins, prudential, series, summaries
from loangauge.session import run_in_parallel, materialize, new_checkpoint_path
from loangauge.sources.parquet import read_input, read_inputs, read_reporting_tables

# Example of a user-defined KPI. Both sides are aggregated before the join, as in the built-in KPIs.
EFFICIENCY_BY_SEGMENT_SQL = """
WITH postings AS (
    SELECT loan_id, year, month, sum(amount_due) AS due, sum(amount_collected) AS collected
    FROM collections
    GROUP BY ALL
), loan_rows AS (
    SELECT loan_id, year, month, customer_segment, count(*) AS copies
    FROM loan_portfolio
    GROUP BY ALL
), segments AS (
    SELECT year, customer_segment, count(DISTINCT loan_id) AS loan_count,
           sum(due * copies) AS due, sum(collected * copies) AS collected
    FROM postings JOIN loan_rows USING (loan_id, year, month)
    GROUP BY ALL
)
SELECT year, customer_segment, loan_count, double(due) AS total_due, double(collected) AS total_collected,
       double(pct(collected, due)) AS collection_efficiency_pct
FROM segments
"""


def aum_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly assets under management (AUM), in crores."""
    return kpis.aum_trend(read_input(spark, folder, "loan_portfolio"))


def npa_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return reported NPA ratios alongside the gross NPA ratio derived from loan-level data."""
    return kpis.npa_trend(*read_inputs(spark, folder, "risk_metrics", "loan_portfolio"))


def collection_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute collection efficiency (collected / due) by year, product and geography."""
    return kpis.collection_efficiency(
        *read_inputs(spark, folder, "collections", "loan_portfolio")
    )


def nim(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly and annualised net interest margin for each month."""
    return kpis.nim(*read_inputs(spark, folder, "profit_loss", "loan_portfolio"))


def cost_to_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly P&L with operating cost as a share of income."""
    return kpis.cost_to_income(read_input(spark, folder, "profit_loss"))


def par(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly portfolio at risk (PAR) at 30+, 60+ and 90+ days past due, and the balance per bucket."""
    return kpis.par(read_input(spark, folder, "loan_portfolio"))


def disbursement_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Sum disbursed amounts over each month's rows, with month-over-month and year-over-year growth."""
    return kpis.disbursement_growth(read_input(spark, folder, "loan_portfolio"))


def pcr(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported provision coverage ratio alongside monthly and cumulative provisions."""
    return kpis.pcr(*read_inputs(spark, folder, "risk_metrics", "profit_loss"))


def top_geo_npa(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five geographies by non-performing balance."""
    return kpis.top_geo_npa(read_input(spark, folder, "loan_portfolio"))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eleven headline metrics as a single row."""
    inputs = KpiInputs(read_reporting_tables(spark, folder))
    card_kpis = dict(summaries.KPI_CARD_SOURCES.values())

    def build_kpi(kpi: str) -> DataFrame:
        """Build a KPI. Only the rollup and the one large join run eagerly, in parallel; the rest stays lazy."""
        kpi_df = STANDARD_KPIS[kpi](inputs)
        return materialize(kpi_df) if kpi == "collection_efficiency" else kpi_df

    return summaries.kpi_cards(
        spark,
        dict(
            zip(
                card_kpis,
                run_in_parallel(spark, *(partial(build_kpi, kpi) for kpi in card_kpis)),
            )
        ),
    )


def collection_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean collection efficiency by product for the reporting year."""
    return summaries.mean_efficiency_by(
        collection_efficiency(spark, folder), "product_type"
    )


def collection_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean collection efficiency by geography for the reporting year."""
    return summaries.mean_efficiency_by(
        collection_efficiency(spark, folder), "geography"
    )


def par_buckets_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live balance in each days-past-due bucket for the latest month."""
    return summaries.par_buckets_latest(par(spark, folder))


def mean_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean balance, rate and instalment of live loan rows by year and product, ignoring nulls."""
    mean_columns = {
        "mean_outstanding": "outstanding_amount",
        "mean_interest_rate": "interest_rate",
        "mean_emi": "emi_amount",
    }
    live_loans = read_input(spark, folder, "loan_portfolio").filter(is_live())
    return series.mean_non_null(live_loans, mean_columns, by=["year", "product_type"])


def year_to_date_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute calendar year-to-date income, cost, profit and collections for each month."""
    return summaries.year_to_date_summary(
        *read_inputs(spark, folder, "profit_loss", "collections")
    )


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate portfolio size and risk for every combination of product, segment and geography."""
    return summaries.kpi_cube(read_input(spark, folder, "loan_portfolio"))


def portfolio_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the latest live book by customer segment and by geography."""
    return summaries.portfolio_mix(read_input(spark, folder, "loan_portfolio"))


def nnpa_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the net NPA ratio from loan-level data and cumulative provisions."""
    return prudential.nnpa_derived(
        *read_inputs(spark, folder, "loan_portfolio", "profit_loss")
    )


def pcr_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Derive provision coverage as cumulative provisions divided by the non-performing balance."""
    return prudential.pcr_derived(
        *read_inputs(spark, folder, "loan_portfolio", "profit_loss")
    )


def car_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Check the capital adequacy ratio against the regulatory minimum."""
    return prudential.car_compliance(read_input(spark, folder, "risk_metrics"))


def risk_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag months with stressed gross NPA and check provision coverage against its target band."""
    return prudential.risk_flags(read_input(spark, folder, "risk_metrics"))


def cost_of_funds_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported cost of funds by month."""
    return margins.cost_of_funds_trend(read_input(spark, folder, "risk_metrics"))


def nim_average_aum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net interest margin on the average of opening and closing AUM."""
    return margins.nim_average_aum(
        *read_inputs(spark, folder, "profit_loss", "loan_portfolio")
    )


def stressed_nim(spark: SparkSession, folder: str) -> DataFrame:
    """Stress-test net interest margin for funding shocks and non-payment of overdue loans."""
    return margins.stressed_nim(
        *read_inputs(spark, folder, "loan_portfolio", "profit_loss")
    )


def yield_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's balance-weighted lending rate and its spread over the cost of funds."""
    return margins.yield_spread(
        *read_inputs(spark, folder, "loan_portfolio", "risk_metrics")
    )


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly table used by all trend charts."""
    return publish_dashboard_feed(
        read_reporting_tables(spark, folder),
        new_checkpoint_path(spark, "dashboard-feed"),
    )


def efficiency_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute collection efficiency by year and segment with a custom SQL KPI, run like a built-in one."""
    kpi_name = "efficiency_by_segment"
    registry = {**STANDARD_KPIS, kpi_name: sql_kpi(EFFICIENCY_BY_SEGMENT_SQL)}
    (result,) = run_kpi_batch(
        read_reporting_tables(spark, folder),
        new_checkpoint_path(spark, "kpis"),
        registry,
        [kpi_name],
    )
    return result.required()
