"""Headline figures and roll-ups for the dashboard."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loangauge.functions.lending import sum_balance, balance_pct, is_live, is_npa
from loangauge.functions.money import (
    cast_decimals_to_double,
    crores,
    exact,
    mean,
    pct,
    total,
)
from loangauge.functions.months import MONTH_KEYS, Month, is_in_month, month_index
from loangauge.operators.book import LOAN_MONTH_KEYS
from loangauge.operators.joins import stack
from loangauge.operators.kpis import monthly_book, par_columns
from loangauge.operators.series import sort_by_month, last_non_null_value
from loangauge.schemas import INT, TOTAL, build_schema
from loangauge.session import create_literal_df

EFFICIENCY_COLUMN = "collection_efficiency_pct"
MEAN_EFFICIENCY_CARD = "collection_eff_avg_pct"
REPORTING_YEAR = 2024

# Maps each card to its source KPI and column.
KPI_CARD_SOURCES = {
    "aum_latest_crores": ("aum_trend", "aum_crores"),
    "gnpa_latest_pct": ("npa_trend", "gnpa_pct"),
    "nnpa_latest_pct": ("npa_trend", "nnpa_pct"),
    MEAN_EFFICIENCY_CARD: ("collection_efficiency", EFFICIENCY_COLUMN),
    "nim_annualised_pct": ("nim", "nim_annualised_pct"),
    "cti_latest_pct": ("cost_to_income", "cost_to_income_pct"),
    "par30_latest_pct": ("par", "par_30_pct"),
    "par60_latest_pct": ("par", "par_60_pct"),
    "par90_latest_pct": ("par", "par_90_pct"),
    "yoy_disbursement_pct": ("disbursement_growth", "yoy_growth_pct"),
    "pcr_latest_pct": ("pcr", "pcr_from_metrics"),
}

CUBE_DIMENSIONS = {"product_type": "P", "customer_segment": "S", "geography": "G"}


def kpi_cards(spark: SparkSession, results: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row of headline figures from KPI results keyed by name; a card is null if its KPI is missing.

    Each card shows its own latest non-null value, so two cards may refer to different months. Collection
    efficiency has no monthly grain and shows the unweighted mean of its groups.
    """
    card_dfs = [
        create_literal_df(
            spark,
            build_schema(month_no=INT, **dict.fromkeys(KPI_CARD_SOURCES, DoubleType())),
        )
    ]
    for name, df in results.items():
        card_columns = {
            card: column
            for card, (kpi, column) in KPI_CARD_SOURCES.items()
            if kpi == name
        }
        if card_columns:
            month_columns = (
                []
                if MEAN_EFFICIENCY_CARD in card_columns
                else [month_index().alias("month_no")]
            )
            card_dfs.append(
                df.select(
                    *month_columns,
                    *(
                        F.col(column).alias(card)
                        for card, column in card_columns.items()
                    )
                )
            )
    agg_exprs = {
        card: last_non_null_value(card, F.col("month_no")) for card in KPI_CARD_SOURCES
    }
    agg_exprs[MEAN_EFFICIENCY_CARD] = mean(F.col(MEAN_EFFICIENCY_CARD).cast(TOTAL))
    return cast_decimals_to_double(
        stack(card_dfs).agg(*(expr.alias(card) for card, expr in agg_exprs.items()))
    )


def mean_efficiency_by(
    efficiency: DataFrame, dimension: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Average one year's ``collection_efficiency`` percentages by product or by geography.

    Groups are weighted equally regardless of size; see ``receivables.collection_trend`` for the weighted view.
    """
    groups = efficiency.filter(F.col("year") == year).groupBy(dimension)
    return cast_decimals_to_double(
        groups.agg(mean(F.col(EFFICIENCY_COLUMN).cast(TOTAL)).alias(EFFICIENCY_COLUMN))
    )


def par_buckets_latest(par: DataFrame) -> DataFrame:
    """Return the balance per days-past-due bucket for the latest month of a ``par`` result."""
    buckets = [name for name in par.columns if name.startswith("dpd_")]
    return par.orderBy(month_index().desc()).limit(1).select(*buckets)


def portfolio_mix(
    loans: DataFrame, dimensions: Sequence[str] = ("customer_segment", "geography")
) -> DataFrame:
    """Compute each dimension member's AUM and share of the latest month's live book."""
    latest = (
        monthly_book(loans)
        .select(*MONTH_KEYS, "book")
        .orderBy(month_index().desc())
        .first()
    )
    month, book_total = (
        (Month(latest.year, latest.month), latest.book)
        if latest
        else (Month.numbered(0), None)
    )
    members = (
        loans.filter(is_live() & is_in_month(month))
        .unpivot("outstanding_amount", list(dimensions), "dimension", "member")
        .groupBy("dimension", "member")
        .agg(
            crores(sum_balance()).alias("aum_crores"),
            pct(sum_balance(), exact(book_total or 0)).alias("share_pct"),
        )
    )
    return cast_decimals_to_double(members)


def year_to_date_summary(profit_loss: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute year-to-date income, cost, profit and collections by month, with cost-to-income and collection ratios."""
    pnl_columns = {
        "ytd_nii_crores": "net_interest_income",
        "ytd_opex_crores": "opex",
        "ytd_provisions_crores": "provisions",
        "ytd_pat_crores": "pat",
    }
    collection_columns = {"ytd_due": "amount_due", "ytd_collected": "amount_collected"}
    monthly_pnl, monthly_collections = (
        df.groupBy(MONTH_KEYS).agg(
            *(F.sum(source).alias(name) for name, source in columns.items())
        )
        for df, columns in (
            (profit_loss, pnl_columns),
            (collections, collection_columns),
        )
    )
    ytd_window = Window.partitionBy("year").orderBy("month")
    ytd_totals = {
        name: F.coalesce(F.sum(name).over(ytd_window), F.lit(0))
        for name in pnl_columns | collection_columns
    }
    ratios = {
        "ytd_cost_to_income_pct": pct("ytd_opex_crores", "ytd_nii_crores"),
        "ytd_collection_pct": pct("ytd_collected", "ytd_due"),
    }
    return sort_by_month(
        monthly_pnl.join(monthly_collections, MONTH_KEYS, "full")
        .withColumns(ytd_totals)
        .withColumns(ratios)
    )


def kpi_cube(loans: DataFrame) -> DataFrame:
    """Compute monthly size and risk metrics of the live book for every combination of product, segment and geography.

    ``grain`` encodes the dimensions in use, such as ``P-G``. A plain distinct count would replicate every
    loan id across all eight grouping sets. But a loan whose rows in a month all have the same attributes
    falls in one group per set, so its count is additive; only the few remaining loans keep their id.
    """
    dimensions = list(CUBE_DIMENSIONS)
    risk_columns = ["status", "dpd_bucket"]
    total_balance = sum_balance().alias("outstanding_amount")
    variants = (
        loans.filter(is_live())
        .groupBy(*LOAN_MONTH_KEYS, *dimensions, *risk_columns)
        .agg(total_balance)
    )
    has_multiple_variants = F.count("*").over(Window.partitionBy(LOAN_MONTH_KEYS)) > 1
    cells = (
        variants.withColumn(
            "split_loan_id", F.when(has_multiple_variants, F.col("loan_id"))
        )
        .groupBy(*MONTH_KEYS, *dimensions, *risk_columns, "split_loan_id")
        .agg(
            total_balance,
            F.count_if(F.col("split_loan_id").isNull()).alias("plain_loans"),
        )
    )
    grouping_sets = [
        [*MONTH_KEYS, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grain_codes = (
        F.when(F.grouping(name) == 0, code).otherwise("-")
        for name, code in CUBE_DIMENSIONS.items()
    )
    measures = [
        (total("plain_loans") + F.count_distinct("split_loan_id")).alias("loan_count"),
        crores(sum_balance()).alias("aum_crores"),
        balance_pct(is_npa()).alias("gnpa_pct"),
        *par_columns((30, 90)),
    ]
    cube = cells.groupingSets(grouping_sets, *MONTH_KEYS, *dimensions).agg(
        F.concat(*grain_codes).alias("grain"), *measures
    )
    return cast_decimals_to_double(
        cube.select(*MONTH_KEYS, "grain", *dimensions, *cube.columns[-len(measures) :])
    )
