"""The nine key performance indicators (KPIs) of the monthly report.

Inputs are not deduplicated, so duplicate and restated rows are included. Pass ``book.current_book(loans)`` to
report on the latest versions only. Loans are aggregated before any join or sort, so the
unpartitioned windows here process one row per calendar month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    DPD_BUCKETS,
    PAR_THRESHOLDS,
    sum_balance,
    balance_pct,
    is_live,
    is_npa,
    is_overdue,
)
from loangauge.functions.money import (
    LAKHS_PER_CRORE,
    cast_decimals_to_double,
    crores,
    growth_pct,
    pct,
)
from loangauge.functions.months import MONTH_KEYS, period
from loangauge.operators.book import LOAN_MONTH_KEYS
from loangauge.operators.ordering import rank_with_totals
from loangauge.operators.series import sort_by_month, shift_by_months
from loangauge.operators.spreading import reduce_by_loan, spread, tasks_for


def monthly_rollup(loans: DataFrame) -> DataFrame:
    """Sum loan amounts by month, status and days past due, keeping the original column names.

    The monthly KPIs give the same results on this small table as on the loans, so a single scan can
    feed them all. Live statuses are preserved and all others are mapped to null.
    """
    return loans.groupBy(
        *MONTH_KEYS, F.when(is_live(), F.col("status")).alias("status"), "dpd_bucket"
    ).agg(
        F.sum("outstanding_amount").alias("outstanding_amount"),
        F.sum("disbursed_amount").alias("disbursed_amount"),
    )


def monthly_book(loans: DataFrame) -> DataFrame:
    """Return each month's live ``book`` and ``npa`` balance, in lakhs. ``book`` is null if all amounts are null."""
    live_by_month = loans.filter(is_live()).groupBy(MONTH_KEYS)
    return live_by_month.agg(
        F.sum("outstanding_amount").alias("book"), sum_balance(is_npa()).alias("npa")
    )


def cumulative_provisions(profit_loss: DataFrame) -> DataFrame:
    """Return each month's ``provisions`` and their running total from the first P&L month, in crores."""
    running_total = F.sum("provisions").over(
        Window.orderBy(*MONTH_KEYS).rowsBetween(Window.unboundedPreceding, 0)
    )
    return profit_loss.select(
        *MONTH_KEYS, "provisions", running_total.alias("cumulative_provisions_cr")
    )


def margin_columns(book_lakhs: Column) -> list[Column]:
    """Build the monthly and annualised margin columns: net interest income divided by the unrounded book."""
    income_lakhs = F.col("net_interest_income") * LAKHS_PER_CRORE
    return [
        pct(income_lakhs, book_lakhs, places=4).alias("nim_monthly_pct"),
        pct(income_lakhs * 12, book_lakhs).alias("nim_annualised_pct"),
    ]


def par_columns(thresholds: Sequence[int] = PAR_THRESHOLDS) -> list[Column]:
    """Build aggregate columns for the percentage of the balance at or above each days-past-due threshold."""
    return [
        balance_pct(is_overdue(days)).alias(f"par_{days}_pct") for days in thresholds
    ]


def efficiency_columns(due: Column, collected: Column) -> list[Column]:
    """Build columns for the totals due and collected, in lakhs, and the collection efficiency percentage."""
    return [
        due.alias("total_due"),
        collected.alias("total_collected"),
        pct(collected, due).alias("collection_efficiency_pct"),
    ]


def aum_trend(loans: DataFrame) -> DataFrame:
    """Return monthly assets under management (the live book), in crores."""
    return sort_by_month(
        monthly_book(loans).select(
            *MONTH_KEYS, crores("book").alias("aum_crores"), period()
        )
    )


def npa_trend(risk_metrics: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each month's reported NPA ratios and the gross NPA ratio computed from the loans, for reconciliation."""
    portfolio_gnpa = pct("npa", "book").alias("portfolio_gnpa_pct")
    monthly_metrics = risk_metrics.join(monthly_book(loans), MONTH_KEYS, "left")
    return sort_by_month(
        monthly_metrics.select(
            *MONTH_KEYS, period(), "gnpa_pct", "nnpa_pct", "pcr_pct", portfolio_gnpa
        )
    )


def collection_efficiency(
    collections: DataFrame,
    loans: DataFrame,
    by: Sequence[str] = ("product_type", "geography"),
) -> DataFrame:
    """Compute the percentage of dues collected by year and loan attributes, sorted descending within each year.

    A posting counts once for every loan row with the same loan and month. Both sides are pre-aggregated
    and the posting amounts are multiplied by the loan row count, which avoids a many-to-many join.
    Both sides grow with the book, so a sort-merge join hint prevents a broadcast based on a low size estimate.
    A large book is then repartitioned by loan, so each task counts its own distinct loans and shuffles only totals.
    """
    amount_aggs = F.sum("amount_due").alias("due"), F.sum("amount_collected").alias(
        "collected"
    )
    row_count = F.count("*").alias("copies")
    num_partitions = tasks_for(collections, loans)
    posting_totals = reduce_by_loan(
        collections,
        lambda df: df.groupBy(LOAN_MONTH_KEYS).agg(*amount_aggs),
        num_partitions,
        LOAN_MONTH_KEYS,
    )
    loan_row_counts = reduce_by_loan(
        loans,
        lambda df: df.groupBy(*LOAN_MONTH_KEYS, *by).agg(row_count),
        num_partitions,
        LOAN_MONTH_KEYS,
    )
    due, collected = (
        F.sum(F.col(name) * F.col("copies")) for name in ("due", "collected")
    )
    efficiency_by_group = (
        spread(
            posting_totals.join(loan_row_counts.hint("merge"), LOAN_MONTH_KEYS),
            num_partitions,
        )
        .groupBy("year", *by)
        .agg(
            F.count_distinct("loan_id").alias("loan_count"),
            *efficiency_columns(due, collected),
        )
    )
    efficiency_desc = F.desc_nulls_last("collection_efficiency_pct")
    return cast_decimals_to_double(efficiency_by_group).orderBy(
        "year", efficiency_desc, *map(F.asc_nulls_last, by)
    )


def nim(profit_loss: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute each month's net interest margin on the same month's live book."""
    return sort_by_month(
        profit_loss.join(monthly_book(loans), MONTH_KEYS).select(
            *MONTH_KEYS,
            period(),
            F.col("net_interest_income").alias("nii_crores"),
            crores("book").alias("aum_crores"),
            *margin_columns(F.col("book")),
        )
    )


def cost_to_income(profit_loss: DataFrame) -> DataFrame:
    """Return the monthly P&L with operating cost as a percentage of net interest income."""
    return sort_by_month(
        profit_loss.select(
            *MONTH_KEYS,
            period(),
            F.col("net_interest_income").alias("nii_crores"),
            *(
                F.col(line_item).alias(f"{line_item}_crores")
                for line_item in ("opex", "provisions", "pat")
            ),
            F.col("net_margin").alias("net_margin_pct"),
            pct("opex", "net_interest_income").alias("cost_to_income_pct"),
        )
    )


def par(
    loans: DataFrame,
    thresholds: Sequence[int] = PAR_THRESHOLDS,
    buckets: Sequence[int] = DPD_BUCKETS,
) -> DataFrame:
    """Compute monthly portfolio at risk: the share of the live book at or past each threshold, and crores per bucket.

    Buckets use an exact match, so a loan 45 days past due counts towards PAR 30 but falls in no bucket.
    """
    monthly_par = (
        monthly_rollup(loans.filter(is_live()))
        .groupBy(MONTH_KEYS)
        .agg(
            period(),
            crores(F.sum("outstanding_amount")).alias("total_aum_crores"),
            *par_columns(thresholds),
            *(
                crores(sum_balance(F.col("dpd_bucket") == days)).alias(f"dpd_{days}_cr")
                for days in buckets
            ),
        )
    )
    return sort_by_month(monthly_par)


def disbursement_growth(loans: DataFrame, calendar: bool = False) -> DataFrame:
    """Sum disbursed amounts by month and compute month-over-month and year-over-year growth on the rounded crores.

    Lags are row-based by default, so a month without loans shifts the comparison; set ``calendar`` to lag by calendar
    months. A loan counts in every month it appears: ``planning.new_disbursement_growth`` counts it once.
    """
    amount_col = "disbursement_crores"
    monthly_totals = loans.groupBy(MONTH_KEYS).agg(
        period(), crores(F.sum("disbursed_amount")).alias(amount_col)
    )
    lag_columns = {
        name: (
            shift_by_months(amount_col, -offset)
            if calendar
            else F.lag(amount_col, offset).over(Window.orderBy(*MONTH_KEYS))
        )
        for name, offset in (("prev_month_dis", 1), ("prev_year_dis", 12))
    }
    growth_columns = {
        "mom_growth_pct": growth_pct(amount_col, "prev_month_dis"),
        "yoy_growth_pct": growth_pct(amount_col, "prev_year_dis"),
    }
    return sort_by_month(
        monthly_totals.withColumns(lag_columns).withColumns(growth_columns)
    )


def pcr(risk_metrics: DataFrame, profit_loss: DataFrame) -> DataFrame:
    """Return each month's reported provision coverage ratio with the monthly and cumulative provisions."""
    return sort_by_month(
        risk_metrics.join(cumulative_provisions(profit_loss), MONTH_KEYS).select(
            *MONTH_KEYS,
            period(),
            "gnpa_pct",
            "nnpa_pct",
            F.col("pcr_pct").alias("pcr_from_metrics"),
            F.col("provisions").alias("monthly_provisions_cr"),
            "cumulative_provisions_cr",
        )
    )


def top_geo_npa(loans: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` geographies by non-performing balance, summed across all months.

    Shares and ranks are computed on the rounded crores, so they are consistent with the displayed amounts.
    """
    amount_col = "npa_outstanding_crores"
    npa_by_geography = (
        loans.filter(is_npa())
        .groupBy("geography")
        .agg(
            crores(F.sum("outstanding_amount")).alias(amount_col),
            F.count("*").alias("npa_loan_count"),
        )
    )
    ranked = rank_with_totals(
        npa_by_geography, by=amount_col, totals=[amount_col]
    ).select(
        *npa_by_geography.columns,
        pct(amount_col, f"total_{amount_col}").alias("npa_contribution_pct"),
        F.col("rank").alias("npa_rank"),
    )
    sort_order = (
        F.desc_nulls_last("npa_contribution_pct"),
        F.desc_nulls_last(amount_col),
        F.asc_nulls_last("geography"),
    )
    return cast_decimals_to_double(ranked.orderBy(*sort_order).limit(n))
