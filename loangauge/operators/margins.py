"""Margin metrics: cost of funds, net interest margin and yield spread."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    ACTIVE,
    sum_balance,
    has_status,
    is_live,
    is_overdue,
)
from loangauge.functions.money import (
    LAKHS_PER_CRORE,
    cast_decimals_to_double,
    crores,
    exact,
    safe_divide,
    total,
)
from loangauge.functions.months import MONTH_KEYS, period
from loangauge.operators.book import current_book
from loangauge.operators.kpis import margin_columns, monthly_book
from loangauge.operators.series import sort_by_month, shift_by_months

FUNDING_SHOCKS_BPS = (0, 100, 200, 300)
SLIPPAGE_SHOCKS_PCT = (0, 25, 50)

# Divisor that converts (lakhs * annual basis points) to crores per month.
LAKH_BPS_PER_MONTHLY_CRORE = LAKHS_PER_CRORE * 10_000 * 12


def cost_of_funds_trend(risk_metrics: DataFrame) -> DataFrame:
    """Return each month's reported cost of funds, in percent."""
    return sort_by_month(risk_metrics.select(*MONTH_KEYS, period(), "cost_of_funds"))


def nim_average_aum(profit_loss: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute net interest margin on the average of the opening and closing book, or on whichever is not null.

    A growing book earns its income on less than its closing balance, so using that balance understates the margin.
    """
    monthly_balances = monthly_book(loans).withColumn(
        "opening", shift_by_months("book", -1)
    )
    average_balance = F.coalesce(
        (F.col("opening") + F.col("book")) * exact(0.5), "book", "opening"
    )
    return sort_by_month(
        profit_loss.join(monthly_balances, MONTH_KEYS).select(
            *MONTH_KEYS,
            period(),
            F.col("net_interest_income").alias("nii_crores"),
            crores(average_balance).alias("average_aum_crores"),
            *margin_columns(average_balance),
        )
    )


def stressed_nim(
    loans: DataFrame,
    profit_loss: DataFrame,
    shocks_bps: Sequence[int] = FUNDING_SHOCKS_BPS,
    slippages_pct: Sequence[int] = SLIPPAGE_SHOCKS_PCT,
) -> DataFrame:
    """Compute monthly NIM for each funding cost shock and slippage (share of overdue loans that stop paying interest)."""
    interest = F.col("outstanding_amount") * F.col("interest_rate")
    scenarios = (
        current_book(loans)
        .filter(is_live())
        .groupBy(MONTH_KEYS)
        .agg(
            sum_balance().alias("book"),
            total(interest, has_status(ACTIVE) & is_overdue()).alias(
                "interest_at_risk"
            ),
        )
        .join(profit_loss, MONTH_KEYS)
        .withColumn("shock_bps", F.explode(F.lit(list(shocks_bps))))
        .withColumn("slippage_pct", F.explode(F.lit(list(slippages_pct))))
    )
    # All three amounts are exact in units of (lakhs * annual basis points), since 1% of 1% is one basis point.
    extra_funding_cost = F.col("book") * F.col("shock_bps")
    lost_interest = F.col("interest_at_risk") * F.col("slippage_pct")
    stressed_nii = (
        F.col("net_interest_income") * LAKH_BPS_PER_MONTHLY_CRORE
        - extra_funding_cost
        - lost_interest
    )
    amounts = {
        "extra_funding_crores": extra_funding_cost,
        "lost_interest_crores": lost_interest,
        "stressed_nii_crores": stressed_nii,
    }
    return scenarios.select(
        *MONTH_KEYS,
        "shock_bps",
        "slippage_pct",
        *(
            (amount.cast("double") / LAKH_BPS_PER_MONTHLY_CRORE).alias(name)
            for name, amount in amounts.items()
        ),
        (
            F.try_divide(stressed_nii.cast("double"), F.col("book").cast("double"))
            / 100
        ).alias("stressed_nim_pct"),
    )


def yield_spread(loans: DataFrame, risk_metrics: DataFrame) -> DataFrame:
    """Compute the balance-weighted lending rate by month and product, and its spread over the cost of funds."""
    balance = F.col("outstanding_amount")
    rate = F.col("interest_rate")
    product_totals = (
        current_book(loans)
        .filter(is_live() & (balance > 0) & rate.isNotNull())
        .groupBy(*MONTH_KEYS, "product_type")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum(balance).alias("book"),
            F.sum(balance * rate).alias("interest"),
        )
    )
    return cast_decimals_to_double(
        product_totals.join(risk_metrics, MONTH_KEYS, "left").select(
            *MONTH_KEYS,
            "product_type",
            "loan_count",
            safe_divide("interest", "book", places=4).alias("yield_pct"),
            "cost_of_funds",
            safe_divide(
                F.col("interest") - F.col("book") * F.col("cost_of_funds"),
                "book",
                places=4,
            ).alias("spread_pct"),
        )
    )
