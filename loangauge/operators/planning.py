"""Volume projections, plan consolidation and plan-versus-actual reporting for new lending."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    BASE_YEAR,
    SEASONAL_AMPLITUDE,
    YEARLY_GROWTH,
    volume_curve,
)
from loangauge.functions.money import (
    cast_decimals_to_double,
    crores,
    growth_pct,
    total,
    lakhs_to_crores,
)
from loangauge.functions.months import MONTH_KEYS, Month
from loangauge.operators.book import get_originations
from loangauge.operators.derivations import (
    PLAN_SPAN,
    company_profit_loss,
    company_risk_metrics,
)
from loangauge.operators.joins import stack
from loangauge.operators.series import (
    sort_by_month,
    expand_to_month_spine,
    shift_by_months,
)

PRODUCT_MONTH_KEYS = ["product_type", *MONTH_KEYS]


def aggregate_new_lending(loans: DataFrame) -> DataFrame:
    """Count ``new_loans`` and sum the lakhs ``disbursed`` by product and month, counting each loan once."""
    grouped_originations = get_originations(loans).groupBy(PRODUCT_MONTH_KEYS)
    return grouped_originations.agg(
        F.count("*").alias("new_loans"), F.sum("disbursed_amount").alias("disbursed")
    )


def new_disbursement_growth(loans: DataFrame) -> DataFrame:
    """Return new lending by product and month, with month-over-month and year-over-year growth by calendar month."""
    amount_col = "disbursement_crores"
    monthly_totals = aggregate_new_lending(loans).select(
        *PRODUCT_MONTH_KEYS, "new_loans", crores("disbursed").alias(amount_col)
    )
    lag_columns = {
        name: shift_by_months(amount_col, -offset, by=["product_type"])
        for name, offset in (("mom_growth_pct", 1), ("yoy_growth_pct", 12))
    }
    return cast_decimals_to_double(
        monthly_totals.withColumns(lag_columns).withColumns(
            {name: growth_pct(amount_col, name) for name in lag_columns}
        )
    )


def volume_projection(
    volume_plans: DataFrame,
    span: tuple[Month, Month] = PLAN_SPAN,
    growth: float = YEARLY_GROWTH,
    amplitude: float = SEASONAL_AMPLITUDE,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Project each unit's planned lending by product and month, in lakhs. Plan rows are deduplicated first."""
    base_amounts = (
        volume_plans.distinct()
        .groupBy("unit_id", "product_type")
        .agg(F.sum("base_amount").alias("base"))
    )
    projected = volume_curve(F.col("base"), growth, amplitude, base_year)
    return expand_to_month_spine(cast_decimals_to_double(base_amounts), *span).select(
        "unit_id", *PRODUCT_MONTH_KEYS, projected.alias("projected_amount")
    )


def plan_vs_actual(
    volume_plans: DataFrame, loans: DataFrame, span: tuple[Month, Month] = PLAN_SPAN
) -> DataFrame:
    """Compare planned and actual new lending by product and month, in crores, with monthly and YTD attainment."""
    base_amounts = (
        volume_plans.distinct()
        .groupBy("product_type")
        .agg(lakhs_to_crores(total("base_amount")).alias("base"))
    )
    monthly_plan = expand_to_month_spine(base_amounts, *span).select(
        *PRODUCT_MONTH_KEYS, volume_curve(F.col("base")).alias("planned")
    )
    monthly_totals = (
        stack([monthly_plan, aggregate_new_lending(loans)])
        .groupBy(PRODUCT_MONTH_KEYS)
        .agg(
            total("planned").alias("planned_crores"),
            lakhs_to_crores(total("disbursed")).alias("actual_crores"),
        )
    )
    planned = F.col("planned_crores")
    actual = F.col("actual_crores")
    ytd_window = Window.partitionBy("product_type", "year").orderBy("month")
    return cast_decimals_to_double(monthly_totals).withColumns(
        {
            "attainment_pct": F.try_divide(100 * actual, planned),
            "ytd_attainment_pct": F.try_divide(
                100 * F.sum(actual).over(ytd_window), F.sum(planned).over(ytd_window)
            ),
        }
    )


def consolidated_plan(unit_accounts: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Build the monthly company plan: the sum of the units' P&L joined to the mean of their projected NPA ratios."""
    npa_ratios = company_risk_metrics(unit_paths).select(
        *MONTH_KEYS, "gnpa_pct", "nnpa_pct"
    )
    return sort_by_month(
        company_profit_loss(unit_accounts).join(npa_ratios, MONTH_KEYS, "full")
    )
