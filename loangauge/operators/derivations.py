"""Transformations that derive the four reporting tables from a raw loan tape and planning assumptions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge import schemas
from loangauge.functions.lending import (
    STANDARD_TENURE_MONTHS,
    monthly_instalment,
    is_live,
    is_npa,
)
from loangauge.functions.money import clamp, exact, mean, to_money, pct
from loangauge.functions.months import MONTH_KEYS, Month
from loangauge.operators.book import get_live_loans
from loangauge.operators.series import interpolate_monthly

# Share of the balance billed when a loan has no instalment, tax rate on profit, and the plan's first and last month.
FALLBACK_DUE_RATE = 0.035
TAX_RATE = 0.25
PLAN_SPAN = (Month(2022, 1), Month(2024, 12))

UNIT_YEAR_KEYS = ["unit_id", "year"]


def with_outstanding_amount(
    loans: DataFrame, factor_col: str = "outstanding_factor"
) -> DataFrame:
    """Add ``outstanding_amount``: the disbursed amount times ``factor_col`` for live loans, otherwise 0."""
    outstanding = F.when(
        is_live(), F.col("disbursed_amount") * F.col(factor_col)
    ).otherwise(0)
    return loans.withColumn("outstanding_amount", to_money(outstanding))


def loan_emi(loans: DataFrame, tenure: int = STANDARD_TENURE_MONTHS) -> DataFrame:
    """Add ``emi_amount``: the instalment that repays the outstanding balance in ``tenure`` months."""
    return loans.withColumn(
        "emi_amount",
        monthly_instalment(F.col("outstanding_amount"), F.col("interest_rate"), tenure),
    )


def reprice_loans(
    loans: DataFrame, rate_shock: float = 2, tenure: int = STANDARD_TENURE_MONTHS
) -> DataFrame:
    """Compute the latest live loans' standard instalments before and after a ``rate_shock`` in percentage points."""
    principal = F.col("outstanding_amount")
    rate = F.col("interest_rate")
    return get_live_loans(loans).select(
        "loan_id",
        principal,
        rate,
        monthly_instalment(principal, rate, tenure).alias("standard_emi"),
        monthly_instalment(principal, rate + exact(rate_shock), tenure).alias(
            "shocked_emi"
        ),
    )


def collection_dues(
    loans: DataFrame, fallback_rate: float = FALLBACK_DUE_RATE
) -> DataFrame:
    """Return live loans with their ``amount_due``: the instalment, or a share of the balance if there is none."""
    fallback_due = to_money(F.col("outstanding_amount") * exact(fallback_rate))
    amount_due = F.when(F.col("emi_amount") > 0, F.col("emi_amount")).otherwise(
        fallback_due
    )
    return loans.filter(is_live()).withColumn("amount_due", amount_due)


def collection_receipts(
    dues: DataFrame, ratio_col: str = "collection_ratio", npa_cap_col: str = "npa_cap"
) -> DataFrame:
    """Add the amount collected and the collection efficiency, clamped to [0, 1] and capped for non-performing loans."""
    ratio = clamp(F.col(ratio_col), 0, 1)
    cap = F.col(npa_cap_col)
    efficiency = F.when(is_npa() & (ratio > cap), cap).otherwise(ratio)
    return dues.withColumns(
        {
            "amount_collected": to_money(F.col("amount_due") * efficiency),
            "collection_efficiency": efficiency.cast(schemas.RATIO),
        }
    )


def apply_plan_ratios(
    df: DataFrame,
    ratios: DataFrame,
    on: Sequence[str],
    base_col: str,
    ratio_cols: Mapping[str, str],
) -> DataFrame:
    """Add amounts planned as a ratio of ``base_col``; ``ratio_cols`` maps each output to its column in ``ratios``.

    An amount is null where its ratio is missing. ``ratios`` grows with the number of planning units, so there
    is no broadcast hint and Spark chooses the join strategy by size.
    """
    joined = df.join(ratios.select(*on, *ratio_cols.values()), list(on), "left")
    planned_amounts = {
        name: to_money(F.col(base_col) * F.col(ratio_col))
        for name, ratio_col in ratio_cols.items()
    }
    return joined.withColumns(planned_amounts).drop(*ratio_cols.values())


def pnl_waterfall(accounts: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Derive ``pbt``, ``tax``, ``pat`` and ``net_margin`` from income and costs. Losses are not taxed."""
    pbt = F.col("pbt")
    return (
        accounts.withColumn(
            "pbt",
            to_money(
                F.col("net_interest_income") - F.col("opex") - F.col("provisions")
            ),
        )
        .withColumn(
            "tax", to_money(F.when(pbt < 0, 0).otherwise(pbt * exact(tax_rate)))
        )
        .withColumn("pat", to_money(pbt - F.col("tax")))
        .withColumn("net_margin", _net_margin())
    )


def build_tape_tables(tape: DataFrame) -> dict[str, DataFrame]:
    """Build ``loan_portfolio`` from a raw tape, and ``collections`` from the resulting balances and instalments."""
    loans = loan_emi(with_outstanding_amount(tape))
    return {
        "loan_portfolio": loans.select(*schemas.LOAN_RECORDS.names),
        "collections": collection_receipts(collection_dues(loans)).select(
            *schemas.COLLECTION_RECORDS.names
        ),
    }


def build_profit_loss(income_plans: DataFrame, plan_ratios: DataFrame) -> DataFrame:
    """Build each unit's monthly P&L from its planned income and yearly cost assumptions."""
    cost_ratio_cols = {"opex": "opex_ratio", "provisions": "provision_ratio"}
    with_costs = apply_plan_ratios(
        income_plans,
        plan_ratios,
        UNIT_YEAR_KEYS,
        "net_interest_income",
        cost_ratio_cols,
    )
    return pnl_waterfall(with_costs).select(*schemas.UNIT_PROFIT_LOSS.names)


def build_risk_metrics(
    gnpa_anchors: DataFrame,
    plan_ratios: DataFrame,
    month_range: tuple[Month, Month] = PLAN_SPAN,
) -> DataFrame:
    """Interpolate each unit's monthly gross NPA between its anchor points and derive the implied net NPA."""
    anchors = gnpa_anchors.filter(F.col("gnpa_pct").isNotNull()).distinct()
    interpolated = interpolate_monthly(
        anchors, "gnpa_pct", ["unit_id"], month_range, places=2
    )
    gross_npa = interpolated.withColumn(
        "gnpa_pct", F.col("gnpa_pct").cast(schemas.PERCENT)
    )
    with_net_npa = apply_plan_ratios(
        gross_npa, plan_ratios, UNIT_YEAR_KEYS, "gnpa_pct", {"nnpa_pct": "nnpa_ratio"}
    )
    return with_net_npa.select(*schemas.UNIT_RISK_METRICS.names)


def company_profit_loss(unit_accounts: DataFrame) -> DataFrame:
    """Aggregate the units' P&L to one row per month, ignoring nulls in each line item."""
    line_totals = (
        to_money(F.sum(name)).alias(name)
        for name in ("net_interest_income", "opex", "provisions", "pat")
    )
    company = (
        unit_accounts.groupBy(MONTH_KEYS)
        .agg(*line_totals)
        .withColumn("net_margin", _net_margin())
    )
    return company.select(*schemas.PROFIT_LOSS.names)


def company_risk_metrics(unit_paths: DataFrame) -> DataFrame:
    """Average the units' monthly NPA ratios, unweighted as units have no balances. Unplanned ratios are null."""
    planned_cols = ("gnpa_pct", "nnpa_pct")
    company = unit_paths.groupBy(MONTH_KEYS).agg(
        *(mean(name).cast(schemas.PERCENT).alias(name) for name in planned_cols)
    )
    return company.to(schemas.RISK_METRICS)


def _net_margin() -> Column:
    income = F.col("net_interest_income")
    return to_money(F.when(income == 0, 0).otherwise(pct("pat", income)))
