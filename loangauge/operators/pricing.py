"""Risk-based pricing checks and segment profitability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import ACTIVE, sum_balance, has_status, is_live, is_npa
from loangauge.functions.money import pct, total, lakhs_to_crores
from loangauge.functions.months import MONTH_KEYS, is_up_to_month
from loangauge.operators.book import (
    current_book,
    get_latest_month,
    get_live_loans,
    monthly_postings,
)
from loangauge.operators.dominance import count_inversions
from loangauge.operators.joins import lookup_join
from loangauge.session import materialize

BASIS_POINTS = 10_000
SEGMENT_COLUMNS = ("product_type", "customer_segment", "geography")


def pricing_inversions(
    loans: DataFrame,
    collections: DataFrame,
    peer_keys: Sequence[str] = ("product_type",),
) -> DataFrame:
    """For each live loan in the latest month, count peers with lower risk but a higher rate, and vice versa.

    A loan's risk is the unpaid percentage of its dues to date, clamped to 0-100 and rounded to two decimal places.
    Loans with a null rate or no dues are excluded. Ties in risk or rate do not count as inversions.
    """
    latest_month = get_latest_month(loans)
    due = F.col("due")
    collection_totals = (
        monthly_postings(collections.filter(is_up_to_month(latest_month)))
        .groupBy("loan_id")
        .agg(
            total("amount_due").alias("due"),
            total("amount_collected").alias("collected"),
        )
        .filter(due > 0)
    )
    unpaid = F.greatest(F.least(due - F.col("collected"), due), F.lit(0))
    priced_loans = (
        get_live_loans(loans, latest_month)
        .filter(F.col("interest_rate").isNotNull())
        .join(collection_totals, "loan_id")
    )
    risk_scores = priced_loans.select(
        "loan_id",
        *peer_keys,
        "interest_rate",
        (100 * pct(unpaid, due)).cast("int").alias("risk"),
    )
    return count_inversions(
        risk_scores, peer_keys, "risk", "interest_rate", BASIS_POINTS
    ).select(
        "loan_id",
        *peer_keys,
        "interest_rate",
        (F.col("risk") / 100).alias("unpaid_pct"),
        (F.col("group_size") - 1).alias("peer_count"),
        F.col("upper_left").alias("safer_dearer"),
        F.col("lower_right").alias("riskier_cheaper"),
    )


def segment_profitability(
    loans: DataFrame, profit_loss: DataFrame, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Allocate each month's income, costs and provisions across the segments of live loans with a positive balance.

    Income is weighted by interest on performing loans, costs by loan count, and provisions by non-performing
    balance. If a weight totals zero for a month, the outstanding balance is used instead. Allocations sum
    to the P&L totals; null P&L amounts stay null, and months missing from the P&L produce no rows.
    """
    balance = F.col("outstanding_amount")
    rate = F.col("interest_rate")
    weights = {
        "loan_count": F.count("*"),
        "book": sum_balance(),
        "interest": total(balance * rate, has_status(ACTIVE) & (rate > 0)),
        "npa": sum_balance(is_npa()),
    }
    outstanding_loans = current_book(loans).filter(is_live() & (balance > 0))
    segment_totals = materialize(
        outstanding_loans.groupBy(*MONTH_KEYS, *by).agg(
            *(agg_expr.alias(name) for name, agg_expr in weights.items())
        )
    )
    monthly_totals = segment_totals.groupBy(MONTH_KEYS).agg(
        *(F.sum(name).alias(f"all_{name}") for name in weights)
    )

    def allocation_ratio(weight_col: str) -> Column:
        return F.try_divide(
            F.col(weight_col).cast("double"), F.col(f"all_{weight_col}").cast("double")
        )

    income, costs, provisions = (
        F.col(amount_col).cast("double")
        * F.coalesce(allocation_ratio(weight_col), allocation_ratio("book"))
        for amount_col, weight_col in (
            ("net_interest_income", "interest"),
            ("opex", "loan_count"),
            ("provisions", "npa"),
        )
    )
    book_crores = lakhs_to_crores("book").cast("double")
    profit = income - costs - provisions
    segments_with_pnl = lookup_join(
        segment_totals, monthly_totals.join(profit_loss, MONTH_KEYS), MONTH_KEYS
    ).filter(F.col("all_book").isNotNull())
    return segments_with_pnl.select(
        *MONTH_KEYS,
        *by,
        "loan_count",
        book_crores.alias("aum_crores"),
        income.alias("nii_crores"),
        costs.alias("opex_crores"),
        provisions.alias("provisions_crores"),
        profit.alias("pbt_crores"),
        (1200 * income / book_crores).alias("nim_pct"),
        (1200 * profit / book_crores).alias("return_pct"),
    )
