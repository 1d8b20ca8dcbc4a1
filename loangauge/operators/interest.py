"""Loan-level interest income: accruals, payments and interest suspended on defaulted loans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import is_defaulted, is_live
from loangauge.functions.money import safe_divide, lakhs_to_crores
from loangauge.functions.months import MONTH_KEYS, month_index
from loangauge.operators.book import (
    LOAN_MONTH_KEYS,
    loan_history_window,
    join_loans_and_postings,
)
from loangauge.operators.series import sort_by_month
from loangauge.schemas import TOTAL

LEDGER_AMOUNT_COLUMNS = (
    "balance",
    "accrual",
    "cash",
    "unpaid_interest",
    "suspended_interest",
    "earned_interest",
)


def build_interest_ledger(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute the ``LEDGER_AMOUNT_COLUMNS`` for every reported loan-month, in lakhs.

    Interest accrues on the live balance and rate of the loan's previous row for all elapsed months, so the first
    row has no accrual. Cash received in those months is applied to interest first; any excess is treated as
    principal and is not carried forward. While a loan is non-performing or written off, its unpaid interest is
    suspended: it is reversed out of income and recognised only once it is paid or the loan recovers.
    """

    def over_history(expr: Column) -> Column:
        return expr.over(loan_history_window())

    def lag_or_zero(column: Column | str) -> Column:
        return F.zeroifnull(over_history(F.lag(column)))

    def floor_at_zero(amount: Column | str) -> Column:
        return F.greatest(amount, F.lit(0))

    yearly_interest = F.col("balance") * floor_at_zero("interest_rate")
    return (
        join_loans_and_postings(loans, collections)
        .withColumn("received", over_history(F.sum("amount_collected")))
        .filter("reported")
        .withColumn(
            "balance", floor_at_zero(F.when(is_live(), F.col("outstanding_amount")))
        )
        .withColumns(
            {
                "accrual": lag_or_zero(yearly_interest)
                * (month_index() - lag_or_zero(month_index())),
                "cash": floor_at_zero(F.col("received") - lag_or_zero("received")),
            }
        )
        .withColumn("accrual", safe_divide("accrual", F.lit(1200)))
        .withColumn("net", over_history(F.sum(F.col("accrual") - F.col("cash"))))
        # A running balance floored at zero equals the cumulative sum minus its running minimum, when that is negative.
        .withColumn(
            "unpaid_interest",
            F.col("net") - F.least(over_history(F.min("net")), F.lit(0)),
        )
        .withColumn(
            "suspended_interest",
            F.when(is_defaulted(), F.col("unpaid_interest")).otherwise(0),
        )
        .withColumn(
            "earned_interest",
            F.col("accrual")
            + lag_or_zero("suspended_interest")
            - F.col("suspended_interest"),
        )
        .select(
            *LOAN_MONTH_KEYS,
            "status",
            *(F.col(name).cast(TOTAL) for name in LEDGER_AMOUNT_COLUMNS),
        )
    )


def reconcile_interest_income(
    ledger: DataFrame, risk_metrics: DataFrame, profit_loss: DataFrame
) -> DataFrame:
    """Reconcile monthly earned interest, net of funding costs, with the reported net interest income.

    Values are not rounded. Metrics that depend on a missing cost of funds or reported income are null.
    """
    source_cols = {
        "earned_crores": "earned_interest",
        "suspended_crores": "suspended_interest",
        "book": "balance",
    }
    monthly_totals = ledger.groupBy(MONTH_KEYS).agg(
        *(
            lakhs_to_crores(F.sum(source_col)).alias(name)
            for name, source_col in source_cols.items()
        )
    )
    funding_cost = (
        F.col("book").cast("double") * F.col("cost_of_funds").cast("double") / 1200
    )
    computed_nii = F.col("earned_crores") - funding_cost
    return sort_by_month(
        monthly_totals.join(risk_metrics, MONTH_KEYS, "left")
        .join(profit_loss, MONTH_KEYS, "left")
        .select(
            *MONTH_KEYS,
            "earned_crores",
            "suspended_crores",
            funding_cost.alias("paid_crores"),
            computed_nii.alias("nii_crores"),
            (computed_nii - F.col("net_interest_income")).alias("gap_crores"),
        )
    )
