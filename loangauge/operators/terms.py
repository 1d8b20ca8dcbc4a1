"""Maturity analysis based on loan agreements: contractual maturities and loans that overrun their term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    tenure_in_months,
    sum_balance,
    remaining_balance,
    balance_pct,
    is_live,
    is_npa,
    months_to_repay,
)
from loangauge.functions.money import cast_decimals_to_double, crores, exact
from loangauge.functions.months import month_index, format_period
from loangauge.operators.book import LOAN_MONTH_KEYS, current_book, get_live_loans
from loangauge.operators.ordering import top_n_per_group

MATURITY_BUCKET_MONTHS = (3, 6, 12, 36, 60)


def with_maturity(df: DataFrame, agreements: DataFrame) -> DataFrame:
    """Add each loan's ``term_months`` and ``maturity``, the month index of its last instalment.

    Both are null without an agreement or a valid term. Spark rewrites the correlated subquery as one join on the loan id.
    """
    term = tenure_in_months(F.col("tenure_months"))
    matching_agreements = agreements.filter(
        F.col("loan_id") == F.col("loan.loan_id").outer()
    )
    terms = matching_agreements.select(
        term.alias("term_months"), (month_index() + term).alias("maturity")
    )
    return df.alias("loan").lateralJoin(terms, how="left")


def term_overruns(loans: DataFrame, agreements: DataFrame) -> DataFrame:
    """Return an ``overrun`` finding for every reported month in which a loan was still live at or after maturity.

    ``months_over`` is 0 in the month of maturity. A loan whose term cannot be determined is listed once, as an
    ``unknown_term``, with its latest live row.
    """
    is_overrun = month_index() >= F.col("maturity")
    live_loans = with_maturity(current_book(loans).filter(is_live()), agreements)
    findings = live_loans.filter(is_overrun | F.col("maturity").isNull()).select(
        *LOAN_MONTH_KEYS,
        F.when(is_overrun, "overrun").otherwise("unknown_term").alias("finding"),
        "term_months",
        format_period("maturity").alias("maturity_period"),
        (month_index() - F.col("maturity")).alias("months_over"),
        "status",
        "outstanding_amount",
    )
    # Only unknown-term rows are deduplicated: they share a null months_over, while each overrun month has its own value.
    return top_n_per_group(
        findings, ["loan_id", "months_over"], [F.desc("year"), F.desc("month")], 1
    ).drop("position")


def projected_overruns(
    loans: DataFrame, agreements: DataFrame, rate_rise: float = 0
) -> DataFrame:
    """Project whether each loan in the latest live book is repaid by maturity, assuming all future instalments are paid.

    With a fixed instalment, arrears and higher rates extend the term; ``rate_rise`` adds percentage points to
    every rate. ``months_needed`` is compared with ``months_left``, and ``balloon_amount`` is the balance at maturity,
    or the current balance if already matured. ``outlook`` is ``on_time``, ``late``, ``never`` if the instalment does
    not exceed the interest, or ``unknown`` if the loan has a balance but one of its terms is missing or invalid.
    """
    outstanding = F.col("outstanding_amount")
    instalment = F.col("emi_amount")
    terms = outstanding, F.col("interest_rate") + exact(rate_rise), instalment
    months_to_maturity = F.col("maturity") - month_index()
    months_left = F.col("months_left")
    months_needed = F.col("months_needed")
    has_valid_terms = (outstanding + instalment + months_left).isNotNull() & (
        terms[1] > -1200
    )
    outlook = (
        F.when((months_needed == 0) | (months_needed <= months_left), "on_time")
        .when(months_needed > months_left, "late")
        .when(has_valid_terms, "never")
        .otherwise("unknown")
    )
    return (
        with_maturity(get_live_loans(loans), agreements)
        .withColumn(
            "months_left",
            F.when(months_to_maturity < 0, 0).otherwise(months_to_maturity),
        )
        .withColumn("months_needed", months_to_repay(*terms))
        .select(
            "loan_id",
            "product_type",
            outstanding,
            format_period("maturity").alias("maturity_period"),
            months_left,
            months_needed,
            remaining_balance(*terms, months_left).alias("balloon_amount"),
            outlook.alias("outlook"),
        )
    )


def maturity_ladder(
    loans: DataFrame,
    agreements: DataFrame,
    bucket_bounds: Sequence[int] = MATURITY_BUCKET_MONTHS,
) -> DataFrame:
    """Aggregate the latest live book by product and residual maturity bucket, for comparison with funding maturities."""
    months_left = F.col("maturity") - month_index()
    bucket = F.coalesce(
        F.when(months_left <= 0, "overrun"),
        *(F.when(months_left <= months, f"up to {months}") for months in bucket_bounds),
        F.when(months_left.isNotNull(), f"over {bucket_bounds[-1]}").otherwise(
            "unknown"
        ),
    )
    return cast_decimals_to_double(
        with_maturity(get_live_loans(loans), agreements)
        .groupBy("product_type", bucket.alias("months_left"))
        .agg(
            F.count("*").alias("loan_count"),
            crores(sum_balance()).alias("aum_crores"),
            balance_pct(is_npa()).alias("gnpa_pct"),
        )
    )
