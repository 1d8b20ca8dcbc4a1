"""Loan-level cash flows: amortisation schedules, prepayment rates and realised yields.

Iteration over a loan's months uses higher-order functions within its row, so it runs in the executor JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import ACTIVE, CLOSED, WRITTEN_OFF, has_status
from loangauge.functions.money import cast_decimals_to_double, exact, pct, total
from loangauge.functions.months import MONTH_KEYS, month_index
from loangauge.operators.book import (
    current_book,
    adjacent_month_value,
    get_live_loans,
    monthly_postings,
)
from loangauge.operators.joins import prefilter_by_keys
from loangauge.schemas import TOTAL
from loangauge.session import materialize

# Monthly interest is the balance times the annual rate in basis points, divided by this constant.
BPS_PER_MONTHLY_UNIT = 10_000 * 12

# The precision allows the largest balance to compound at the highest rate for over 25 years without overflow.
SCHEDULE_SCHEMA = "array<struct<interest: decimal(30, 2), principal: decimal(30, 2), closing_balance: decimal(30, 2)>>"

MAX_NEWTON_STEPS = 100
NEWTON_TOLERANCE = 1e-13


def cashflow_runoff(loans: DataFrame, months: int = 36) -> DataFrame:
    """Project interest, principal and balance per product for ``months``, if the latest performing loans pay on schedule.

    Interest is rounded every month, as on a statement; if it exceeds the instalment, the balance grows.
    Schedules and their sums are computed as exact decimals.
    """

    def append_next_period(periods: Column, _: Column) -> Column:
        opening_balance = F.element_at(periods, -1).closing_balance
        # Monthly interest in hundredths is balance * rate / 12; adding 6 before the floor division rounds half up.
        interest = F.floor(
            (opening_balance * F.col("interest_rate").cast("decimal(5, 2)") + 6) / 12
        ) * exact(0.01)
        principal = F.least(F.col("emi_amount") - interest, opening_balance)
        next_period = F.array(
            F.struct(interest, principal, opening_balance - principal)
        ).cast(SCHEDULE_SCHEMA)
        return F.when(opening_balance > 0, F.concat(periods, next_period)).otherwise(
            periods
        )

    initial_schedule = F.array(F.struct(F.lit(0), F.lit(0), "outstanding_amount")).cast(
        SCHEDULE_SCHEMA
    )
    schedule = F.aggregate(
        F.array_repeat(F.lit(0), months), initial_schedule, append_next_period
    )
    sums = (
        F.sum(F.col("line")[name]).alias(name)
        for name in ("interest", "principal", "closing_balance")
    )
    return cast_decimals_to_double(
        get_live_loans(loans)
        .filter(_has_schedule())
        .select(
            "product_type", F.posexplode_outer(schedule).alias("months_ahead", "line")
        )
        .filter("months_ahead > 0")
        .groupBy("product_type", "months_ahead")
        .agg(F.count("*").alias("loan_count"), *sums)
    )


def prepayment_rates(loans: DataFrame) -> DataFrame:
    """Compute how much of the scheduled closing balance was prepaid, by product and month, in lakhs.

    Covers loans that were current with plausible terms in the previous month and are now performing or closed.
    ``monthly_pct`` is the single monthly mortality (SMM); ``annual_pct`` is the conditional prepayment rate (CPR).
    """
    balance = F.col("outstanding_amount")
    is_on_schedule = (
        _has_schedule()
        & (F.col("dpd_bucket") == 0)
        & (balance <= F.col("disbursed_amount"))
    )
    remaining_balance = F.when(has_status(CLOSED), 0).when(
        has_status(ACTIVE) & (balance >= 0), F.col("opening")
    )
    loan_months = (
        current_book(loans)
        .withColumns(_scaled_loan_terms())
        .withColumn(
            "planned", F.when(is_on_schedule, _closing_balance(F.col("opening")))
        )
        .withColumns(
            {
                "scheduled": adjacent_month_value("planned", -1),
                "left": remaining_balance,
            }
        )
        .filter((F.col("scheduled") > 0) & F.col("left").isNotNull())
    )
    prepayment = F.greatest(F.col("scheduled") - F.col("left"), F.lit(0))
    scheduled, prepaid = (
        total(hundredths.cast(TOTAL)) / 100
        for hundredths in (F.col("scheduled"), prepayment)
    )
    rates = loan_months.groupBy("product_type", *MONTH_KEYS).agg(
        F.count("*").alias("loan_count"),
        scheduled.alias("scheduled"),
        prepaid.alias("prepaid"),
        pct(prepaid, scheduled, places=4).alias("monthly_pct"),
    )
    return cast_decimals_to_double(rates).withColumn(
        "annual_pct", 100 * (1 - (1 - F.col("prepaid") / F.col("scheduled")) ** 12)
    )


def realised_loan_yield(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute the IRR of each closed or written-off loan from its disbursement and the collections in later months.

    ``annual_factor`` is one plus the effective annual yield, so it is below 1 for a loan that lost money.
    """
    terminated_loans = materialize(
        loans.groupBy("loan_id")
        .agg(
            F.max_by("status", F.struct(*MONTH_KEYS, "loaded_at")).alias(
                "final_status"
            ),
            F.max_by("disbursed_amount", F.struct(-month_index(), "loaded_at")).alias(
                "payout"
            ),
            F.min(month_index()).alias("paid_out_in"),
        )
        .filter(F.col("final_status").isin(CLOSED, WRITTEN_OFF) & (F.col("payout") > 0))
    )
    collected = F.col("amount_collected")
    months_on_book = month_index() - F.col("paid_out_in")
    inflow = F.struct(
        months_on_book.alias("delay"),
        (collected.cast("double") / F.col("payout").cast("double")).alias("size"),
    )
    loan_inflows = (
        terminated_loans.join(
            monthly_postings(
                prefilter_by_keys(collections, terminated_loans.select("loan_id"))
            ),
            "loan_id",
        )
        .filter((collected > 0) & (months_on_book > 0))
        .groupBy("loan_id", "final_status", "payout")
        .agg(
            F.sum(collected).cast(TOTAL).alias("total_inflow"),
            F.sort_array(F.collect_list(inflow)).alias("inflows"),
        )
    )
    return loan_inflows.withColumn(
        "annual_factor", F.exp(12 * _solve_monthly_log_return(F.col("inflows")))
    ).drop("inflows")


def _has_schedule() -> Column:
    has_positive_amounts = (F.col("outstanding_amount") > 0) & (F.col("emi_amount") > 0)
    return (
        has_status(ACTIVE)
        & has_positive_amounts
        & F.col("interest_rate").between(0, 100)
    )


def _scaled_loan_terms() -> dict[str, Column]:
    """Return a loan's balance, instalment and rate scaled to integer hundredths."""
    source_columns = {
        "opening": "outstanding_amount",
        "instalment": "emi_amount",
        "rate_bps": "interest_rate",
    }
    return {
        name: (F.col(source) * 100).cast("long")
        for name, source in source_columns.items()
    }


def _monthly_interest(opening_balance: Column) -> Column:
    """Compute monthly interest at ``rate_bps``, rounded half up. The balance is split first to avoid overflow."""
    divisor = F.lit(BPS_PER_MONTHLY_UNIT)
    rate = F.col("rate_bps")
    quotient = F.call_function("div", opening_balance, divisor)
    remainder = opening_balance % divisor
    return quotient * rate + F.call_function(
        "div", remainder * rate + BPS_PER_MONTHLY_UNIT // 2, divisor
    )


def _closing_balance(opening_balance: Column) -> Column:
    return F.greatest(
        opening_balance + _monthly_interest(opening_balance) - F.col("instalment"),
        F.lit(0),
    )


def _solve_monthly_log_return(inflows: Column) -> Column:
    """Solve for the monthly log return ``x`` at which the present value of ``inflows`` equals the disbursement.

    Inflows must be sorted by delay and normalised to a disbursement of 1. Their log present value is convex
    and decreasing in ``x``, so Newton's method converges from any starting point. Discounting to the first or
    last inflow, whichever keeps all exponents non-positive, avoids overflow.
    """

    def newton_iteration(estimate: Column) -> Column:
        reference_delay = F.element_at(
            inflows, F.when(estimate.rate < 0, -1).otherwise(1)
        ).delay

        def accumulate(sums: Column, inflow: Column) -> Column:
            discounted_value = inflow.size * F.exp(
                (reference_delay - inflow.delay) * estimate.rate
            )
            return F.struct(
                (sums.worth + discounted_value).alias("worth"),
                (sums.timed + discounted_value * inflow.delay).alias("timed"),
            )

        def update_estimate(sums: Column) -> Column:
            step = (
                (F.log(sums.worth) - reference_delay * estimate.rate)
                * sums.worth
                / sums.timed
            )
            return F.struct(
                (estimate.rate + step).alias("rate"),
                (F.abs(step) < NEWTON_TOLERANCE).alias("settled"),
            )

        return F.aggregate(
            inflows,
            F.struct(F.lit(0.0).alias("worth"), F.lit(0.0).alias("timed")),
            accumulate,
            update_estimate,
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_NEWTON_STEPS),
        F.struct(F.lit(0.0).alias("rate"), F.lit(False).alias("settled")),
        lambda estimate, _: F.when(estimate.settled, estimate).otherwise(
            newton_iteration(estimate)
        ),
    ).rate
