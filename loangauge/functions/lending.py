"""Column expressions for lending: loan statuses, delinquency buckets, instalments and the volume curve."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loangauge.functions.money import (
    clamp,
    to_column,
    to_money,
    pct,
    safe_divide,
    total,
)
from loangauge.schemas import TOTAL

# Loan statuses, matched exactly as stored. NPA is a non-performing asset.
ACTIVE = "Active"
NPA = "NPA"
CLOSED = "Closed"
WRITTEN_OFF = "Written-off"
STATUSES = (ACTIVE, NPA, CLOSED, WRITTEN_OFF)

# Days past due (DPD) reporting buckets and portfolio at risk (PAR) thresholds.
DPD_BUCKETS = (0, 30, 60, 90, 180, 360)
PAR_THRESHOLDS = (30, 60, 90)

# Loan transition states: a DPD bucket while the loan is live, then one of two terminal states.
STATES = (*map(str, DPD_BUCKETS), CLOSED, WRITTEN_OFF)

STANDARD_TENURE_MONTHS = 36

# A remainder below this fraction of an instalment is rounding error and does not add a month.
INSTALMENT_TOLERANCE = 1e-9

# Maximum contractual term. A larger tenure is assumed to have been entered in days.
MAX_TERM_MONTHS = 240
DAYS_PER_MONTH = 30

# Planning assumptions: lending volume grows linearly from the base year, with annual seasonality.
BASE_YEAR = 2022
YEARLY_GROWTH = 0.18
SEASONAL_AMPLITUDE = 0.08


def has_status(*statuses: str) -> Column:
    """Return whether ``status`` is one of ``statuses``, or null if it is null."""
    return F.expr(f"status IN ({', '.join(map(repr, statuses))})")


def is_live() -> Column:
    """Match loans that are on the book, whether performing or not."""
    return has_status(ACTIVE, NPA)


def is_npa() -> Column:
    """Match loans flagged as non-performing."""
    return has_status(NPA)


def is_defaulted() -> Column:
    """Match loans in default: non-performing or written off."""
    return has_status(NPA, WRITTEN_OFF)


def is_overdue(days: int = 30) -> Column:
    """Match loans that are at least ``days`` days past due."""
    return F.expr(f"dpd_bucket >= {days:d}")


def assign_bucket(days: Column, buckets: Sequence[int] = DPD_BUCKETS) -> Column:
    """Return the largest of the ascending ``buckets`` that is <= ``days``, or 0 if none is or ``days`` is null."""
    return F.coalesce(
        *(F.when(days >= bucket, bucket) for bucket in reversed(buckets)), F.lit(0)
    )


def sum_balance(condition: Column | None = None) -> Column:
    """Sum the outstanding balance, in lakhs, over rows matching ``condition``; 0 if there are none."""
    return total("outstanding_amount", condition)


def balance_pct(condition: Column) -> Column:
    """Aggregate the balance of rows matching ``condition`` as a percentage of the group's balance."""
    return pct(sum_balance(condition), sum_balance())


def state_index() -> Column:
    """Return the index of a row's state in ``STATES``; null for an unknown status or a live loan without valid DPD."""
    bucket_index = F.coalesce(
        *(
            F.when(is_overdue(days), DPD_BUCKETS.index(days))
            for days in reversed(DPD_BUCKETS)
        )
    )
    return (
        F.when(is_live(), bucket_index)
        .when(has_status(CLOSED), STATES.index(CLOSED))
        .when(has_status(WRITTEN_OFF), STATES.index(WRITTEN_OFF))
    )


def state_name(index: Column | str) -> Column:
    """Look up a state's name by its index in ``STATES``."""
    return F.get(F.lit(list(STATES)), to_column(index))


def paid_ratio() -> Column:
    """Return the collected fraction of ``amount_due``, clamped to [0, 1]; null unless the amount due is positive."""
    due = F.col("amount_due").cast("double")
    collected = F.col("amount_collected").cast("double")
    return F.when(due > 0, clamp(F.try_divide(collected, due), 0, 1))


def monthly_instalment(
    principal: Column, yearly_rate_pct: Column, months: int = STANDARD_TENURE_MONTHS
) -> Column:
    """Compute the equated monthly instalment (EMI) that repays ``principal`` with interest over ``months``.

    A zero principal returns 0 at any rate, and an interest-free loan is repaid in equal parts. A monthly
    rate of -100% or less returns null.
    """
    monthly_rate = yearly_rate_pct.cast("double") / 1200
    discount = -F.expm1(-months * F.log1p(monthly_rate))
    return (
        F.when(principal == 0, to_money(F.lit(0)))
        .when(yearly_rate_pct == 0, to_money(safe_divide(principal, F.lit(months))))
        .when(
            monthly_rate > -1,
            to_money(F.try_divide(principal.cast("double") * monthly_rate, discount)),
        )
    )


def remaining_balance(
    balance: Column, yearly_rate_pct: Column, instalment: Column, months: Column
) -> Column:
    """Compute the balance remaining after ``months`` monthly instalments, floored at 0; null on overflow."""
    monthly_rate = yearly_rate_pct.cast("double") / 1200
    balance = balance.cast("double")
    instalment = instalment.cast("double")
    annuity_factor = F.when(monthly_rate == 0, months).otherwise(
        F.expm1(months * F.log1p(monthly_rate)) / monthly_rate
    )
    remaining = balance - (instalment - balance * monthly_rate) * annuity_factor
    # Round to six decimal places first so that floating-point error does not round a half cent down.
    return (
        F.when(remaining < 0, 0)
        .otherwise(remaining)
        .try_cast("decimal(38,6)")
        .cast(TOTAL)
    )


def months_to_repay(
    balance: Column, yearly_rate_pct: Column, instalment: Column
) -> Column:
    """Count the instalments needed to repay ``balance``, rounded up; null if it never amortises or an input is null."""
    monthly_rate = yearly_rate_pct.cast("double") / 1200
    interest_free_months = balance.cast("double") / instalment.cast("double")
    months = F.when(monthly_rate == 0, interest_free_months).otherwise(
        -F.log1p(-interest_free_months * monthly_rate) / F.log1p(monthly_rate)
    )
    is_amortising = (instalment > 0) & (1200 * instalment > balance * yearly_rate_pct)
    return F.when(balance <= 0, 0).when(
        is_amortising, F.ceil(months - INSTALMENT_TOLERANCE)
    )


def tenure_in_months(tenure: Column) -> Column:
    """Normalise a tenure given in months or days to months; null if it is valid in neither unit."""
    is_in_days = (tenure > 0) & (tenure % DAYS_PER_MONTH == 0)
    return F.when(tenure.between(1, MAX_TERM_MONTHS), tenure).when(
        is_in_days, (tenure / DAYS_PER_MONTH).cast("int")
    )


def season() -> Column:
    """Return the sinusoidal seasonal factor for a row's month: 1 in March, -1 in September."""
    return F.sin(2 * math.pi * F.col("month") / 12)


def volume_curve(
    base: Column,
    growth: Column | float = YEARLY_GROWTH,
    amplitude: Column | float = SEASONAL_AMPLITUDE,
    base_year: int = BASE_YEAR,
) -> Column:
    """Compute the lending volume for a row's month by applying linear yearly growth and seasonality to ``base``."""
    return (
        base.cast("double")
        * (1 + growth * (F.col("year") - base_year))
        * (1 + amplitude * season())
    )
