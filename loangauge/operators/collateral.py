"""Collateral coverage metrics that compare effective valuations with loan balances."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import sum_balance, is_live
from loangauge.functions.money import (
    cast_decimals_to_double,
    crores,
    exact,
    to_money,
    pct,
    total,
)
from loangauge.functions.months import (
    MONTH_KEYS,
    Month,
    month_index,
    format_period,
    year_and_month,
)
from loangauge.operators.book import (
    LOAN_MONTH_KEYS,
    current_book,
    loan_history_window,
    get_year_range,
)
from loangauge.operators.intervals import interval_join, build_validity_intervals
from loangauge.operators.spreading import reduce_by_loan, spread, tasks_for
from loangauge.schemas import TOTAL

LTV_BANDS = (50, 75, 100)

# Loan-to-value (LTV) thresholds for triggering and releasing a margin call.
MARGIN_CALL_LTV_PCT = 100
RELEASE_LTV_PCT = 90


@dataclass(frozen=True)
class EligibilityPolicy:
    """Collateral eligibility rules: ``haircuts`` by asset type and a maximum valuation age in months.

    By default, each valuation counts in full until it is superseded.
    """

    haircuts: Mapping[str, float] = field(default_factory=dict)
    max_age_months: int | None = None


# Conservative policy: each haircut is the share of value that the asset type is assumed to lose in a forced sale.
FORCED_SALE_POLICY = EligibilityPolicy(
    {"Property": 0.25, "Vehicle": 0.3, "Machinery": 0.4, "Stock": 0.5},
    max_age_months=18,
)


def build_valuation_intervals(
    valuations: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Return each valuation's ``value`` and validity interval, which ends on revaluation for that loan or on expiry.

    Null valuations are ignored, so the previous one stays in effect. Negative values are floored at 0, and
    repeated rows are deduplicated.
    """
    value = F.greatest("realisable_value", F.lit(0))
    haircut_values = (
        F.when(F.col("asset_type") == asset_type, value * (1 - exact(haircut)))
        for asset_type, haircut in policy.haircuts.items()
    )
    non_null = valuations.filter(F.col("realisable_value").isNotNull())
    deduplicated = non_null.groupBy(*LOAN_MONTH_KEYS, "asset_id").agg(
        F.max(to_money(F.coalesce(*haircut_values, value))).alias("value")
    )
    expiry = F.col("valid_from") + F.lit(policy.max_age_months)
    return build_validity_intervals(
        deduplicated, of=["loan_id", "asset_id"]
    ).withColumn("valid_to", F.least("valid_to", expiry))


def get_live_balances(loans: DataFrame) -> DataFrame:
    """Return the current balance of each live loan by month. Large inputs are repartitioned for ``interval_join``."""
    book = reduce_by_loan(loans, current_book, tasks_for(loans), ["loan_id", "year"])
    return book.filter(is_live()).select(*LOAN_MONTH_KEYS, "outstanding_amount")


def collateral_cover(
    loans: DataFrame,
    valuations: DataFrame,
    policy: EligibilityPolicy = EligibilityPolicy(),
) -> DataFrame:
    """Compute the LTV and unsecured balance of each live loan by month, including loans without collateral.

    Only valuations made up to that month count, and one loan's surplus never covers another. LTV is null when
    there is no collateral value, and both metrics are null when the balance is null.

    A loan's valuations with the same validity interval are pre-aggregated before the join, so a loan with a
    million assets contributes only a few rows for each month in which any asset was valued.
    """
    interval_totals = (
        build_valuation_intervals(valuations, policy)
        .groupBy("loan_id", "valid_from", "valid_to")
        .agg(F.count("*").alias("assets"), F.sum("value").alias("value"))
    )
    balance = F.col("outstanding_amount")
    collateral_value = total("value")
    return (
        interval_join(
            get_live_balances(loans),
            interval_totals,
            ["loan_id"],
            get_year_range(loans),
            "left",
        )
        .groupBy(*LOAN_MONTH_KEYS, balance)
        .agg(
            total("assets").alias("asset_count"),
            collateral_value.cast(TOTAL).alias("collateral_value"),
            (month_index() - F.min("valid_from")).alias("oldest_valuation_months"),
            pct(balance, collateral_value).cast("double").alias("ltv_pct"),
            F.when(
                balance.isNotNull(), F.greatest(balance - collateral_value, F.lit(0))
            )
            .cast(TOTAL)
            .alias("unsecured_amount"),
        )
    )


def cover_by_ltv_band(
    coverage: DataFrame, bands: Sequence[int] = LTV_BANDS
) -> DataFrame:
    """Aggregate positive balances by month and LTV band, with each band's share of the book and unsecured amount."""
    ltv = F.col("ltv_pct")
    band = F.coalesce(
        *(F.when(ltv <= limit, f"up to {limit}") for limit in bands),
        F.when(ltv.isNotNull(), f"over {bands[-1]}").otherwise("no collateral"),
    )
    return cast_decimals_to_double(
        coverage.filter("outstanding_amount > 0")
        .groupBy(*MONTH_KEYS, band.alias("ltv_band"))
        .agg(
            F.count("*").alias("loan_count"),
            crores(sum_balance()).alias("aum_crores"),
            pct(
                sum_balance(), F.sum(sum_balance()).over(Window.partitionBy(MONTH_KEYS))
            ).alias("book_share_pct"),
            crores(total("unsecured_amount")).alias("unsecured_crores"),
        )
    )


def unsecured_bridge(coverage: DataFrame, end_month: Month) -> DataFrame:
    """Split each month's change in unsecured balance up to ``end_month`` into four flows that reconcile exactly.

    Amounts are in lakhs. A loan's full unsecured amount counts under ``entries`` when it appears and ``exits``
    when it disappears, including around a month with no row or a null balance. For continuing loans,
    ``balance_effect`` is the change with collateral held at the previous month's value, and ``collateral_effect``
    is the remainder: revaluations and new pledges.
    """

    def value_at_lag(months: int, column_name: str) -> Column:
        return F.max(F.when(F.col("age") == months, F.col(column_name)))

    month_pairs = (
        spread(coverage.filter("outstanding_amount IS NOT NULL"), tasks_for(coverage))
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("number", month_index() + F.col("age"))
        .filter(F.col("number") <= end_month.number)
        .groupBy("loan_id", "number")
        .agg(
            value_at_lag(1, "unsecured_amount").alias("before"),
            value_at_lag(0, "unsecured_amount").alias("after"),
            (
                value_at_lag(0, "outstanding_amount")
                - value_at_lag(1, "collateral_value")
            ).alias("shortfall"),
        )
    )
    before, after = F.col("before"), F.col("after")
    is_continuing = F.col("shortfall").isNotNull()
    unsecured_at_prior_value = F.greatest("shortfall", F.lit(0))
    line_items = {
        "opening": total(before),
        "entries": total(after, before.isNull()),
        "exits": total(-before, after.isNull()),
        "balance_effect": total(unsecured_at_prior_value - before, is_continuing),
        "collateral_effect": total(after - unsecured_at_prior_value, is_continuing),
        "closing": total(after),
    }
    monthly = month_pairs.withColumns(year_and_month("number")).groupBy(MONTH_KEYS)
    return monthly.agg(
        *(amount.cast(TOTAL).alias(name) for name, amount in line_items.items())
    ).orderBy(MONTH_KEYS)


def margin_calls(
    coverage: DataFrame,
    latest_month: Month,
    call_pct: float = MARGIN_CALL_LTV_PCT,
    release_pct: float = RELEASE_LTV_PCT,
) -> DataFrame:
    """Return one row per margin call, from a secured loan's LTV exceeding ``call_pct`` until it falls to ``release_pct``.

    A loan between the two thresholds keeps its state (hysteresis), which avoids repeated calls. Months without
    a row, a balance or a valuation also leave the state unchanged. ``peak_shortfall`` is the largest repayment
    that was needed to release the call.

    ``cause`` is ``balance`` if the call would also have triggered at the previous collateral value, otherwise
    ``revaluation``, or ``first_valuation``. ``outcome`` is ``repaid`` if the lower balance alone released the
    call, otherwise ``topped_up``. An unreleased call is ``open`` if it reaches ``latest_month``, else ``left_book``.
    """
    if release_pct > call_pct:
        raise ValueError(f"A call at {call_pct}% cannot be released at {release_pct}%")

    def excess_over_ltv(
        balance: Column, collateral_value: Column, threshold_pct: float
    ) -> Column:
        return (100 * balance - exact(threshold_pct) * collateral_value) * exact(0.01)

    def shift(column: Column, offset: int) -> Column:
        return F.lead(column, offset).over(loan_history_window())

    balance = F.col("outstanding_amount")
    collateral_value = F.col("collateral_value")
    is_called = F.col("is_called")
    call_signal = F.when(
        excess_over_ltv(balance, collateral_value, call_pct) > 0, True
    ).when(excess_over_ltv(balance, collateral_value, release_pct) <= 0, False)
    cause = (
        F.when(shift(is_called, -1), None)
        .when(shift(is_called, -1).isNull(), "first_valuation")
        .when(
            excess_over_ltv(balance, shift(collateral_value, -1), call_pct) > 0,
            "balance",
        )
        .otherwise("revaluation")
    )
    outcome = (
        F.when(shift(is_called, 1), None)
        .when(
            shift(is_called, 1).isNull(),
            F.when(month_index() >= latest_month.number, "open").otherwise("left_book"),
        )
        .when(
            excess_over_ltv(shift(balance, 1), collateral_value, release_pct) <= 0,
            "repaid",
        )
        .otherwise("topped_up")
    )
    return (
        spread(
            coverage.filter("asset_count > 0 AND outstanding_amount IS NOT NULL"),
            tasks_for(coverage),
        )
        .withColumn(
            "is_called",
            F.last(call_signal, ignorenulls=True)
            .over(loan_history_window())
            .eqNullSafe(True),
        )
        .withColumns({"cause": cause, "outcome": outcome})
        .filter(is_called)
        .withColumn("call_no", F.count("cause").over(loan_history_window()).cast("int"))
        .groupBy("loan_id", "call_no")
        .agg(
            format_period(F.min(month_index())).alias("start_period"),
            format_period(F.max(month_index())).alias("end_period"),
            F.count("*").cast("int").alias("month_count"),
            F.max(excess_over_ltv(balance, collateral_value, release_pct))
            .cast(TOTAL)
            .alias("peak_shortfall"),
            F.max("cause").alias("cause"),
            F.max("outcome").alias("outcome"),
        )
    )
