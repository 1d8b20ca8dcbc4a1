"""Month-over-month portfolio movement: balance bridges, roll rates, vintage curves and leading indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    ACTIVE,
    CLOSED,
    DPD_BUCKETS,
    NPA,
    STATUSES,
    WRITTEN_OFF,
    sum_balance,
    has_status,
    is_defaulted,
    is_live,
    is_npa,
    is_overdue,
    state_name,
    state_index,
)
from loangauge.functions.money import cast_decimals_to_double, pct, total
from loangauge.functions.months import MONTH_KEYS, month_index, format_quarter
from loangauge.operators.book import (
    current_book,
    adjacent_month_value,
    get_latest_month,
    loan_history_window,
)
from loangauge.operators.series import (
    sort_by_month,
    expand_to_month_spine,
    shift_by_months,
)


def aum_bridge(loans: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing live book, in lakhs.

    Inflows are ``new_loans`` and loans ``returned`` to the live book after a gap. Repayments appear in
    ``balance_change``. Outflows are loans ``closed``, ``written_off`` or ``dropped`` from reporting.
    """
    was_live = _previous_status_in(ACTIVE, NPA)
    now_live = _current_status_in(ACTIVE, NPA)
    flows = [
        _opening_total(was_live).alias("opening"),
        _closing_total(now_live & F.col("is_new")).alias("new_loans"),
        _closing_total(now_live & ~was_live & ~F.col("is_new")).alias("returned"),
        (
            _closing_total(was_live & now_live) - _opening_total(was_live & now_live)
        ).alias("balance_change"),
        *_exit_columns(was_live),
        _closing_total(now_live).alias("closing"),
    ]
    return sort_by_month(
        _aggregate_status_transitions(loans).groupBy(MONTH_KEYS).agg(*flows)
    )


def npa_movement(loans: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing non-performing balance, in lakhs.

    ``slippage_pct`` is the share of the previous month's performing balance that became non-performing.
    """
    was_npa = _previous_status_in(NPA)
    now_npa = _current_status_in(NPA)
    flows = [
        _opening_total(was_npa).alias("opening"),
        _closing_total(now_npa & ~was_npa).alias("additions"),
        (_closing_total(was_npa & now_npa) - _opening_total(was_npa & now_npa)).alias(
            "balance_change"
        ),
        _opening_total(was_npa & _current_status_in(ACTIVE)).alias("upgraded"),
        *_exit_columns(was_npa),
        _closing_total(now_npa).alias("closing"),
        pct(
            _opening_total(_previous_status_in(ACTIVE) & now_npa),
            _opening_total(_previous_status_in(ACTIVE)),
        ).alias("slippage_pct"),
    ]
    return sort_by_month(
        _aggregate_status_transitions(loans).groupBy(MONTH_KEYS).agg(*flows)
    )


def get_state_transitions(loans: DataFrame) -> DataFrame:
    """Return the current book's live rows with a non-null ``state``, adding next month's ``next_state``, if any."""
    book = current_book(loans.withColumn("state", state_index()))
    transitions = book.withColumn("next_state", adjacent_month_value("state", 1))
    return transitions.filter(F.col("state") < len(DPD_BUCKETS))


def roll_rate_matrix(loans: DataFrame) -> DataFrame:
    """Compute monthly roll rates from each DPD bucket to the next month's state: a bucket, closed or written off."""
    transition_totals = (
        get_state_transitions(loans)
        .filter(F.col("next_state").isNotNull())
        .groupBy(*MONTH_KEYS, "state", "next_state")
        .agg(F.count("*").alias("loan_count"), sum_balance().alias("outstanding"))
    )
    return cast_decimals_to_double(
        transition_totals.withColumn(
            "moves_out",
            F.sum("loan_count").over(Window.partitionBy(*MONTH_KEYS, "state")),
        ).select(
            *MONTH_KEYS,
            state_name("state").alias("from_state"),
            state_name("next_state").alias("to_state"),
            "loan_count",
            "outstanding",
            pct("loan_count", "moves_out").alias("roll_pct"),
        )
    )


def vintage_npa_curves(loans: DataFrame) -> DataFrame:
    """Compute cumulative default rates, by count and amount, for each origination quarter and month on book.

    A loan counts as defaulted from its first default onwards, and stays in its vintage after it ends. Loans are
    pre-aggregated by origination and default month, so only those cohorts are exploded over months on book.
    """
    cohorts = (
        current_book(loans)
        .groupBy("loan_id")
        .agg(
            F.min(month_index()).alias("start"),
            F.max(month_index()).alias("last_seen"),
            F.min(F.when(is_defaulted(), month_index())).alias("went_bad"),
            F.min_by("disbursed_amount", month_index()).alias("amount"),
        )
        .groupBy("start", "went_bad")
        .agg(
            F.count("*").alias("loans"),
            total("amount").alias("amount"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "age_reached",
            F.max("last_seen").over(Window.partitionBy()) - F.col("start"),
        )
    )
    has_defaulted = F.col("went_bad") - F.col("start") <= F.col("months_on_book")
    return cast_decimals_to_double(
        cohorts.withColumn("vintage", format_quarter("start"))
        .withColumn("months_on_book", F.explode(F.sequence(F.lit(0), "age_reached")))
        .groupBy("vintage", "months_on_book")
        .agg(
            total("loans").alias("loan_count"),
            total("loans", has_defaulted).alias("bad_loans"),
            pct(total("loans", has_defaulted), total("loans")).alias("bad_loans_pct"),
            pct(total("amount", has_defaulted), total("amount")).alias(
                "bad_amount_pct"
            ),
        )
    )


def npa_resolution_curves(loans: DataFrame) -> DataFrame:
    """Compute cumulative upgrade, closure and write-off rates by product and months since becoming non-performing.

    Each transition to NPA starts an episode, which ends at the next row with a different known status. An episode
    counts only at ages observable by the latest month, so recent (right-censored) ones are not treated as unresolved.
    """
    known_status_loans = current_book(loans).filter(has_status(*STATUSES))
    preceding_rows_window = loan_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    cohorts = (
        known_status_loans.withColumn(
            "episode", F.count_if(~is_npa()).over(preceding_rows_window)
        )
        .groupBy("loan_id", "episode")
        .agg(
            F.min_by("product_type", month_index()).alias("product_type"),
            F.min(F.when(is_npa(), month_index())).alias("turned"),
            F.max(month_index()).alias("last_seen"),
            F.max_by("status", month_index()).alias("status"),
        )
        .withColumn("age_reached", get_latest_month(loans).number - F.col("turned"))
        .filter(F.col("age_reached") > 0)
        .groupBy(
            "product_type",
            "age_reached",
            "status",
            (F.col("last_seen") - F.col("turned")).alias("lasted"),
        )
        .count()
    )
    has_ended = F.col("lasted") <= F.col("months_since_npa")
    outcome_rates = (
        pct(total("count", has_ended & has_status(status)), total("count")).alias(
            f"{outcome}_pct"
        )
        for outcome, status in (
            ("upgraded", ACTIVE),
            ("closed", CLOSED),
            ("written_off", WRITTEN_OFF),
        )
    )
    cohorts_by_age = cohorts.withColumn(
        "months_since_npa", F.explode(F.sequence(F.lit(1), "age_reached"))
    )
    return cast_decimals_to_double(
        cohorts_by_age.groupBy("product_type", "months_since_npa").agg(
            total("count").alias("episodes"), *outcome_rates
        )
    )


def par90_npa_lead(
    loans: DataFrame, lags: Sequence[int] = (1, 2, 3, 4, 5, 6), min_pairs: int = 3
) -> DataFrame:
    """Correlate each product's PAR 90 ratio with its gross NPA ratio each of ``lags`` months later.

    ``correlation`` is the Pearson coefficient, or null if either series is constant.
    """

    def balance_ratio(condition: Column) -> Column:
        # Whole hundredths are exactly representable as doubles, so equal ratios of different books compare equal.
        return F.try_divide(
            (sum_balance(condition) * 100).cast("double"),
            (sum_balance() * 100).cast("double"),
        )

    monthly_ratios = (
        current_book(loans)
        .filter(is_live())
        .groupBy("product_type", *MONTH_KEYS)
        .agg(
            sum_balance().alias("book"),
            balance_ratio(is_overdue(90)).alias("at_risk"),
            balance_ratio(is_npa()).alias("npa"),
        )
        .filter(F.col("book") > 0)
    )
    future_npa_ratios = F.array(
        *(shift_by_months("npa", lag, by=["product_type"]) for lag in lags)
    )
    lagged_pairs = monthly_ratios.withColumn(
        "later", F.map_from_arrays(F.lit(list(lags)), future_npa_ratios)
    ).select("product_type", "at_risk", F.explode("later").alias("lag_months", "npa"))
    both_have_variance = (F.min("at_risk") < F.max("at_risk")) & (
        F.min("npa") < F.max("npa")
    )
    pearson = F.try_divide(
        F.covar_pop("at_risk", "npa"), F.stddev_pop("at_risk") * F.stddev_pop("npa")
    )
    return (
        lagged_pairs.filter(F.col("npa").isNotNull())
        .groupBy("product_type", "lag_months")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def _aggregate_status_transitions(loans: DataFrame) -> DataFrame:
    """Aggregate balances by month, previous-month status (``was``) and current status (``now``).

    Rows are pre-aggregated by their previous status and by whether the loan has a row in the next month. A group
    with no next-month row is emitted again a month later as dropped loans, then with null amounts for each
    month after that, so that every calendar month up to the latest is present.
    """
    transition_totals = (
        current_book(
            loans.withColumn("status", F.when(has_status(*STATUSES), F.col("status")))
        )
        .select(
            month_index().alias("at"),
            "status",
            "outstanding_amount",
            adjacent_month_value("status", -1).alias("earlier_status"),
            adjacent_month_value("outstanding_amount", -1).alias("earlier_amount"),
            F.lag("loan_id").over(loan_history_window()).isNull().alias("is_new"),
            adjacent_month_value("loan_id", 1).isNotNull().alias("goes_on"),
        )
        .groupBy("at", "status", "earlier_status", "is_new", "goes_on")
        .agg(
            sum_balance().alias("amount"),
            total("earlier_amount").alias("earlier_amount"),
        )
        .withColumn("latest", F.max("at").over(Window.partitionBy()))
    )
    monthly_transitions = expand_to_month_spine(
        transition_totals,
        F.col("at"),
        F.when(F.col("goes_on"), F.col("at")).otherwise(F.col("latest")),
    )
    is_reported_month = month_index() == F.col("at")
    is_dropped_month = month_index() == F.col("at") + 1
    return monthly_transitions.select(
        *MONTH_KEYS,
        "is_new",
        F.when(is_reported_month, F.col("earlier_status"))
        .when(is_dropped_month, F.col("status"))
        .alias("was"),
        F.when(is_reported_month, F.col("earlier_amount"))
        .when(is_dropped_month, F.col("amount"))
        .alias("opening_amount"),
        F.when(is_reported_month, F.col("status")).alias("now"),
        F.when(is_reported_month, F.col("amount")).alias("closing_amount"),
    )


def _previous_status_in(*statuses: str) -> Column:
    return F.col("was").isin(*statuses).eqNullSafe(True)


def _current_status_in(*statuses: str) -> Column:
    return F.col("now").isin(*statuses).eqNullSafe(True)


def _opening_total(condition: Column) -> Column:
    return total("opening_amount", condition)


def _closing_total(condition: Column) -> Column:
    return total("closing_amount", condition)


def _exit_columns(in_opening_balance: Column) -> list[Column]:
    """Build aggregate columns for the opening balances of loans that left the book, one per exit reason."""
    return [
        _opening_total(in_opening_balance & _current_status_in(CLOSED)).alias("closed"),
        _opening_total(in_opening_balance & _current_status_in(WRITTEN_OFF)).alias(
            "written_off"
        ),
        _opening_total(in_opening_balance & ~_current_status_in(*STATUSES)).alias(
            "dropped"
        ),
    ]
