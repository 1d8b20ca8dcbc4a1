"""Markov chain model of loan migration between states, using each product's historical roll rates.

Counting transitions is the expensive step. It yields one 8x8 transition matrix per product, which is stored
in an array column and processed with higher-order functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    DPD_BUCKETS,
    STATES,
    WRITTEN_OFF,
    sum_balance,
    state_name,
)
from loangauge.functions.months import is_in_month
from loangauge.operators.book import get_latest_month
from loangauge.operators.movement import get_state_transitions


def dpd_migration_forecast(loans: DataFrame, months: int = 12) -> DataFrame:
    """Forecast the state distribution of the latest month's loans and balances for each of the next ``months``.

    Repayments and new lending are not modelled, so a product's totals are the same at every horizon.
    """

    def project_distribution(measure: str) -> Column:
        initial = F.transform(
            _state_indices(),
            lambda state: F.zeroifnull(F.try_element_at("history", state)[measure]),
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), months - 1),
            F.array(_apply_transition(initial)),
            lambda acc, _: F.array_append(
                acc, _apply_transition(F.element_at(acc, -1))
            ),
        )

    products = _build_transition_matrices(loans).filter(
        F.exists(F.map_values("history"), lambda state: state.starting_loans > 0)
    )
    projections = products.select(
        "product_type",
        project_distribution("starting_loans").alias("loans"),
        project_distribution("exposure").alias("lakhs"),
    )
    horizons = projections.select(
        "product_type",
        F.posexplode(F.arrays_zip("loans", "lakhs")).alias("step", "then"),
    )
    return horizons.select(
        "*", F.posexplode("then.loans").alias("state", "expected_loans")
    ).select(
        "product_type",
        (F.col("step") + 1).alias("months_ahead"),
        state_name("state").alias("state"),
        "expected_loans",
        F.get("then.lakhs", "state").alias("expected_outstanding"),
    )


def lifetime_writeoff_risk(loans: DataFrame) -> DataFrame:
    """Compute the lifetime write-off probability and the latest month's balance at risk per product and bucket."""
    absorption_probs = F.aggregate(
        F.sequence(F.lit(0), F.lit(len(DPD_BUCKETS) - 1)),
        F.col("chances"),
        _eliminate_state,
    )
    states = (
        _build_transition_matrices(loans)
        .withColumn("fates", absorption_probs)
        .select("*", F.explode("history").alias("state", "seen"))
    )
    probability = F.get(F.get("fates", "state"), STATES.index(WRITTEN_OFF))
    return states.filter(F.col("seen.move_count") > 0).select(
        "product_type",
        state_name("state").alias("state"),
        "seen.move_count",
        probability.alias("writeoff_probability"),
        "seen.outstanding",
        (F.col("seen.outstanding") * probability).alias("balance_at_risk"),
    )


def _build_transition_matrices(loans: DataFrame) -> DataFrame:
    """Build each product's per-state statistics (``history``) and monthly transition matrix (``chances``).

    A state with no observed outgoing transitions is treated as absorbing.
    """
    is_latest = is_in_month(get_latest_month(loans))
    is_starting = is_latest & (F.col("outstanding_amount") > 0)
    state_stats = F.struct(
        F.array(
            *(F.count_if(F.col("next_state") == state) for state in range(len(STATES)))
        ).alias("moves"),
        F.count("next_state").alias("move_count"),
        F.count_if(is_starting).cast("double").alias("starting_loans"),
        sum_balance(is_starting).cast("double").alias("exposure"),
        sum_balance(is_latest).cast("double").alias("outstanding"),
    )

    def transition_prob(source: Column, target: Column) -> Column:
        source_stats = F.try_element_at("history", source)
        return F.coalesce(
            F.try_divide(F.get(source_stats.moves, target), source_stats.move_count),
            (source == target).cast("double"),
        )

    transition_matrix = F.transform(
        _state_indices(),
        lambda source: F.transform(
            _state_indices(), lambda target: transition_prob(source, target)
        ),
    )
    return (
        get_state_transitions(loans)
        .groupBy("product_type", "state")
        .agg(state_stats.alias("seen"))
        .groupBy("product_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("state", "seen"))).alias(
                "history"
            )
        )
        .withColumn("chances", transition_matrix)
    )


def _apply_transition(distribution: Column) -> Column:
    """Advance a state distribution by one month by multiplying it by the transition matrix."""

    def next_amount(target: Column) -> Column:
        return _array_sum(
            F.zip_with(
                distribution,
                "chances",
                lambda amount, chances: amount * F.get(chances, target),
            )
        )

    return F.transform(_state_indices(), next_amount)


def _eliminate_state(chances: Column, state: Column) -> Column:
    """Eliminate ``state`` from the transition matrix by redistributing its incoming transitions over its exits.

    Once all DPD buckets are eliminated, each row holds the absorption probabilities. The method uses no
    subtraction or iterative approximation, so an unreachable outcome has a probability of exactly 0.
    """
    exit_probs = F.transform(
        F.get(chances, state),
        lambda prob, target: F.when(target == state, 0.0).otherwise(prob),
    )

    def redistribute(row: Column) -> Column:
        scale = F.get(row, state) / _array_sum(exit_probs)
        updated_row = F.zip_with(
            row,
            exit_probs,
            lambda direct_prob, exit_prob: direct_prob + scale * exit_prob,
        )
        return F.transform(
            updated_row,
            lambda prob, target: F.when(target == state, 0.0).otherwise(prob),
        )

    return F.when(
        _array_sum(exit_probs) > 0, F.transform(chances, redistribute)
    ).otherwise(chances)


def _state_indices() -> Column:
    return F.sequence(F.lit(0), F.lit(len(STATES) - 1))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
