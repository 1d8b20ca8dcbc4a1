"""Peer-group anomaly detection that flags loan-months for manual review before reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import CLOSED, WRITTEN_OFF, has_status, is_live
from loangauge.functions.months import month_index
from loangauge.operators.book import (
    LOAN_MONTH_KEYS,
    loan_history_window,
    join_loans_and_postings,
)
from loangauge.operators.joins import null_safe_left_join, lookup_join
from loangauge.session import materialize

# Minimum spread per measure, so that tiny deviations among near-identical peers do not score high.
MIN_SPREADS = {
    "balance": 0.05,
    "balance_change": 0.02,
    "interest_rate": 0.5,
    "instalment": 0.1,
    "receipts": 0.5,
}

# Percentiles are computed from histograms to keep scores deterministic. Bins are linear near zero and
# widen further out, so the bin count grows only logarithmically with the largest value.
BINS_PER_MIN_SPREAD = 10
LINEAR_BINS = 1_000

# A normal distribution has this many standard deviations between its 5th and 95th percentiles.
STDDEVS_IN_90_PCT_RANGE = 3.29

LIFECYCLE_KEYS = ["phase", "age_band"]
PEER_GROUP_KEYS = ["product_type", *LIFECYCLE_KEYS]
AGE_BAND_MONTHS = 12

# Number of loan-months at which product-level and pooled statistics get equal weight.
CREDIBILITY_PEER_COUNT = 30
BALANCE_LOOKBACK = 3


def loan_anomaly_scores(
    loans: DataFrame, collections: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score each loan-month by the largest absolute robust z-score of its measures within its peer group.

    Peer groups are defined by product, loan age in years and phase (live or ended). Statistics for rare products
    are shrunk towards those pooled across all products, and are percentile-based so outliers cannot skew them.
    ``reason`` names the highest-scoring measure, and is null if all measures are null.
    """
    measures_df = materialize(_compute_measures(loans, collections))
    histograms_df = materialize(_build_histograms(measures_df))
    peer_stats_df = null_safe_left_join(
        _compute_peer_stats(histograms_df, PEER_GROUP_KEYS, "own"),
        _compute_peer_stats(histograms_df, LIFECYCLE_KEYS, "pooled"),
        LIFECYCLE_KEYS,
    )
    scores = {f"{measure}_score": _robust_z_score(measure) for measure in MIN_SPREADS}
    max_score = F.greatest(*scores)
    reason = F.coalesce(
        *(
            F.when(F.col(score) == max_score, measure)
            for score, measure in zip(scores, MIN_SPREADS)
        )
    )
    return (
        lookup_join(measures_df, peer_stats_df, PEER_GROUP_KEYS)
        .withColumns(scores)
        .select(
            *LOAN_MONTH_KEYS,
            "product_type",
            *scores,
            F.zeroifnull(max_score).alias("score"),
            reason.alias("reason"),
        )
        .withColumn("flagged", F.col("score") >= threshold)
    )


def _compute_measures(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute the measures for each reported loan-month, normalized to be independent of loan size."""
    disbursed, outstanding, instalment, due, collected = (
        F.col(name).cast("double")
        for name in (
            "disbursed_amount",
            "outstanding_amount",
            "emi_amount",
            "amount_due",
            "amount_collected",
        )
    )
    instalment_ratio = F.try_divide(instalment, disbursed)
    age_months = month_index() - F.min(month_index()).over(loan_history_window())
    return (
        join_loans_and_postings(loans, collections)
        .filter("reported")
        .select(
            *LOAN_MONTH_KEYS,
            "product_type",
            F.when(is_live(), "live")
            .when(has_status(CLOSED, WRITTEN_OFF), "ended")
            .alias("phase"),
            F.floor(age_months / AGE_BAND_MONTHS).alias("age_band"),
            F.try_divide(outstanding, disbursed).alias("balance"),
            F.try_divide(_monthly_change(outstanding), disbursed).alias(
                "balance_change"
            ),
            F.col("interest_rate").cast("double"),
            # Instalments vary multiplicatively with tenure; a log scale also exposes near-zero outliers.
            F.when(
                instalment_ratio.isNotNull(),
                F.log(F.greatest(instalment_ratio, F.lit(1e-4))),
            ).alias("instalment"),
            F.try_divide(collected, F.greatest(due, instalment)).alias("receipts"),
        )
    )


def _monthly_change(balance: Column) -> Column:
    """Return the monthly change from the recent balance closest in value, so a correction is not seen as a jump."""

    def change_at_lag(offset: int) -> Column:
        change = balance - F.lag(balance, offset).over(loan_history_window())
        months = month_index() - F.lag(month_index(), offset).over(
            loan_history_window()
        )
        return F.when(
            change.isNotNull(),
            F.struct(F.abs(change).alias("size"), (change / months).alias("monthly")),
        )

    return F.least(*map(change_at_lag, range(1, BALANCE_LOOKBACK + 1))).monthly


def _build_histograms(measures_df: DataFrame) -> DataFrame:
    """Count loan-months by peer group, ``measure`` and binned ``value``."""
    bin_widths = [spread / BINS_PER_MIN_SPREAD for spread in MIN_SPREADS.values()]
    bin_width = F.get(F.lit(bin_widths), "measure")
    bin_index = F.rint(F.asinh(F.abs("value") / bin_width / LINEAR_BINS) * LINEAR_BINS)
    binned_value = (
        F.signum("value") * F.sinh(bin_index / LINEAR_BINS) * LINEAR_BINS * bin_width
    )
    return (
        measures_df.select(
            *PEER_GROUP_KEYS,
            F.posexplode(F.array(*MIN_SPREADS)).alias("measure", "value"),
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*PEER_GROUP_KEYS, "measure", binned_value.alias("value"))
        .count()
    )


def _compute_peer_stats(
    histograms_df: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    """Return one row per peer group, with ``output_col`` mapping each measure to its count, median and spread."""
    window = Window.partitionBy(*group_keys, "measure")
    cdf = F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window)
    p05, median, p95 = (
        F.min(F.when(F.col("reached") >= quantile, F.col("value")))
        for quantile in (0.05, 0.5, 0.95)
    )
    spread = (p95 - p05) / STDDEVS_IN_90_PCT_RANGE
    return (
        histograms_df.groupBy(*group_keys, "measure", "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("reached", cdf)
        .groupBy(*group_keys, "measure")
        .agg(
            F.struct(
                F.sum("count").alias("peers"),
                median.alias("median"),
                spread.alias("spread"),
            ).alias("norm")
        )
        .groupBy(group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", "norm"))).alias(
                output_col
            )
        )
    )


def _robust_z_score(measure: str) -> Column:
    product_stats, pooled_stats = (
        F.try_element_at(stats_col, F.lit(list(MIN_SPREADS).index(measure)))
        for stats_col in ("own", "pooled")
    )
    credibility = product_stats.peers / (product_stats.peers + CREDIBILITY_PEER_COUNT)
    median, spread = (
        credibility * product_stats[stat] + (1 - credibility) * pooled_stats[stat]
        for stat in ("median", "spread")
    )
    return F.abs(F.col(measure) - median) / F.greatest(
        spread, F.lit(MIN_SPREADS[measure])
    )
