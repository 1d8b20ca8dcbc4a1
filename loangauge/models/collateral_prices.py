"""Estimate collateral values between valuations using a repeat-sales price index.

Assets are valued about once a year, so recorded values overstate vehicles and understate property. Two
valuations of the same asset measure the price change between those months, independent of its characteristics.
The index is the best fit to all such pairs, using the repeat-sales regression of Bailey, Muth and Nourse.

Spark aggregates the pairs by asset class, start month and end month. The driver collects only these aggregates,
whose count depends on the date range, not the book size. The fitted index is a column expression and needs no join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.money import clamp, to_column, pct, total
from loangauge.functions.months import MONTH_KEYS, month_index, year_and_month
from loangauge.operators.book import LOAN_MONTH_KEYS, get_latest_month, get_year_range
from loangauge.operators.collateral import get_live_balances
from loangauge.operators.intervals import interval_join, build_validity_intervals
from loangauge.schemas import TOTAL
from loangauge.session import materialize

# Asset types with their own index. All other types, including null, share a single index.
ASSET_CLASSES = ("Deposit", "Machinery", "Property", "Stock", "Vehicle")
OTHER_ASSET_CLASS = "Other"

# Price changes are clamped to this factor in either direction; larger ones are usually data entry errors.
MAX_PRICE_MOVE = 3
DRIFT_REGULARIZATION = 200
HOLDOUT_MONTHS = 6


@dataclass(frozen=True)
class PricePath:
    """A log-price series: a monthly ``drift`` plus deviations from it (``departures``), starting at month ``first``."""

    drift: float
    first: int
    departures: Sequence[float]

    def at(self, month: Column) -> Column:
        """Return the log price at a month index. Outside the fitted range, extrapolate using only the drift."""
        elapsed = month - self.first
        return self.drift * elapsed + F.get(
            F.lit(list(self.departures)), clamp(elapsed, 0, len(self.departures) - 1)
        )


@dataclass(frozen=True)
class PriceIndex:
    """Price paths by asset class. A class with no revaluations has no path, and its price is held constant."""

    paths: Mapping[str, PricePath]

    def log_change(self, start_month: Column | str, end_month: Column | str) -> Column:
        """Return the log price change of a row's ``asset_class`` between two month indices."""
        changes = (
            F.when(
                F.col("asset_class") == asset_class,
                path.at(to_column(end_month)) - path.at(to_column(start_month)),
            )
            for asset_class, path in self.paths.items()
        )
        return F.coalesce(*changes, F.lit(0.0))


def build_revaluation_pairs(valuations: DataFrame) -> DataFrame:
    """Pair each asset's consecutive positive valuations, with their months (``before``, ``after``) and ``log_change``.

    Each pair takes the ``asset_class`` of its earlier valuation. Input rows are deduplicated.
    """
    asset_window = Window.partitionBy("loan_id", "asset_id").orderBy(month_index())
    log_value = F.log(F.col("value").cast("double"))
    return (
        _classify_valuations(valuations.filter("realisable_value > 0"))
        .select(
            F.lag("asset_class").over(asset_window).alias("asset_class"),
            F.lag(month_index()).over(asset_window).alias("before"),
            month_index().alias("after"),
            (log_value - F.lag(log_value).over(asset_window)).alias("log_change"),
        )
        .filter("before IS NOT NULL")
    )


def fit_price_index(
    pairs_df: DataFrame, stiffness: float = DRIFT_REGULARIZATION
) -> PriceIndex:
    """Fit a price index to the output of ``build_revaluation_pairs`` by regularized least squares.

    Monthly changes are shrunk towards the asset class's drift with a weight equivalent to ``stiffness``
    revaluations. This stabilizes sparse months and resolves what annual pairs alone leave underdetermined.
    """
    if stiffness <= 0:
        raise ValueError(f"The stiffness must be positive, not {stiffness}")
    clamped_change = clamp(
        F.col("log_change"), -math.log(MAX_PRICE_MOVE), math.log(MAX_PRICE_MOVE)
    )
    stats_by_class: dict[str, list[list[float]]] = {}
    for asset_class, *stats in (
        pairs_df.groupBy("asset_class", "before", "after")
        .agg(F.count("*"), _deterministic_mean(clamped_change))
        .collect()
    ):
        stats_by_class.setdefault(asset_class, []).append(stats)
    return PriceIndex(
        {
            asset_class: _fit_price_path(sorted(pair_stats), stiffness)
            for asset_class, pair_stats in sorted(stats_by_class.items())
        }
    )


def collateral_price_index(
    valuations: DataFrame, stiffness: float = DRIFT_REGULARIZATION
) -> DataFrame:
    """Return each class's ``price_index`` (base 100) and revaluation count for every month its pairs span."""
    pairs_df = materialize(build_revaluation_pairs(valuations))
    index = fit_price_index(pairs_df, stiffness)
    monthly_counts_df = pairs_df.groupBy("asset_class", "after").agg(
        F.count("*").alias("pairs"), F.min("before").alias("first")
    )
    return (
        monthly_counts_df.groupBy("asset_class")
        .agg(
            F.min("first").alias("first"),
            F.max("after").alias("last"),
            F.map_from_entries(F.collect_list(F.struct("after", "pairs"))).alias(
                "pairs"
            ),
        )
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .withColumns(year_and_month("number"))
        .select(
            "asset_class",
            *MONTH_KEYS,
            F.round(100 * F.exp(index.log_change("first", "number")), 2).alias(
                "price_index"
            ),
            F.zeroifnull(F.try_element_at("pairs", "number")).alias(
                "revaluation_count"
            ),
        )
        .orderBy("asset_class", *MONTH_KEYS)
    )


def backtest_price_index(
    valuations: DataFrame,
    holdout_months: int = HOLDOUT_MONTHS,
    stiffness: float = DRIFT_REGULARIZATION,
) -> DataFrame:
    """Backtest the index by asset class, holding out the revaluations from the last ``holdout_months``.

    The ``carried`` baseline carries the previous valuation forward unchanged. Error is 100 times the mean
    absolute log ratio of estimated to actual value, and a positive bias indicates overestimation.
    """
    pairs_df = materialize(build_revaluation_pairs(valuations))
    is_held_out = F.col("after") > get_latest_month(valuations).number - holdout_months
    index = fit_price_index(pairs_df.filter(~is_held_out), stiffness)
    residuals = {
        "carried": -F.col("log_change"),
        "indexed": index.log_change("before", "after") - F.col("log_change"),
    }
    metrics = (
        F.round(100 * _deterministic_mean(value), 2).alias(f"{method}_{metric}_pct")
        for method, residual in residuals.items()
        for metric, value in (("error", F.abs(residual)), ("bias", residual))
    )
    holdout_by_class = pairs_df.filter(is_held_out).groupBy("asset_class")
    return holdout_by_class.agg(
        F.count("*").alias("revaluation_count"), *metrics
    ).orderBy("asset_class")


def indexed_cover(
    loans: DataFrame, valuations: DataFrame, index: PriceIndex | None = None
) -> DataFrame:
    """Compute collateral cover per live loan-month, indexing each effective valuation to that month's prices.

    Rows, null handling and ``collateral_value`` match ``collateral_cover``. By default, ``index`` is fitted on
    all valuations, so earlier months have look-ahead bias; pass an index fitted on older data to avoid it.
    """
    index = index or fit_price_index(build_revaluation_pairs(valuations))
    intervals_df = build_validity_intervals(
        _classify_valuations(valuations.filter("realisable_value IS NOT NULL")),
        of=["loan_id", "asset_id"],
    )
    class_totals_df = intervals_df.groupBy(
        "loan_id", "asset_class", "valid_from", "valid_to"
    ).agg(F.sum("value").alias("value"))
    value_change = F.col("value").cast("double") * F.expm1(
        index.log_change("valid_from", month_index())
    )
    outstanding = F.col("outstanding_amount")
    indexed_value = total(F.col("value") + value_change.cast(TOTAL))
    return (
        interval_join(
            get_live_balances(loans),
            class_totals_df,
            ["loan_id"],
            get_year_range(loans),
            "left",
        )
        .groupBy(*LOAN_MONTH_KEYS, outstanding)
        .agg(
            total("value").cast(TOTAL).alias("collateral_value"),
            indexed_value.cast(TOTAL).alias("indexed_value"),
            pct(outstanding, indexed_value).cast("double").alias("indexed_ltv_pct"),
            F.when(
                outstanding.isNotNull(),
                F.greatest(outstanding - indexed_value, F.lit(0)),
            )
            .cast(TOTAL)
            .alias("indexed_unsecured"),
        )
    )


def _classify_valuations(valuations: DataFrame) -> DataFrame:
    """Return deduplicated valuations by asset and month, with an ``asset_class`` and a ``value`` floored at 0."""
    asset_class = F.when(
        F.col("asset_type").isin(*ASSET_CLASSES), F.col("asset_type")
    ).otherwise(OTHER_ASSET_CLASS)
    value = F.greatest("realisable_value", F.lit(0))
    return valuations.select(
        *LOAN_MONTH_KEYS,
        "asset_id",
        asset_class.alias("asset_class"),
        value.alias("value"),
    ).distinct()


def _deterministic_mean(value: Column) -> Column:
    """Return a mean aggregate for small doubles, summed as decimals so the result is independent of row order."""
    return F.sum(value.cast("decimal(20,12)")).cast("double") / F.count(value)


def _fit_price_path(
    pair_stats: Sequence[Sequence[float]], stiffness: float
) -> PricePath:
    """Solve the normal equations for each valuation month's deviation from the drift, with drift as the last unknown."""
    start_months, end_months, pair_counts, mean_changes = map(
        np.array, zip(*pair_stats)
    )
    months = np.union1d(start_months, end_months)
    num_months = len(months)
    normal_matrix = np.zeros((num_months + 1, num_months + 1))
    rhs = np.zeros(num_months + 1)

    param_indices = np.column_stack(
        [
            months.searchsorted(start_months),
            months.searchsorted(end_months),
            np.full(len(pair_counts), num_months),
        ]
    )
    regressors = np.column_stack(
        [
            -np.ones(len(pair_counts)),
            np.ones(len(pair_counts)),
            end_months - start_months,
        ]
    )
    weighted_regressors = pair_counts[:, None] * regressors
    np.add.at(
        normal_matrix,
        (param_indices[:, :, None], param_indices[:, None, :]),
        weighted_regressors[:, :, None] * regressors[:, None, :],
    )
    np.add.at(rhs, param_indices, weighted_regressors * mean_changes[:, None])

    diff_matrix = np.diff(np.eye(num_months, num_months + 1), axis=0)
    normal_matrix += diff_matrix.T * (stiffness / np.diff(months)) @ diff_matrix
    *deviations, drift = np.linalg.solve(normal_matrix[1:, 1:], rhs[1:])
    monthly_deviations = np.interp(
        np.arange(months[0], months[-1] + 1), months, [0, *deviations]
    )
    return PricePath(float(drift), int(months[0]), monthly_deviations.tolist())
