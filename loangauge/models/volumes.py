"""Fit the planning curve to actual new lending and forecast disbursements from it.

A product's history has only one value per calendar month, so it is collected into an array and fitted per row.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import BASE_YEAR, season, volume_curve
from loangauge.functions.money import clamp, lakhs_to_crores
from loangauge.functions.months import is_up_to_month, month_index
from loangauge.operators.book import get_latest_month
from loangauge.operators.planning import PRODUCT_MONTH_KEYS, aggregate_new_lending
from loangauge.operators.series import expand_to_month_spine

# Each round tries this many amplitudes on either side of the best so far, then shrinks the step by the same factor.
GRID_SEARCH_POINTS = 32
GRID_SEARCH_ROUNDS = 8

# Number of recent months used to set the forecast level.
LEVEL_MONTHS = 6

# Number of additional months of lending over which the forecast shifts from that flat level to the fitted curve.
BLENDING_MONTHS = 12


def volume_model_fit(loans: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit the ``base`` (crores), ``growth`` and ``amplitude`` of each product's new lending by least squares.

    Only months with lending are used, and products with fewer than ``min_months`` of them are excluded.
    """
    products = (
        _monthly_volumes(loans)
        .filter(F.col("volume") > 0)
        .groupBy("product_type")
        .agg(F.count("*").alias("month_count"), _collect_points().alias("points"))
        .filter(F.col("month_count") >= min_months)
    )
    squared_error = _sum_over(
        F.col("points"), lambda point: F.pow(point.volume - _fitted_volume(point), 2)
    )
    rmse = F.sqrt(squared_error / F.col("month_count")).alias("rmse")
    return _fit_volume_curve(products).select(
        "product_type", "month_count", "base", "growth", "amplitude", rmse
    )


def disbursement_forecast(
    loans: DataFrame, months: int = 6, held_out: int = 6
) -> DataFrame:
    """Forecast each product's new lending for ``months`` after a cutoff, alongside the actuals.

    The cutoff is ``held_out`` months before the latest month; pass 0 to forecast future months, whose actuals
    are null. The fitted curve sets the shape and recent months set the level. Trend and seasonality are hard
    to separate in a short history, so the curve's weight increases with each month of lending.
    """
    latest_month = get_latest_month(loans)
    cutoff = latest_month.plus(-held_out)
    product_volumes = (
        _monthly_volumes(loans)
        .groupBy("product_type")
        .agg(
            F.min(month_index()).alias("since"),
            F.collect_list(F.struct(month_index(), "volume")).alias("lent"),
        )
    )
    volume = F.zeroifnull(F.try_element_at(F.map_from_entries("lent"), month_index()))
    histories = (
        expand_to_month_spine(product_volumes, F.col("since"), cutoff)
        .withColumn("volume", volume)
        .groupBy("product_type")
        .agg(
            F.first("lent").alias("lent"),
            F.slice(F.reverse(_collect_points()), 1, LEVEL_MONTHS).alias("recent"),
            _collect_points().alias("points"),
            clamp(
                (F.count_if(F.col("volume") > 0) - LEVEL_MONTHS) / BLENDING_MONTHS, 0, 1
            ).alias("trust"),
        )
    )
    recent_points = F.col("recent")
    recent_volume = _sum_over(recent_points, lambda point: point.volume)
    recent_fit = _sum_over(recent_points, _fitted_volume)
    curve_forecast = (
        volume_curve(F.col("base"), F.col("growth"), F.col("amplitude"))
        * recent_volume
        / recent_fit
    )
    flat_forecast = recent_volume / F.size(recent_points)
    forecast = flat_forecast + F.when(
        recent_fit > 0, F.col("trust") * (curve_forecast - flat_forecast)
    ).otherwise(0)
    return expand_to_month_spine(
        _fit_volume_curve(histories), cutoff.plus(1), cutoff.plus(months)
    ).select(
        *PRODUCT_MONTH_KEYS,
        F.when(is_up_to_month(latest_month), volume).alias("actual_crores"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_crores"),
    )


def _monthly_volumes(loans: DataFrame) -> DataFrame:
    return aggregate_new_lending(loans).withColumn(
        "volume", lakhs_to_crores(F.zeroifnull("disbursed")).cast("double")
    )


def _collect_points() -> Column:
    """Return an aggregate expression that collects a product's monthly data points in chronological order."""
    years = (F.col("year") - BASE_YEAR).cast("double")
    return F.sort_array(
        F.collect_list(
            F.struct(years.alias("years"), "month", season().alias("season"), "volume")
        )
    )


def _fitted_volume(point: Column) -> Column:
    return (
        F.col("base")
        * (1 + F.col("growth") * point.years)
        * (1 + F.col("amplitude") * point.season)
    )


def _fit_volume_curve(products: DataFrame) -> DataFrame:
    """Add the ``base``, ``growth`` and ``amplitude`` that best fit each row's ``points``.

    For a fixed amplitude, linear regression gives the other two parameters, leaving a one-dimensional grid
    search. The search runs over the angle whose tangent is the amplitude, so it covers every amplitude and
    does not depend on an initial guess.
    """

    def refine_grid(best_fit: Column, iteration: Column) -> Column:
        step = math.pi / 2 / F.pow(F.lit(GRID_SEARCH_POINTS), iteration)
        offsets = F.sequence(F.lit(-GRID_SEARCH_POINTS), F.lit(GRID_SEARCH_POINTS))
        return F.array_min(
            F.transform(
                offsets, lambda offset: _fit_at_angle(best_fit.angle + offset * step)
            )
        )

    def to_curve_params(best_fit: Column) -> Column:
        # A zero level in the base year is the limit of base -> 0 and growth -> infinity, so use an epsilon.
        level = F.when(best_fit.level == 0, 1e-12).otherwise(best_fit.level)
        return F.struct(
            (level * F.cos(best_fit.angle)).alias("base"),
            (best_fit.slope / level).alias("growth"),
            F.tan(best_fit.angle).alias("amplitude"),
        )

    curve_params = F.aggregate(
        F.sequence(F.lit(1), F.lit(GRID_SEARCH_ROUNDS)),
        _fit_at_angle(F.lit(0.0)),
        refine_grid,
        to_curve_params,
    )
    return products.select("*", F.inline(F.array(curve_params)))


def _fit_at_angle(angle: Column) -> Column:
    """Fit the ``level`` and yearly ``slope`` by least squares for the seasonal factor defined by ``angle``.

    The squared ``error`` is the first field of the returned struct, so fits sort by it.
    """
    # Sums for the normal equations, where w is the seasonal factor, x the years and y the volume.
    sum_names = ("ww", "wwx", "wwxx", "wy", "wxy")

    def seasonal_factor(point: Column) -> Column:
        return F.cos(angle) + F.sin(angle) * point.season

    def accumulate(sums: Column, point: Column) -> Column:
        w = seasonal_factor(point)
        x = point.years
        y = point.volume
        terms = (w * w, w * w * x, w * w * x * x, w * y, w * x * y)
        return F.struct(
            *((sums[name] + term).alias(name) for name, term in zip(sum_names, terms))
        )

    def solve(sums: Column) -> Column:
        slope = F.zeroifnull(
            F.try_divide(
                sums.ww * sums.wxy - sums.wwx * sums.wy,
                sums.ww * sums.wwxx - sums.wwx**2,
            )
        )
        level = F.zeroifnull(F.try_divide(sums.wy - slope * sums.wwx, sums.ww))
        error = _sum_over(
            F.col("points"),
            lambda point: (
                point.volume - (level + slope * point.years) * seasonal_factor(point)
            )
            ** 2,
        )
        return F.struct(
            error.alias("error"),
            angle.alias("angle"),
            level.alias("level"),
            slope.alias("slope"),
        )

    return F.aggregate(
        "points",
        F.struct(*(F.lit(0.0).alias(name) for name in sum_names)),
        accumulate,
        solve,
    )


def _sum_over(points: Column, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(points, F.lit(0.0), lambda acc, point: acc + term(point))
