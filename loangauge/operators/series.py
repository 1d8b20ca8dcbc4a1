"""Generic operators for monthly time series: month spines, interpolation, latest values and means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.money import cast_decimals_to_double, mean, safe_divide
from loangauge.functions.months import (
    MONTH_KEYS,
    Month,
    month_index,
    format_period,
    year_and_month,
)


def sort_by_month(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and sort a monthly result chronologically."""
    return cast_decimals_to_double(df).orderBy(*MONTH_KEYS)


def expand_to_month_spine(
    df: DataFrame, first: Month | Column, last: Month | Column
) -> DataFrame:
    """Repeat each row for every month from ``first`` to ``last``, setting its ``year`` and ``month``.

    The bounds are fixed months or month index columns. Rows with an empty range are dropped.
    """
    start, end = (
        F.lit(bound.number) if isinstance(bound, Month) else bound
        for bound in (first, last)
    )
    exploded = df.withColumn(
        "_month_no", F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    return exploded.withColumns(year_and_month("_month_no")).drop("_month_no")


def shift_by_months(value_col: str, months: int, by: Sequence[str] = ()) -> Column:
    """Return ``value_col`` exactly ``months`` calendar months later (earlier if negative). Assumes one row per month."""
    return F.max(value_col).over(
        Window.partitionBy(*by).orderBy(month_index()).rangeBetween(months, months)
    )


def last_non_null_value(value_col: str, sort_key: Column) -> Column:
    """Aggregate to the last non-null ``value_col`` by ``sort_key``. Plain ``max_by`` would return a newer null."""
    return F.max_by(value_col, F.when(F.col(value_col).isNotNull(), sort_key))


def interpolate_monthly(
    points: DataFrame,
    value_col: str,
    by: Sequence[str],
    span: tuple[Month, Month] | None = None,
    places: int | None = None,
) -> DataFrame:
    """Linearly interpolate each series to one value per calendar month.

    ``points`` has at most one row per series and month; rows with a non-null value are the anchors. A series is
    constant before its first anchor and after its last, and null if it has none. The result covers ``span`` if
    given, otherwise each series from its first to its last row, and flags anchor months with ``is_anchor``.
    Values are doubles, or exact decimals rounded to ``places``.
    """
    series_window = Window.partitionBy(*by)
    ordered_window = series_window.orderBy("at")
    first, last = (
        (F.lit(bound.number) for bound in span)
        if span
        else (F.min("at").over(series_window), F.max("at").over(series_window))
    )
    is_null_series_placeholder = (F.count("known").over(series_window) == 0) & (
        F.col("at") == F.min("at").over(series_window)
    )
    segments = (
        points.select(*by, month_index().alias("at"), F.col(value_col).alias("known"))
        .withColumns(
            {
                "first": first,
                "last": last,
                "kept": F.col("known").isNotNull() | is_null_series_placeholder,
            }
        )
        .filter("kept")
        .withColumns(
            {
                "start": F.greatest(
                    "first",
                    F.when(F.lag("at").over(ordered_window).isNotNull(), F.col("at")),
                ),
                "next_at": F.lead("at").over(ordered_window),
                "next_known": F.lead("known").over(ordered_window),
            }
        )
    )
    spine = expand_to_month_spine(
        segments, F.col("start"), F.least("last", F.col("next_at") - 1)
    )

    anchor_value = F.col("known")
    offset = month_index() - F.col("at")
    gap = F.col("next_at") - F.col("at")
    weighted_sum = anchor_value * (gap - offset) + F.col("next_known") * offset
    interpolated = (
        weighted_sum.cast("double") / gap
        if places is None
        else safe_divide(weighted_sum, gap, places)
    )
    return spine.select(
        *by,
        *MONTH_KEYS,
        F.when((offset > 0) & gap.isNotNull(), interpolated)
        .otherwise(anchor_value)
        .alias(value_col),
        ((offset == 0) & anchor_value.isNotNull()).alias("is_anchor"),
    )


def latest_non_null(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    order_by: Sequence[str] = tuple(MONTH_KEYS),
) -> DataFrame:
    """Return each group's ``last_period`` and the latest non-null value of each column."""
    return df.groupBy(*by).agg(
        format_period(F.max(month_index())).alias("last_period"),
        *(
            last_non_null_value(name, F.struct(*order_by)).alias(name)
            for name in columns
        ),
    )


def mean_non_null(
    df: DataFrame, columns_by_alias: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``row_count`` and the mean of each decimal column, ignoring nulls per column.

    ``columns_by_alias`` maps each output name to its source column.
    """
    mean_exprs = (mean(source).alias(name) for name, source in columns_by_alias.items())
    return cast_decimals_to_double(
        df.groupBy(*by).agg(F.count("*").alias("row_count"), *mean_exprs)
    )
