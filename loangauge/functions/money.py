"""Exact money arithmetic.

Amounts stay decimals until a result is handed out, and halves are rounded away from zero. A figure
therefore never depends on the order in which partitions were added up.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loangauge.schemas import MONEY

LAKHS_PER_CRORE = 100


def to_column(value: Column | str) -> Column:
    """The column itself, or the column of that name."""
    return F.col(value) if isinstance(value, str) else value


def exact(number: float | Decimal) -> Column:
    """A decimal literal; a plain float would turn the whole expression into a double."""
    return F.lit(Decimal(str(number)))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate: the sum over the rows that meet ``where``, and 0 if there is nothing to add."""
    return F.zeroifnull(
        F.sum(amount if where is None else F.when(where, to_column(amount)))
    )


def safe_divide(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """The exact quotient rounded to at most five ``places``; null for a zero or null denominator.

    A quotient of wide decimals comes rounded to six places, and rounding it again turns 12.3449996 into
    12.35. Taking off the remainder first cuts it one digit after ``places``, where rounding is safe.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be from 0 to 5, not {places}")
    shift = Decimal(10) ** (places + 1)
    scaled = F.try_multiply(numerator, exact(shift))
    whole = F.try_divide(
        F.try_subtract(scaled, F.try_mod(scaled, denominator)), denominator
    )
    return F.round(F.try_multiply(whole, exact(1 / shift)), places)


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``part`` as a percentage of ``whole``; null if ``whole`` is zero or null."""
    return safe_divide(F.try_multiply(part, exact(100)), whole, places)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """The change from ``previous`` to ``current``, in percent."""
    return pct(to_column(current) - to_column(previous), previous)


def mean(amount: Column | str) -> Column:
    """Aggregate: the mean of the non-null values, to two places."""
    return safe_divide(F.sum(amount), F.count(amount))


def lakhs_to_crores(lakhs: Column | str) -> Column:
    """Lakhs as crores, without loss."""
    return to_column(lakhs) * exact(1 / Decimal(LAKHS_PER_CRORE))


def crores(lakhs: Column | str) -> Column:
    """Lakhs as crores, to two places."""
    return F.round(lakhs_to_crores(lakhs), 2)


def to_money(amount: Column) -> Column:
    """The amount in the stored money type. One beyond its sixteen whole digits fails the query."""
    overflow = F.raise_error(
        F.concat(F.lit("Too large to store as money: "), amount.cast("string"))
    )
    return F.coalesce(amount.try_cast(MONEY), F.when(amount.isNotNull(), overflow))


def clamp(value: Column, low: float, high: float) -> Column:
    """Limit a value to a range, keeping null as null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Hand out finished decimal figures as doubles, which charts and JSON expect."""
    decimals = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: F.col(name).cast("double") for name in decimals})
