"""Calendar arithmetic on ``year`` and ``month`` columns.

A *month index* counts months from January of year 0, so consecutive months differ by one.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loangauge.functions.money import to_column

MONTH_KEYS = ["year", "month"]
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


class Month(NamedTuple):
    """A calendar month."""

    year: int
    month: int

    @classmethod
    def numbered(cls, index: int) -> "Month":
        return cls(index // 12, index % 12 + 1)

    @property
    def number(self) -> int:
        return self.year * 12 + self.month - 1

    def plus(self, months: int) -> "Month":
        return Month.numbered(self.number + months)


def month_index() -> Column:
    """Compute the month index from a row's ``year`` and ``month``."""
    return F.expr("year * 12 + month - 1")


def year_and_month(index: Column | str) -> dict[str, Column]:
    """Split a month index into ``year`` and ``month`` columns."""
    return {
        "year": F.floor(to_column(index) / 12).cast("int"),
        "month": F.pmod(to_column(index), F.lit(12)) + 1,
    }


def is_in_month(month: Month) -> Column:
    """Match rows in ``month``, comparing the stored columns directly to allow file pruning."""
    return (F.col("year") == month.year) & (F.col("month") == month.month)


def is_up_to_month(month: Month) -> Column:
    """Match rows in or before ``month``, comparing the stored columns directly to allow file pruning."""
    return (F.col("year") < month.year) | (
        (F.col("year") == month.year) & (F.col("month") <= month.month)
    )


def period() -> Column:
    """Format a row's month as ``YYYY-MM``, aliased as ``period``."""
    return format_period(month_index()).alias("period")


def format_period(index: Column | str) -> Column:
    """Format a month index as ``YYYY-MM``, preserving nulls."""
    year, month = year_and_month(index).values()
    return F.when(
        to_column(index).isNotNull(), F.format_string("%04d-%02d", year, month)
    )


def format_quarter(index: Column | str) -> Column:
    """Format the calendar quarter of a month index as ``YYYY-Qn``."""
    year, month = year_and_month(index).values()
    return F.format_string("%04d-Q%d", year, F.ceil(month / 3))


def month_start_timestamp(index: Column, days_later: int = 0) -> Column:
    """Return the start of the month at ``index``, offset by ``days_later`` days, as a ``timestamp_ntz``."""
    return F.date_add(
        F.make_date(*year_and_month(index).values(), F.lit(1)), days_later
    ).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch, regardless of session time zone and DST."""
    elapsed = to_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")
