"""Time interval operators: validity intervals, range joins and sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.months import epoch_micros, month_index, year_and_month


def build_validity_intervals(versions: DataFrame, of: Sequence[str]) -> DataFrame:
    """Replace each version's year and month with the month indexes ``valid_from`` and ``valid_to``, both inclusive.

    ``of`` lists the key columns. A version is valid until the month before the key's next version, and the latest
    has a null ``valid_to``. There must be at most one version per key and month.
    """
    next_version_month = F.lead(month_index()).over(
        Window.partitionBy(*of).orderBy(month_index())
    )
    return versions.withColumns(
        {"valid_from": month_index(), "valid_to": next_version_month - 1}
    ).drop("year", "month")


def interval_join(
    df: DataFrame, spans: DataFrame, on: Sequence[str], years: range, how: str = "inner"
) -> DataFrame:
    """Join each monthly row to the intervals that share its key and contain its month.

    ``spans`` has the bounds added by ``build_validity_intervals``, and all rows of ``df`` must fall within ``years``.

    Intervals are binned by calendar year, which is added to the join key. Each row is thus compared only with its
    own year's intervals regardless of history length, and grouping the result by key and month needs no extra shuffle.
    """
    first_year, last_year = (
        year_and_month(bound)["year"] for bound in ("valid_from", "valid_to")
    )
    first_year = F.greatest(first_year, F.lit(years.start))
    last_year = F.least(last_year, F.lit(years.stop - 1))
    key_aliases = {name: f"_span_{name}" for name in (*on, "year")}
    binned = spans.withColumn(
        "year",
        F.explode(F.when(first_year <= last_year, F.sequence(first_year, last_year))),
    )
    is_in_interval = month_index().between(
        F.col("valid_from"), F.coalesce("valid_to", month_index())
    )
    join_conditions = [
        *(F.col(name) == F.col(alias) for name, alias in key_aliases.items()),
        is_in_interval,
    ]
    return df.join(binned.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def number_sessions(
    spans: DataFrame, by: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    """Add a ``session`` number shared by a key's intervals that overlap or are at most ``gap`` apart.

    All intervals for a key are processed in one task, so pre-aggregate events to one interval per ``gap`` of time.
    """
    window = Window.partitionBy(*by).orderBy(start, end)
    max_previous_end = F.max(epoch_micros(end)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens",
        epoch_micros(start) - max_previous_end > gap // timedelta(microseconds=1),
    )
    return flagged.withColumn("session", F.count_if("_opens").over(window)).drop(
        "_opens"
    )
