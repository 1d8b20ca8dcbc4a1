"""Build the loan book, with one row per loan and month, from raw input rows.

The input contains duplicate and restated rows and can be skewed, with one account holding a large share of all
postings. Such an account is pre-aggregated across many tasks before its rows are shuffled together. The output has
at most one row per loan and calendar month, so other operators can safely run window functions over a loan's history.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from loangauge.functions.lending import is_live
from loangauge.functions.money import total
from loangauge.functions.months import MONTH_KEYS, Month, is_in_month, month_index
from loangauge.operators.ordering import top_n_per_group
from loangauge.operators.spreading import (
    deduplicate_rows,
    reduce_by_loan,
    spread,
    tasks_for,
)

LOAN_MONTH_KEYS = ["loan_id", *MONTH_KEYS]

# Column metadata key that marks the output of ``monthly_postings``, even after it is written and read back.
AGGREGATED_METADATA_KEY = "loangauge.monthly_postings"


def get_latest_month(source: DataFrame | Observation) -> Month:
    """Return the latest month with data. An empty table returns month number 0, which matches no rows.

    To avoid rescanning a table that is computed anyway, pass the observation from ``observe_latest_month`` instead.
    """
    month_number = (
        source.get["latest"]
        if isinstance(source, Observation)
        else source.agg(F.max(month_index())).first()[0]
    )
    return Month.numbered(month_number or 0)


def observe_latest_month(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the same rows and an observation for ``get_latest_month``, available once an action has read them all."""
    observation = Observation()
    return df.observe(observation, F.max(month_index()).alias("latest")), observation


def get_year_range(df: DataFrame) -> range:
    """Return the range of years from the earliest to the latest in the data, inclusive."""
    min_year, max_year = df.agg(F.min("year"), F.max("year")).first()
    return range(0) if min_year is None else range(min_year, max_year + 1)


def current_book(loans: DataFrame) -> DataFrame:
    """Deduplicate to the most recently loaded record for each loan and month."""
    return top_n_per_group(loans, LOAN_MONTH_KEYS, [F.desc("loaded_at")], 1).drop(
        "position"
    )


def get_live_loans(loans: DataFrame, month: Month | None = None) -> DataFrame:
    """Return one row per loan that is live in ``month``, which defaults to the table's latest month."""
    return current_book(
        loans.filter(is_in_month(month or get_latest_month(loans)))
    ).filter(is_live())


def get_originations(loans: DataFrame) -> DataFrame:
    """Return each loan's most recently loaded record for its first month, in which it was disbursed."""
    return top_n_per_group(
        loans, ["loan_id"], [*MONTH_KEYS, F.desc("loaded_at")], 1
    ).drop("position")


def monthly_postings(collections: DataFrame) -> DataFrame:
    """Sum the amounts due and collected per loan and month. Duplicate postings count once, and nulls count as 0.

    Idempotent: this function's own output is returned unchanged. It is detected by metadata, not by column names.
    """
    if _is_aggregated(collections):
        return collections
    tasks = tasks_for(collections)
    return reduce_by_loan(
        collections,
        partial(_aggregate_postings, tasks=tasks),
        tasks,
        once_spread=_sort_aggregate_postings,
    )


def _is_aggregated(collections: DataFrame) -> bool:
    return any(
        AGGREGATED_METADATA_KEY in field.metadata for field in collections.schema
    )


def _aggregate_postings(collections: DataFrame, tasks: int | None) -> DataFrame:
    return (
        deduplicate_rows(collections, tasks)
        .groupBy(LOAN_MONTH_KEYS)
        .agg(
            F.count("*").alias(
                "posting_count", metadata={AGGREGATED_METADATA_KEY: True}
            ),
            total("amount_due").alias("amount_due"),
            total("amount_collected").alias("amount_collected"),
        )
    )


def _sort_aggregate_postings(collections: DataFrame) -> DataFrame:
    """Compute the same result as ``_aggregate_postings`` with a single sort.

    The sort buffers a task's postings once, whereas the hash aggregations would buffer them four times.
    """
    non_key_columns = [
        name for name in collections.columns if name not in LOAN_MONTH_KEYS
    ]
    ordered_window = Window.partitionBy(LOAN_MONTH_KEYS).orderBy(
        *(f"`{name}`" for name in non_key_columns)
    )
    month_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Duplicates share a rank, and only the first of them has a row number equal to that rank.
    ranked = collections.withColumns(
        {
            "_row": F.row_number().over(ordered_window),
            "_rank": F.rank().over(ordered_window),
        }
    )
    sums = {
        name: F.zeroifnull(F.sum(name).over(month_window))
        for name in ("amount_due", "amount_collected")
    }
    return (
        ranked.filter("_row = _rank")
        .withColumns({"posting_count": F.count("*").over(month_window), **sums})
        .filter("_row = 1")
        .select(
            *LOAN_MONTH_KEYS,
            F.col("posting_count").alias(
                "posting_count", metadata={AGGREGATED_METADATA_KEY: True}
            ),
            *sums,
        )
    )


def join_loans_and_postings(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Full outer join the current book with its monthly postings on loan and month.

    ``reported`` indicates whether a loan row exists; ``posting_count`` is null if there are no postings. Large tables
    are reduced and joined in the same tasks, and the output is partitioned by loan, ready for per-loan windows.
    """
    tasks = tasks_for(loans, collections)
    book = reduce_by_loan(loans, current_book, tasks, LOAN_MONTH_KEYS).withColumn(
        "reported", F.lit(True)
    )
    postings = collections
    if not _is_aggregated(collections):
        postings = reduce_by_loan(
            collections,
            partial(_aggregate_postings, tasks=tasks),
            tasks,
            LOAN_MONTH_KEYS,
            _sort_aggregate_postings,
        )
    return spread(
        book.join(postings, LOAN_MONTH_KEYS, "full").fillna({"reported": False}), tasks
    )


def loan_window() -> WindowSpec:
    """Return an unordered window over all months of a loan."""
    return Window.partitionBy("loan_id")


def loan_history_window() -> WindowSpec:
    """Return a per-loan window ordered by month. Aggregates over it are cumulative up to the current month."""
    return loan_window().orderBy(*MONTH_KEYS)


def adjacent_month_value(value: Column | str, offset: int) -> Column:
    """Return the loan's ``value`` in the next (1) or previous (-1) calendar month, or null if that month has no row."""
    is_adjacent = (
        F.lead(month_index(), offset).over(loan_history_window())
        == month_index() + offset
    )
    return F.when(is_adjacent, F.lead(value, offset).over(loan_history_window()))
