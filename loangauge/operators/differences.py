"""Row-level diffs between two extracts of the loan book.

Extracts are usually almost identical, so rows are first bucketed by month and loan id hash and compared using
order-independent checksums. Only the rows in mismatched buckets are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.money import total
from loangauge.functions.months import Month, month_start_timestamp, month_index, period
from loangauge.operators.book import LOAN_MONTH_KEYS, current_book, get_latest_month
from loangauge.operators.joins import prefilter_by_keys, split_by_bloom_filter, stack
from loangauge.schemas import LOAN_RECORDS
from loangauge.session import materialize

DIFF_COLUMNS = (*LOAN_RECORDS.names, "customer_id")
COUNT_COLUMNS = ("old_count", "new_count")
HASH_BUCKETS_PER_MONTH = 4096


def diff_extracts(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str] = DIFF_COLUMNS,
    copies: str | None = None,
    cells_per_month: int = HASH_BUCKETS_PER_MONTH,
) -> DataFrame:
    """Return the distinct rows whose counts differ between the extracts, with ``old_count`` and ``new_count``.

    This is the symmetric multiset difference over ``columns``, which must include the loan and month keys.
    Comparison is null-safe, and strings are compared byte by byte. ``copies`` optionally names a column with
    each row's multiplicity. A changed bucket is missed only if two sums of 64-bit hashes both collide.
    """
    weight = F.col(copies) if copies else F.lit(1)
    combined = stack(
        df.select(*columns, (sign * weight).alias("_weight"))
        for sign, df in ((-1, old_df), (1, new_df))
    )
    weight = F.col("_weight")
    return (
        filter_changed_buckets(combined, columns, weight, cells_per_month)
        .groupBy(*columns)
        .agg(
            total(-weight, weight < 0).alias("old_count"),
            total(weight, weight > 0).alias("new_count"),
        )
        .filter("old_count != new_count")
    )


def filter_changed_buckets(
    df: DataFrame, columns: Sequence[str], weight: Column, cells_per_month: int
) -> DataFrame:
    """Keep the rows of buckets where some row's signed ``weight`` does not sum to zero. Other rows may remain too."""
    bucket_keys = {
        "_month": F.zeroifnull(month_index()),
        "_share": F.pmod(F.hash("loan_id"), F.lit(cells_per_month)),
    }
    # Spark's hash skips nulls, so include null flags to detect a value moving to an adjacent column.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    checksums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(19,0)") * weight)
        for seed in (0, 1)
    ]
    bucketed = df.withColumns(bucket_keys)
    bucket_flags = bucketed.groupBy(*bucket_keys).agg(
        ((checksums[0] != 0) | (checksums[1] != 0)).alias("differs")
    )
    changed_buckets = materialize(bucket_flags.filter("differs").select(*bucket_keys))
    return prefilter_by_keys(
        bucketed.filter(_month_partition_filter(changed_buckets, F.col("_month"))),
        changed_buckets,
    ).drop(*bucket_keys)


def book_diff(loans: DataFrame, since: Month | None = None) -> DataFrame:
    """Diff the current book against the book as of the start of ``since``, by default the table's latest month.

    Each extract holds the latest-loaded version of each loan-month, including duplicates. Only loan-months
    loaded since the cutoff can differ, so no others are extracted. Most of them are new, and too numerous to
    broadcast. The few restated ones are identified using only their key columns.
    """
    is_recent = F.col("loaded_at") >= month_start_timestamp(
        F.lit((since or get_latest_month(loans)).number)
    )
    recent_keys = materialize(
        loans.filter(is_recent).select(*LOAN_MONTH_KEYS).distinct()
    )
    loans = loans.filter(
        _month_partition_filter(recent_keys, month_index())
        & F.col("loan_id").isNotNull()
    )
    maybe_restated, _ = split_by_bloom_filter(
        loans.filter(~is_recent), recent_keys, *LOAN_MONTH_KEYS
    )
    restated_keys = materialize(
        recent_keys.join(
            maybe_restated.select(*LOAN_MONTH_KEYS).distinct(),
            LOAN_MONTH_KEYS,
            "left_semi",
        )
    )
    prior_versions, _ = split_by_bloom_filter(
        loans.filter(~is_recent), restated_keys, *LOAN_MONTH_KEYS
    )
    candidates = stack([prior_versions, loans.filter(is_recent)])
    versions = materialize(
        candidates.groupBy(*DIFF_COLUMNS, "loaded_at").agg(F.count("*").alias("copies"))
    )
    return diff_extracts(
        current_book(versions.filter(~is_recent)),
        current_book(versions),
        copies="copies",
    )


def get_changed_fields(diff: DataFrame) -> DataFrame:
    """Convert a ``diff_extracts`` result to an audit trail of each changed ``field``, with old and new string values.

    Only loan-months where exactly one row was replaced by exactly one other are included. Pure inserts, deletes
    and duplicates have no changed fields, and multiple old or new rows cannot be paired unambiguously.
    """
    fields = [
        name for name in diff.columns if name not in (*LOAN_MONTH_KEYS, *COUNT_COLUMNS)
    ]
    side_filters = {"old": F.col("new_count") == 0, "new": F.col("old_count") == 0}
    string_values = F.array(*(F.col(name).cast("string") for name in fields))
    return (
        diff.groupBy(LOAN_MONTH_KEYS)
        .agg(
            *(
                F.max(F.when(condition, string_values)).alias(f"{side}_value")
                for side, condition in side_filters.items()
            ),
            (
                (F.count_if(side_filters["old"]) == 1)
                & (F.count_if(side_filters["new"]) == 1)
            ).alias("is_replaced"),
        )
        .filter("is_replaced")
        .withColumn("field", F.lit(fields))
        .select(
            *LOAN_MONTH_KEYS, F.inline(F.arrays_zip("field", "old_value", "new_value"))
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def apply_diff(
    old_df: DataFrame, diff: DataFrame, copies: str | None = None
) -> DataFrame:
    """Rebuild the new extract from ``old_df`` and a ``diff_extracts`` result, with row multiplicity in ``copies``.

    This lets a replica of the book sync from the diff alone, and is idempotent. If a loan-month's rows in the diff
    match neither all the old counts nor all the new counts, the replica has diverged and ``ValueError`` is raised.
    Most rows of loans that are not in the diff pass through without a shuffle.
    """
    diff, columns = materialize(diff), [
        name for name in diff.columns if name not in COUNT_COLUMNS
    ]
    weight = F.col(copies) if copies else F.lit(1)
    candidates, unaffected = split_by_bloom_filter(
        old_df.select(*columns, weight.cast("long").alias("copies")), diff, "loan_id"
    )
    count_aggs = total("copies").alias("copies"), *(
        F.max(name).alias(name) for name in COUNT_COLUMNS
    )
    merged = materialize(stack([candidates, diff]).groupBy(*columns).agg(*count_aggs))
    is_consistent = F.expr(
        "bool_and(copies = old_count) OR bool_and(copies = new_count) AS fits"
    )
    if (
        conflict := merged.groupBy(LOAN_MONTH_KEYS)
        .agg(is_consistent)
        .filter("NOT fits")
        .select("loan_id", period())
        .first()
    ):
        raise ValueError(
            f"The differences do not fit loan {conflict.loan_id} in {conflict.period}"
        )
    patched = merged.select(*columns, F.coalesce("new_count", "copies").alias("copies"))
    return patched.filter("copies > 0").union(unaffected)


def _month_partition_filter(df: DataFrame, month_expr: Column) -> Column:
    """Build a predicate on the months present in ``df`` to enable partition pruning."""
    return month_expr.isin(
        [month for (month,) in df.select(month_expr).distinct().collect()]
    )
