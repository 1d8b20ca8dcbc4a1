"""Sessionization of each loan's payments from a stream of postings that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from loangauge.functions.months import epoch_micros, month_index
from loangauge.operators.intervals import number_sessions
from loangauge.operators.joins import prefilter_by_keys, stack
from loangauge.operators.spreading import reduce_by_loan, tasks_for, tasks_for_rows
from loangauge.schemas import COUNT, ID, TIMESTAMP, TEXT, TOTAL, build_schema
from loangauge.sources.stored import BatchLog
from loangauge.streaming.log import CompactedLog
from loangauge.streaming.running import (
    RunningJob,
    Trigger,
    start,
    read_batch_with_history,
)

DEFAULT_SESSION_GAP = timedelta(days=45)

SESSION_METRICS_SCHEMA = build_schema(
    first_posted_at=TIMESTAMP,
    last_posted_at=TIMESTAMP,
    receipt_count=COUNT,
    total_collected=TOTAL,
)
SESSION_SCHEMA = build_schema(*build_schema(loan_id=ID), *SESSION_METRICS_SCHEMA)
SESSION_CHANGE_SCHEMA = build_schema(*SESSION_SCHEMA, change=TEXT)


def track_payment_sessions(
    postings: DataFrame,
    folder: str,
    trigger: Trigger = None,
    gap: timedelta = DEFAULT_SESSION_GAP,
) -> RunningJob:
    """Group each loan's consecutive receipts at most ``gap`` apart into sessions, for ``read_payment_sessions``.

    A receipt is a posting with a positive amount collected. Late receipts are never dropped and may merge two
    sessions. Duplicates count once, whenever they arrive. Each batch also writes a changelog to ``<folder>/changes``
    with the sessions it ``published`` and those ``withdrawn`` because they were extended or merged.

    Spark's built-in session windows would put all of a loan's receipts in one task. This job pre-aggregates them
    map-side, so even the suspense account contributes only one row per ``gap`` interval. Receipts are deduplicated
    in bulk against the log in ``<folder>/receipts``, whereas a state store would need one lookup per row.
    """

    def process_batch(receipts: DataFrame, batch_id: int) -> None:
        log = _session_log(receipts.sparkSession, folder, gap)
        row_count = log.write(
            batch_id,
            _log_and_bucket_new_receipts(receipts, batch_id, f"{folder}/receipts", gap),
        )
        new_sessions = log.rows_of(batch_id)
        history = prefilter_by_keys(
            log.before(batch_id), new_sessions.select("loan_id"), count=row_count
        )
        existing_sessions = (
            history if log.is_combined_before(batch_id) else log.combine(history)
        )
        changes = (
            _compute_session_changes(existing_sessions, new_sessions, gap)
            if batch_id
            else new_sessions.withColumn("change", F.lit("published"))
        )
        BatchLog(
            receipts.sparkSession, f"{folder}/changes", SESSION_CHANGE_SCHEMA
        ).write(batch_id, changes)

    query = start(
        postings.filter("amount_collected > 0"), folder, process_batch, trigger
    )
    return RunningJob(
        query, lambda: read_payment_sessions(postings.sparkSession, folder, gap)
    )


def read_payment_sessions(
    spark: SparkSession, folder: str, gap: timedelta = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Return all sessions, including open ones, as of the last batch committed to ``folder`` with the same ``gap``."""
    return _session_log(spark, folder, gap).read()


def _session_log(spark: SparkSession, folder: str, gap: timedelta) -> CompactedLog:
    """Return the session log. Merging is order-independent, so each batch stores only its own partial sessions."""
    return CompactedLog(
        spark,
        f"{folder}/sessions",
        SESSION_SCHEMA,
        combine=lambda df: _merge_sessions(df, gap),
    )


def _log_and_bucket_new_receipts(
    receipts: DataFrame, batch_id: int, path: str, gap: timedelta
) -> DataFrame:
    """Log a batch's receipts by month, deduplicate them within and across batches, and apply ``_bucket_receipts``."""

    def deduplicate_and_bucket(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(receipts.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        return _bucket_receipts(deduplicated.filter("is_new"), gap)

    # The partition and key columns are never null, so duplicates are detected even in rows with null fields.
    keyed_receipts = receipts.withColumns(
        {"month_no": F.zeroifnull(month_index()), "account": F.zeroifnull("loan_id")}
    )
    log = CompactedLog(
        receipts.sparkSession, path, keyed_receipts.schema, ["month_no"], key="account"
    )
    row_count = log.write(batch_id, keyed_receipts)
    batch_with_history = read_batch_with_history(
        log, batch_id, log.partitions(batch_id), ["account"], row_count
    )
    # A small batch matches few earlier receipts, regardless of the size of the log.
    is_large = tasks_for_rows(log.spark, row_count)
    num_tasks = tasks_for(batch_with_history)
    return reduce_by_loan(
        batch_with_history, deduplicate_and_bucket, num_tasks if is_large else None
    )


def _bucket_receipts(receipts: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate receipts by loan and time bucket. Buckets are too short to span two sessions."""
    posted_micros = epoch_micros("posted_at")
    bucket_micros = gap // timedelta(microseconds=1) + 1
    return receipts.groupBy(
        "loan_id", posted_micros - F.pmod(posted_micros, F.lit(bucket_micros))
    ).agg(
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
        F.count("*").alias("receipt_count"),
        F.sum("amount_collected").alias("total_collected"),
    )


def _group_by_session(partial_sessions: DataFrame, gap: timedelta) -> GroupedData:
    return number_sessions(
        partial_sessions, ["loan_id"], "first_posted_at", "last_posted_at", gap
    ).groupBy("loan_id", "session")


def _session_aggregates() -> list[Column]:
    agg_funcs = (F.min, F.max, F.sum, F.sum)
    return [
        agg_func(name).alias(name)
        for agg_func, name in zip(agg_funcs, SESSION_METRICS_SCHEMA.names)
    ]


def _merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    return (
        _group_by_session(partial_sessions, gap)
        .agg(*_session_aggregates())
        .drop("session")
    )


def _compute_session_changes(
    existing_sessions: DataFrame, new_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return a ``published`` row for each session with a new receipt and a ``withdrawn`` row for each it supersedes."""
    published = F.struct(*_session_aggregates(), F.lit("published").alias("change"))
    withdrawn = F.when(
        F.col("is_new").isNull(),
        F.struct(*SESSION_METRICS_SCHEMA.names, F.lit("withdrawn").alias("change")),
    )
    sessions = _group_by_session(
        stack([existing_sessions, new_sessions.withColumn("is_new", F.lit(True))]), gap
    ).agg(
        F.bool_or("is_new").alias("has_changed"),
        F.array_append(F.collect_list(withdrawn), published).alias("changes"),
    )
    return sessions.filter("has_changed").select("loan_id", F.inline("changes"))
