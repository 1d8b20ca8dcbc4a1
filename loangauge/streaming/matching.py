"""Streaming collection efficiency, computed by matching postings to loan rows in either arrival order.

A stream-stream join would skew all postings of a suspense account into one task's state and drop rows
older than its watermark. This job instead logs both streams and matches each batch against the log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.money import cast_decimals_to_double
from loangauge.functions.months import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_micros
from loangauge.operators.book import LOAN_MONTH_KEYS
from loangauge.operators.joins import lookup_join, stack
from loangauge.operators.kpis import efficiency_columns
from loangauge.operators.ordering import aggregate_preceding_rows
from loangauge.schemas import COUNT, INT, TEXT, TOTAL, build_schema
from loangauge.session import materialize, create_literal_df
from loangauge.sources.parquet import publish, read_published
from loangauge.streaming.log import CompactedLog
from loangauge.streaming.running import (
    DoubleBufferedState,
    RunningJob,
    Trigger,
    start,
    read_batch_with_history,
)

GROUP_COLUMNS = ["year", "product_type", "geography"]

# The non-null counts distinguish an all-null sum from a sum of 0 after totals have been subtracted.
MEASURES_SCHEMA = build_schema(
    rows=COUNT, due=TOTAL, collected=TOTAL, known_dues=COUNT, known_receipts=COUNT
)
TOTALS_SCHEMA = build_schema(
    *MEASURES_SCHEMA, year=INT, product_type=TEXT, geography=TEXT
)

# A loan-month with more events than this is a skewed key, aggregated with running totals instead of a join.
MAX_EVENTS_TO_JOIN = 32


def track_collection_efficiency(
    postings: DataFrame,
    loans: DataFrame,
    folder: str,
    trigger: Trigger = None,
    within_days: int = 60,
) -> RunningJob:
    """Publish collection efficiency by year, product and geography to ``<folder>/published`` after each batch.

    A posting matches every row of the same loan and month loaded at most ``within_days`` before or
    after it. Late or out-of-order data on either side never causes a missed match. The log is partitioned
    into blocks of ``within_days``, so that value must not change between runs that use the same folder.
    """
    tolerance_micros = within_days * MICROS_PER_DAY
    output_path = f"{folder}/published"
    posting_events = postings.select(
        *LOAN_MONTH_KEYS,
        epoch_micros("posted_at").alias("at"),
        "amount_due",
        "amount_collected",
    )
    loan_events = loans.select(
        *LOAN_MONTH_KEYS,
        epoch_micros("loaded_at").alias("at"),
        "product_type",
        "geography",
    )
    events = stack(
        [
            posting_events.withColumn("is_posting", F.lit(True)),
            loan_events.withColumn("is_posting", F.lit(False)),
        ]
    )
    events_with_block = events.withColumn(
        "block",
        F.expr(f"(at - pmod(at, {tolerance_micros})) div {tolerance_micros}").cast(
            "int"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = CompactedLog(
            batch_df.sparkSession, f"{folder}/events", batch_df.schema, ["block"]
        )
        log.write(batch_id, batch_df)
        candidate_partitions = {
            (block + offset,)
            for (block,) in log.partitions(batch_id)
            for offset in (-1, 0, 1)
        }
        deltas = _aggregate_new_pairs(
            materialize(
                read_batch_with_history(
                    log, batch_id, candidate_partitions, LOAN_MONTH_KEYS
                )
            ),
            tolerance_micros,
        )
        totals = DoubleBufferedState(
            batch_df.sparkSession, f"{folder}/totals", TOTALS_SCHEMA
        )
        publish(
            _compute_efficiency(totals.add(batch_id, deltas, by=GROUP_COLUMNS)),
            output_path,
        )

    spark = loans.sparkSession
    query = start(events_with_block, folder, process_batch, trigger)
    return RunningJob(
        query,
        lambda: read_published(
            spark,
            output_path,
            _compute_efficiency(create_literal_df(spark, TOTALS_SCHEMA)).schema,
        ),
    )


def _aggregate_new_pairs(events: DataFrame, tolerance_micros: int) -> list[DataFrame]:
    """Return partial aggregates of the ``MEASURES_SCHEMA`` columns for pairs where at least one side is new."""
    can_pair = F.bool_or("is_new") & F.bool_or("is_posting") & ~F.bool_and("is_posting")
    skewed_keys = materialize(
        events.groupBy(LOAN_MONTH_KEYS)
        .agg(F.count("*").alias("crowd"), can_pair.alias("can_pair"))
        .filter(F.col("crowd") > MAX_EVENTS_TO_JOIN)
    )
    flagged_events = lookup_join(events, skewed_keys, LOAN_MONTH_KEYS)
    partial_aggregates = [
        _aggregate_pairs_by_join(
            flagged_events.filter(F.col("crowd").isNull()), tolerance_micros
        )
    ]
    if not skewed_keys.filter("can_pair").isEmpty():
        partial_aggregates.append(
            _aggregate_pairs_by_running_totals(
                flagged_events.filter("can_pair"), tolerance_micros
            )
        )
    return partial_aggregates


def _aggregate_pairs_by_join(events: DataFrame, tolerance_micros: int) -> DataFrame:
    postings = events.filter("is_posting").select(
        *LOAN_MONTH_KEYS,
        "amount_due",
        "amount_collected",
        F.col("at").alias("posted"),
        F.col("is_new").alias("just_posted"),
    )
    pairs = (
        events.filter("NOT is_posting")
        .drop("amount_due", "amount_collected")
        .join(postings, LOAN_MONTH_KEYS)
    )
    is_new_match = (F.col("is_new") | F.col("just_posted")) & (
        F.abs(F.col("at") - F.col("posted")) <= tolerance_micros
    )
    return pairs.filter(is_new_match).groupBy(GROUP_COLUMNS).agg(*_measure_aggregates())


def _aggregate_pairs_by_running_totals(
    events: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Compute the join's sums in linear time, as the difference of two running totals of postings per loan row.

    Pairs among all events get a ``sign`` of 1 and pairs among previously seen events get -1, leaving only new pairs.
    """
    event_time = F.col("at")
    is_posting = F.col("is_posting")
    timeline = (
        events.withColumn(
            "sign",
            F.explode(F.when(F.col("is_new"), F.lit([1])).otherwise(F.lit([1, -1]))),
        )
        .groupBy("loan_id", "month", *GROUP_COLUMNS, "sign", "at", "is_posting")
        .agg(*_measure_aggregates())
        # Each loan row reads the running totals just before its match window starts (-1) and just after it ends (1).
        .withColumn(
            "end", F.explode(F.when(is_posting, F.lit([0])).otherwise(F.lit([-1, 1])))
        )
        .withColumns(
            {
                "at": event_time + F.col("end") * tolerance_micros,
                "factor": F.col("sign") * F.col("end") * F.col("rows"),
            }
        )
        .withColumns(
            {
                f"posted_{name}": F.when(is_posting, F.col(name))
                for name in MEASURES_SCHEMA.names
            }
        )
    )
    running_totals = aggregate_preceding_rows(
        timeline,
        within=[*LOAN_MONTH_KEYS, "sign"],
        order_by=["at", "end"],
        stretch=F.floor(event_time / MICROS_PER_MINUTE),
        fold=F.sum,
        outputs={name: f"posted_{name}" for name in MEASURES_SCHEMA.names},
    )
    weighted_measures = (
        (F.col(name) * F.col("factor")).alias(name) for name in MEASURES_SCHEMA.names
    )
    return running_totals.filter(~is_posting).select(*GROUP_COLUMNS, *weighted_measures)


def _measure_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.sum("amount_due").alias("due"),
        F.sum("amount_collected").alias("collected"),
        F.count("amount_due").alias("known_dues"),
        F.count("amount_collected").alias("known_receipts"),
    ]


def _compute_efficiency(totals: DataFrame) -> DataFrame:
    due = F.when(F.col("known_dues") > 0, F.col("due"))
    collected = F.when(F.col("known_receipts") > 0, F.col("collected"))
    matched_totals = totals.filter(F.col("rows") > 0)
    return cast_decimals_to_double(
        matched_totals.select(
            *GROUP_COLUMNS,
            F.col("rows").alias("pair_count"),
            *efficiency_columns(due, collected),
        )
    )
