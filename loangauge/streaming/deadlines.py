"""Alerts for live loans whose next monthly row misses its delivery deadline.

A live row means another row is expected for the loan's next month. All loans share the same monthly deadline, so
per-loan timers are unnecessary: arrivals are logged by month, and when event time passes a deadline,
a single aggregation over that month and the previous one finds every loan with a missing delivery.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loangauge.functions.lending import is_live
from loangauge.functions.months import (
    MONTH_KEYS,
    month_start_timestamp,
    month_index,
    year_and_month,
)
from loangauge.operators.book import LOAN_MONTH_KEYS
from loangauge.operators.joins import stack
from loangauge.schemas import ID, INT, TIMESTAMP, build_schema
from loangauge.session import create_literal_df
from loangauge.sources.stored import partition_filter
from loangauge.streaming.log import CompactedLog
from loangauge.streaming.running import DoubleBufferedState, RunningJob, Trigger, start

GRACE_DAYS = 5

# ``standing`` is the latest version loaded before the next month's deadline; ``clock`` is the max ``loaded_at`` of any version.
ARRIVAL_SCHEMA = build_schema(
    loan_id=ID,
    year=INT,
    month=INT,
    arrived_at=TIMESTAMP,
    standing=build_schema(loaded_at=TIMESTAMP, is_live=BooleanType()),
    clock=TIMESTAMP,
)
ALERT_SCHEMA = build_schema(
    loan_id=ID, year=INT, month=INT, deadline=TIMESTAMP, closed_at=TIMESTAMP
)
PROGRESS_SCHEMA = build_schema(judged_month=INT)
NO_MONTH = -1


def watch_deliveries(
    loans: DataFrame, folder: str, trigger: Trigger = None, grace_days: int = GRACE_DAYS
) -> RunningJob:
    """Record an alert whenever a live loan's monthly row is still missing ``grace_days`` after month end.

    Event time is the max ``loaded_at`` across all loans, so rows should arrive in that order. A row is expected if
    the loan's previous month was live as of the deadline. The month's first row closes the alert, regardless
    of its status; alerts are never retracted. Read them with ``read_missing_deliveries``.
    """
    deadline_for = partial(_deadline, grace_days=grace_days)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        arrival_log = CompactedLog(
            spark, f"{folder}/arrivals", ARRIVAL_SCHEMA, MONTH_KEYS, _aggregate_arrivals
        )
        alert_log = _alert_log(spark, folder)
        arrival_log.write(batch_id, rows)
        new_arrivals = arrival_log.rows_of(batch_id)
        previous_watermark, watermark = _advance_watermark(
            DoubleBufferedState(spark, f"{folder}/progress", PROGRESS_SCHEMA),
            batch_id,
            new_arrivals,
            grace_days,
        )

        existing_alerts = alert_log.combine(
            alert_log.before(batch_id).filter(
                partition_filter(MONTH_KEYS, arrival_log.partitions(batch_id))
            )
        )
        late_arrivals = new_arrivals.filter(month_index() <= previous_watermark).select(
            *LOAN_MONTH_KEYS, F.col("arrived_at").alias("closed_at")
        )
        changes = [
            existing_alerts.filter("closed_at IS NULL")
            .drop("closed_at")
            .join(late_arrivals, LOAN_MONTH_KEYS)
        ]
        if watermark > previous_watermark:
            changes.append(
                _find_missing_deliveries(
                    arrival_log.before(batch_id + 1),
                    previous_watermark + 1,
                    watermark,
                    deadline_for(month_index()),
                )
            )
        alert_log.write(batch_id, stack(changes))

    loaded_at = F.col("loaded_at")
    status_before_deadline = F.when(
        loaded_at < deadline_for(month_index() + 1),
        F.struct(loaded_at, is_live().alias("is_live")),
    )
    rows = loans.withColumns(
        {
            "arrived_at": loaded_at,
            "standing": status_before_deadline,
            "clock": loaded_at,
        }
    )
    query = start(rows.select(*ARRIVAL_SCHEMA.names), folder, process_batch, trigger)
    return RunningJob(
        query, lambda: read_missing_deliveries(loans.sparkSession, folder)
    )


def read_missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per alert that ``watch_deliveries`` wrote to ``folder``. ``closed_at`` is null for open alerts."""
    return _alert_log(spark, folder).read()


def _deadline(month: Column, grace_days: int) -> Column:
    return month_start_timestamp(month + 1, days_later=grace_days)


def _alert_log(spark: SparkSession, folder: str) -> CompactedLog:
    def merge_alerts(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*LOAN_MONTH_KEYS, "deadline").agg(
            F.min("closed_at").alias("closed_at")
        )

    return CompactedLog(
        spark, f"{folder}/alerts", ALERT_SCHEMA, MONTH_KEYS, merge_alerts
    )


def _aggregate_arrivals(rows: DataFrame) -> DataFrame:
    agg_funcs = {"arrived_at": F.min, "standing": F.max, "clock": F.max}
    return rows.groupBy(LOAN_MONTH_KEYS).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _advance_watermark(
    state: DoubleBufferedState, batch_id: int, new_arrivals: DataFrame, grace_days: int
) -> tuple[int, int]:
    """Save the watermark (the index of the last month past its deadline) and return its previous and new values."""
    cutoff_date = F.date_sub(F.max("clock").cast("date"), grace_days)
    (previous_watermark,) = state.before(batch_id).first() or (NO_MONTH,)
    (watermark,) = new_arrivals.agg(
        F.greatest(
            F.year(cutoff_date) * 12 + F.month(cutoff_date) - 2,
            F.lit(previous_watermark),
        )
    ).first()
    state.save_after(
        batch_id, create_literal_df(state.spark, PROGRESS_SCHEMA, [(watermark,)])
    )
    return previous_watermark, watermark


def _find_missing_deliveries(
    arrivals: DataFrame, first_month: int, last_month: int, deadline: Column
) -> DataFrame:
    """Return alerts for an inclusive range of month indexes, marked closed where the late row has since arrived."""
    expected = arrivals.filter(
        month_index().between(first_month - 1, last_month - 1)
    ).withColumns(year_and_month(month_index() + 1))
    delivered = arrivals.filter(month_index().between(first_month, last_month))
    return (
        _aggregate_arrivals(
            stack([expected.drop("arrived_at"), delivered.drop("standing")])
        )
        .filter(
            F.col("standing.is_live")
            & (F.col("arrived_at").isNull() | (F.col("arrived_at") >= deadline))
        )
        .select(
            *LOAN_MONTH_KEYS,
            deadline.alias("deadline"),
            F.col("arrived_at").alias("closed_at"),
        )
    )
