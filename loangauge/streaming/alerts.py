"""Alerts for loans that move into or out of non-performing status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loangauge.functions.lending import STATUSES, has_status, is_npa
from loangauge.functions.months import (
    MICROS_PER_MINUTE,
    MONTH_KEYS,
    epoch_micros,
    month_index,
)
from loangauge.operators.joins import prefilter_by_keys, stack
from loangauge.operators.ordering import aggregate_preceding_rows
from loangauge.schemas import ID, INT, TIMESTAMP, MONEY, TEXT, build_schema
from loangauge.session import materialize
from loangauge.sources.stored import BatchLog
from loangauge.streaming.log import CompactedLog
from loangauge.streaming.running import RunningJob, Trigger, start

ALERT_SCHEMA = build_schema(
    loan_id=ID,
    year=INT,
    month=INT,
    loaded_at=TIMESTAMP,
    alert=TEXT,
    status=TEXT,
    outstanding_amount=MONEY,
)

# A loan's current state is its maximum ``standing`` struct: the latest version of its latest month.
NPA_STATE_SCHEMA = build_schema(
    loan_id=ID,
    standing=build_schema(month_no=INT, loaded_at=TIMESTAMP, is_npa=BooleanType()),
)


def raise_npa_alerts(
    loans: DataFrame, folder: str, trigger: Trigger = None
) -> RunningJob:
    """Append to ``<folder>/alerts`` whenever a loan has ``entered`` or ``left`` non-performing status.

    Rows in a batch are processed in ``loaded_at`` order. Rows with an unknown status are ignored, as are rows
    already superseded by a newer month or version. A restatement of the latest month can trigger an alert.
    """

    def get_alert_log(spark: SparkSession) -> BatchLog:
        return BatchLog(spark, f"{folder}/alerts", ALERT_SCHEMA)

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        state_log = CompactedLog(
            spark,
            f"{folder}/standings",
            NPA_STATE_SCHEMA,
            combine=_get_latest_npa_states,
        )
        state_log.write(batch_id, rows)
        previous_states = prefilter_by_keys(
            state_log.before(batch_id), state_log.rows_of(batch_id).select("loan_id")
        )
        get_alert_log(spark).write(
            batch_id,
            _detect_npa_transitions(
                rows, materialize(_get_latest_npa_states(previous_states))
            ),
        )

    npa_state = F.struct(
        month_index().alias("month_no"), "loaded_at", is_npa().alias("is_npa")
    )
    loan_updates = loans.filter(has_status(*STATUSES)).select(
        *(name for name in ALERT_SCHEMA.names if name != "alert"),
        npa_state.alias("standing"),
    )
    return RunningJob(
        start(loan_updates, folder, handle_batch, trigger),
        lambda: get_alert_log(loans.sparkSession).read().drop("batch"),
    )


def _get_latest_npa_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("loan_id").agg(F.max("standing").alias("standing"))


def _detect_npa_transitions(rows: DataFrame, previous_states: DataFrame) -> DataFrame:
    """Return rows that change a loan's NPA status. ``previous_states`` rows have no ``loaded_at``, so they sort first."""
    minute_bucket = F.floor(epoch_micros("loaded_at") / MICROS_PER_MINUTE)
    npa_loan_ids = materialize(
        stack([rows, previous_states])
        .filter("standing.is_npa")
        .select("loan_id")
        .distinct()
    )
    events = prefilter_by_keys(stack([rows, previous_states]), npa_loan_ids).distinct()
    events_with_state = aggregate_preceding_rows(
        events,
        ["loan_id"],
        ["loaded_at", *MONTH_KEYS],
        minute_bucket,
        F.max,
        {"before": "standing"},
    )
    is_newer = F.col("before").isNull() | (F.col("standing") > F.col("before"))
    transitions = events_with_state.filter(
        is_newer & (is_npa() != F.col("before.is_npa").eqNullSafe(True))
    )
    return transitions.withColumn(
        "alert", F.when(is_npa(), "entered").otherwise("left")
    )
