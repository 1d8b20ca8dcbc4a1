"""Streaming portfolio size, risk and loan state, computed from loan rows. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loangauge.functions.lending import balance_pct, is_live, is_npa
from loangauge.functions.money import cast_decimals_to_double, crores
from loangauge.functions.months import MONTH_KEYS
from loangauge.operators.book import LOAN_MONTH_KEYS
from loangauge.operators.kpis import par_columns
from loangauge.operators.series import sort_by_month
from loangauge.schemas import COUNT, INT, LOAN_PORTFOLIO, TEXT, TOTAL, build_schema
from loangauge.session import create_literal_df
from loangauge.sources.parquet import publish, read_published
from loangauge.streaming.log import CompactedLog
from loangauge.streaming.running import (
    DoubleBufferedState,
    RunningJob,
    Trigger,
    publish_each_batch,
    start,
    read_batch_with_history,
)

# The max of a struct of these fields, in this order, is the current version of a loan-month.
VERSION_FIELDS = ("loaded_at", "product_type", "status", "outstanding_amount")
BOOK_BY_PRODUCT_SCHEMA = build_schema(
    year=INT,
    month=INT,
    product_type=TEXT,
    live_loans=COUNT,
    npa_loans=COUNT,
    outstanding=TOTAL,
    npa_outstanding=TOTAL,
)

# The max of a struct of these fields, in this order, is the loan's latest row.
LATEST_FIELDS = (
    "year",
    "month",
    "loaded_at",
    "status",
    "outstanding_amount",
    "dpd_bucket",
)
LOAN_STATE_SCHEMA = build_schema(
    *(LOAN_PORTFOLIO[name] for name in ("loan_id", *LATEST_FIELDS)), worst_dpd=INT
)


def track_par(loans: DataFrame, folder: str, trigger: Trigger = None) -> RunningJob:
    """Publish monthly live AUM, gross NPA and portfolio at risk after each batch, without deduplicating rows.

    State holds one aggregate per month, status and days past due, regardless of the number of loans.
    """
    totals = (
        loans.filter(is_live())
        .groupBy(*MONTH_KEYS, "status", "dpd_bucket")
        .agg(
            F.count("*").alias("rows"),
            F.sum("outstanding_amount").alias("outstanding_amount"),
        )
    )
    return publish_each_batch(totals, folder, _compute_monthly_risk, trigger)


def track_restated_aum(
    loans: DataFrame, folder: str, trigger: Trigger = None
) -> RunningJob:
    """Publish live AUM by month and product after each batch, using only the latest version of each loan-month.

    The version log is partitioned by month. When a batch contains a newer version, it is added to the totals
    and the superseded version is subtracted.
    """
    output_path = f"{folder}/published"

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        log = CompactedLog(
            rows.sparkSession, f"{folder}/versions", rows.schema, MONTH_KEYS
        )
        log.write(batch_id, rows)
        deltas = _compute_deltas(
            read_batch_with_history(
                log, batch_id, log.partitions(batch_id), LOAN_MONTH_KEYS
            )
        )
        totals = DoubleBufferedState(
            rows.sparkSession, f"{folder}/totals", BOOK_BY_PRODUCT_SCHEMA
        )
        publish(
            cast_decimals_to_double(
                totals.add(batch_id, [deltas], by=[*MONTH_KEYS, "product_type"]).filter(
                    "live_loans > 0"
                )
            ),
            output_path,
        )

    spark = loans.sparkSession
    query = start(
        loans.select(*LOAN_MONTH_KEYS, *VERSION_FIELDS), folder, process_batch, trigger
    )
    output_schema = cast_decimals_to_double(
        create_literal_df(spark, BOOK_BY_PRODUCT_SCHEMA)
    ).schema
    return RunningJob(query, lambda: read_published(spark, output_path, output_schema))


def track_loan_state(
    loans: DataFrame, folder: str, trigger: Trigger = None
) -> RunningJob:
    """Track each loan's latest row and the maximum days past due ever reported, for ``read_loan_state``.

    Each batch writes one row per affected loan, regardless of portfolio size.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        _loan_state_log(rows.sparkSession, folder).write(batch_id, rows)

    rows = loans.withColumn("worst_dpd", F.col("dpd_bucket")).select(
        *LOAN_STATE_SCHEMA.names
    )
    return RunningJob(
        start(rows, folder, process_batch, trigger),
        lambda: read_loan_state(loans.sparkSession, folder),
    )


def read_loan_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per loan, as of the last batch that ``track_loan_state`` committed to ``folder``."""
    return _loan_state_log(spark, folder).read().drop("loaded_at")


def _loan_state_log(spark: SparkSession, folder: str) -> CompactedLog:
    return CompactedLog(
        spark, f"{folder}/states", LOAN_STATE_SCHEMA, combine=_merge_loan_states
    )


def _compute_monthly_risk(totals: DataFrame) -> DataFrame:
    return sort_by_month(
        totals.groupBy(MONTH_KEYS).agg(
            F.sum("rows").alias("live_rows"),
            crores(F.sum("outstanding_amount")).alias("total_aum_crores"),
            balance_pct(is_npa()).alias("gnpa_pct"),
            *par_columns(),
        )
    )


def _compute_deltas(versions: DataFrame) -> DataFrame:
    """Return signed deltas that retract each changed loan-month's previous version and add its current one."""
    version = F.struct(*VERSION_FIELDS)
    sign = F.col("sign")
    signed_versions = (
        versions.groupBy(LOAN_MONTH_KEYS)
        .agg(
            F.max(version).alias("now"),
            F.max(F.when(~F.col("is_new"), version)).alias("before"),
        )
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .select(
            *MONTH_KEYS,
            F.explode(F.create_map(F.lit(1), "now", F.lit(-1), "before")).alias(
                "sign", "version"
            ),
        )
        .select(*MONTH_KEYS, sign, "version.*")
    )
    signed_amount = sign * F.col("outstanding_amount")
    return signed_versions.filter(is_live()).select(
        *MONTH_KEYS,
        "product_type",
        sign.alias("live_loans"),
        F.when(is_npa(), sign).alias("npa_loans"),
        signed_amount.alias("outstanding"),
        F.when(is_npa(), signed_amount).alias("npa_outstanding"),
    )


def _merge_loan_states(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("loan_id")
        .agg(
            F.max(F.struct(*LATEST_FIELDS)).alias("newest"),
            F.max("worst_dpd").alias("worst_dpd"),
        )
        .select("loan_id", "newest.*", "worst_dpd")
    )
