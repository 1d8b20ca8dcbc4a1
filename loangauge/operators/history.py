"""Per-loan history: status intervals, delinquency spells and reporting gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    CLOSED,
    WRITTEN_OFF,
    has_status,
    is_live,
    is_npa,
    is_overdue,
)
from loangauge.functions.months import MONTH_KEYS, month_index, format_period
from loangauge.operators.book import (
    LOAN_MONTH_KEYS,
    current_book,
    adjacent_month_value,
    get_latest_month,
    loan_history_window,
    loan_window,
)
from loangauge.operators.series import (
    interpolate_monthly,
    latest_non_null,
    expand_to_month_spine,
)

TRACKED_FIELDS = (
    "status",
    "outstanding_amount",
    "interest_rate",
    "emi_amount",
    "dpd_bucket",
)


def get_last_known_values(loans: DataFrame) -> DataFrame:
    """Return the latest non-null value of each tracked field per loan, including values from superseded versions."""
    return latest_non_null(
        loans, TRACKED_FIELDS, by=["loan_id"], order_by=[*MONTH_KEYS, "loaded_at"]
    )


def interpolate_balances(loans: DataFrame) -> DataFrame:
    """Return each loan's balance for every month of its history, interpolating missing rows and null amounts."""
    interpolated = interpolate_monthly(
        current_book(loans), "outstanding_amount", by=["loan_id"]
    )
    return interpolated.withColumnRenamed("outstanding_amount", "balance")


def find_reporting_gaps(loans: DataFrame) -> DataFrame:
    """Return the missing months of loans that were live when last reported, up to the latest month."""
    next_reported_month = F.lead(
        month_index(), default=get_latest_month(loans).number + 1
    ).over(loan_history_window())
    last_seen = (
        current_book(loans)
        .withColumns({"seen": month_index(), "resumes": next_reported_month})
        .filter(is_live())
    )
    return expand_to_month_spine(
        last_seen, F.col("seen") + 1, F.col("resumes") - 1
    ).select(
        *LOAN_MONTH_KEYS,
        F.col("status").alias("last_status"),
        F.col("outstanding_amount").alias("last_outstanding"),
        (month_index() - F.col("seen")).alias("months_since"),
    )


def build_status_history(loans: DataFrame) -> DataFrame:
    """Collapse monthly rows into SCD Type 2 intervals of status and DPD bucket; each loan's last is open-ended."""
    state = F.struct("status", "dpd_bucket")
    has_changed = ~state.eqNullSafe(F.lag(state).over(loan_history_window()))
    remaining_rows = F.count("*").over(loan_window()) - F.col("row_no") + 1
    interval_starts = (
        current_book(loans)
        .withColumns(
            {
                "changed": has_changed,
                "row_no": F.row_number().over(loan_history_window()),
            }
        )
        .withColumn("rows_left", remaining_rows)
        .filter("changed")
    )
    month_start = F.make_date("year", "month", F.lit(1))
    return interval_starts.select(
        "loan_id",
        "status",
        "dpd_bucket",
        month_start.alias("valid_from"),
        F.lead(month_start).over(loan_history_window()).alias("valid_to"),
        (
            F.col("rows_left")
            - F.lead("rows_left", default=0).over(loan_history_window())
        ).alias("months_reported"),
    )


def delinquency_spells(loans: DataFrame) -> DataFrame:
    """Return each run of consecutive calendar months in which a live loan was overdue, with its outcome."""
    outcome = (
        F.when(is_live() & ~is_overdue(), "cured")
        .when(has_status(CLOSED), "closed")
        .when(has_status(WRITTEN_OFF), "written_off")
    )
    is_delinquent = is_live() & is_overdue()
    adjacent_month_cols = {
        "continues": adjacent_month_value(is_delinquent, -1),
        "ending": adjacent_month_value(outcome, 1),
    }
    spell_no = F.count_if(~F.col("continues").eqNullSafe(True)).over(
        loan_history_window()
    )
    is_open = F.max(month_index()) == get_latest_month(loans).number
    return (
        current_book(loans)
        .withColumns(adjacent_month_cols)
        .filter(is_delinquent)
        .withColumn("spell_no", spell_no.cast("int"))
        .groupBy("loan_id", "spell_no")
        .agg(
            format_period(F.min(month_index())).alias("start_period"),
            format_period(F.max(month_index())).alias("end_period"),
            F.count("*").cast("int").alias("month_count"),
            F.max("dpd_bucket").alias("worst_dpd"),
            F.bool_or(is_npa()).alias("reached_npa"),
            F.coalesce(
                F.when(is_open, "open"), F.max("ending"), F.lit("unknown")
            ).alias("outcome"),
        )
    )
