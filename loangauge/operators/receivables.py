"""Receivables analysis: collection efficiency, arrears, collections worklists and recoveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    ACTIVE,
    WRITTEN_OFF,
    has_status,
    is_live,
    is_overdue,
)
from loangauge.functions.money import cast_decimals_to_double, pct, total
from loangauge.functions.months import (
    MONTH_KEYS,
    Month,
    is_up_to_month,
    month_index,
    period,
    format_period,
    format_quarter,
)
from loangauge.operators.book import (
    LOAN_MONTH_KEYS,
    current_book,
    get_latest_month,
    get_live_loans,
    loan_history_window,
    join_loans_and_postings,
    monthly_postings,
    loan_window,
)
from loangauge.operators.joins import prefilter_by_keys
from loangauge.operators.kpis import efficiency_columns
from loangauge.operators.ordering import top_n_per_group
from loangauge.operators.series import sort_by_month, last_non_null_value
from loangauge.operators.spreading import reduce_by_loan, tasks_for
from loangauge.schemas import TOTAL
from loangauge.session import materialize


def collection_trend(collections: DataFrame) -> DataFrame:
    """Compute company-wide monthly collection efficiency (collected / due) over all postings as delivered."""
    totals = efficiency_columns(F.sum("amount_due"), F.sum("amount_collected"))
    return sort_by_month(collections.groupBy(MONTH_KEYS).agg(period(), *totals))


def collection_by_dpd(collections: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute monthly collection efficiency by each loan's last reported delinquency state before that month."""
    dpd_band = (
        F.when(is_overdue(90), "90+")
        .when(is_overdue(60), "60")
        .when(is_overdue(30), "30")
        .when(F.col("dpd_bucket").isNotNull(), "current")
        .otherwise("unknown")
    )
    state = F.when(is_live(), dpd_band).when(F.col("reported"), "not_live")
    last_state = F.last(state, ignorenulls=True).over(
        loan_history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return cast_decimals_to_double(
        join_loans_and_postings(loans, collections)
        .withColumn("opening_state", F.coalesce(last_state, F.lit("none")))
        .filter(F.col("posting_count").isNotNull())
        .groupBy(*MONTH_KEYS, "opening_state")
        .agg(
            F.count("*").alias("loan_count"),
            *efficiency_columns(total("amount_due"), total("amount_collected")),
        )
    )


def arrears_ledger(collections: DataFrame) -> DataFrame:
    """Compute each loan's running net balance and its number of consecutive posting months in arrears."""
    net_balance = F.sum(F.col("amount_due") - F.col("amount_collected")).over(
        loan_history_window()
    )
    ledger = monthly_postings(collections).withColumns(
        {
            "net_balance": net_balance,
            "entry_no": F.row_number().over(loan_history_window()),
        }
    )
    last_settled = F.max(
        F.when(F.col("net_balance") <= 0, F.col("entry_no")).otherwise(0)
    ).over(loan_history_window())
    return ledger.select(
        *LOAN_MONTH_KEYS,
        *(
            F.col(name).cast(TOTAL)
            for name in ("amount_due", "amount_collected", "net_balance")
        ),
        (F.col("entry_no") - last_settled).alias("months_in_arrears"),
    )


def arrears_ageing(collections: DataFrame, as_of: Month | None = None) -> DataFrame:
    """Return the instalments left unpaid after allocating each loan's payments to its oldest dues first (FIFO).

    Age is measured up to the month ``as_of``, which defaults to the latest month in the table.
    """
    due = F.col("amount_due")
    total_collected = F.greatest(
        F.sum("amount_collected").over(loan_window()), F.lit(0)
    )
    cumulative_due = F.sum(F.when(due > 0, due)).over(loan_history_window())
    return (
        monthly_postings(collections)
        .withColumn("uncovered", cumulative_due - total_collected)
        .filter((due > 0) & (F.col("uncovered") > 0))
        .select(
            *LOAN_MONTH_KEYS,
            due.cast(TOTAL),
            F.least(due, "uncovered").cast(TOTAL).alias("unpaid_amount"),
            ((as_of or get_latest_month(collections)).number - month_index()).alias(
                "age_months"
            ),
        )
    )


def collections_worklist(
    loans: DataFrame, collections: DataFrame, n: int = 100
) -> DataFrame:
    """Return the latest month's top ``n`` overdue loans by arrears in each geography, to prioritise collection calls."""
    month = get_latest_month(loans)
    loan_columns = ["loan_id", "dpd_bucket", "outstanding_amount"]
    overdue = materialize(
        get_live_loans(loans, month)
        .filter(is_overdue())
        .select("geography", *loan_columns)
    )
    arrears = (
        monthly_postings(
            prefilter_by_keys(
                collections.filter(is_up_to_month(month)), overdue.select("loan_id")
            )
        )
        .groupBy("loan_id")
        .agg(
            F.sum(F.col("amount_due") - F.col("amount_collected"))
            .cast(TOTAL)
            .alias("arrears"),
            F.max(F.when(F.col("amount_collected") > 0, month_index())).alias(
                "last_paid"
            ),
        )
        .filter(F.col("arrears") > 0)
    )
    worklist = top_n_per_group(
        overdue.join(arrears, "loan_id"),
        ["geography"],
        [F.desc("arrears"), "loan_id"],
        n,
    )
    last_paid = format_period("last_paid").alias("last_paid_period")
    return worklist.select("geography", "position", *loan_columns, "arrears", last_paid)


def early_warning_loans(
    loans: DataFrame, collections: DataFrame, months: int = 3
) -> DataFrame:
    """Find loans still reported as current that were underpaid for ``months`` consecutive months."""
    due = F.col("amount_due")
    collected = F.col("amount_collected")
    trailing_window = loan_history_window().rowsBetween(1 - months, 0)
    underpaid = materialize(
        monthly_postings(collections)
        .filter((due > 0) & (collected < due))
        .select(
            *LOAN_MONTH_KEYS,
            (
                month_index()
                - F.lag(month_index(), months - 1).over(loan_history_window())
                == months - 1
            ).alias("unbroken"),
            F.sum(due).over(trailing_window).alias("amount_due"),
            F.sum(collected).over(trailing_window).alias("amount_collected"),
        )
        .filter("unbroken")
    )
    book = reduce_by_loan(
        prefilter_by_keys(loans, underpaid.select(LOAN_MONTH_KEYS)),
        current_book,
        tasks_for(loans),
        LOAN_MONTH_KEYS,
    )
    current_loans = book.filter(has_status(ACTIVE) & (F.col("dpd_bucket") == 0))
    return current_loans.join(underpaid, LOAN_MONTH_KEYS).select(
        *LOAN_MONTH_KEYS,
        "outstanding_amount",
        (due - collected).cast(TOTAL).alias("shortfall"),
        pct(collected, due).cast("double").alias("paid_pct"),
    )


def get_writeoffs(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Return one row per written-off loan with its write-off month, ``loss`` and subsequent ``recovery``, in lakhs.

    A written-off row usually shows no balance, so the loss is the last non-null balance while the loan was live.
    """
    written_off_ids = materialize(
        loans.filter(has_status(WRITTEN_OFF)).select("loan_id").distinct()
    )
    first_writeoff = F.min(F.when(has_status(WRITTEN_OFF), month_index())).over(
        loan_window()
    )
    losses = (
        current_book(prefilter_by_keys(loans, written_off_ids))
        .withColumn("written_off_in", first_writeoff)
        .filter(month_index() <= F.col("written_off_in"))
        .groupBy("loan_id", "written_off_in")
        .agg(
            F.max_by("product_type", month_index()).alias("product_type"),
            F.zeroifnull(
                last_non_null_value(
                    "outstanding_amount", F.when(is_live(), month_index())
                )
            ).alias("loss"),
        )
    )
    receipts = monthly_postings(prefilter_by_keys(collections, written_off_ids))
    return (
        losses.join(receipts, "loan_id", "left")
        .groupBy(*losses.columns)
        .agg(
            total("amount_collected", month_index() > F.col("written_off_in")).alias(
                "recovery"
            )
        )
    )


def writeoff_recovery(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute written-off balances and recovery rates by write-off quarter and product."""
    return cast_decimals_to_double(
        get_writeoffs(loans, collections)
        .groupBy(
            format_quarter("written_off_in").alias("writeoff_quarter"), "product_type"
        )
        .agg(
            F.count("*").alias("loan_count"),
            total("loss").alias("written_off"),
            total("recovery").alias("recovered"),
            pct(total("recovery"), total("loss")).alias("recovery_pct"),
        )
    )
