"""Data quality checks: validation rules, reconciliation, restatements and audit sampling."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField

from loangauge.functions.lending import (
    ACTIVE,
    CLOSED,
    DPD_BUCKETS,
    NPA,
    STATUSES,
    WRITTEN_OFF,
    sum_balance,
    assign_bucket,
    has_status,
    is_live,
)
from loangauge.functions.money import cast_decimals_to_double, exact, crores, pct, total
from loangauge.functions.months import MONTH_KEYS, is_up_to_month
from loangauge.operators.book import (
    LOAN_MONTH_KEYS,
    get_latest_month,
    get_live_loans,
    join_loans_and_postings,
    loan_window,
)
from loangauge.operators.joins import stack
from loangauge.operators.ordering import with_row_number
from loangauge.operators.receivables import arrears_ageing
from loangauge.operators.series import sort_by_month

NPA_THRESHOLD_DAYS = 90
DAYS_PER_INSTALMENT = 30

# The audit samples one in every N loans of each status.
AUDIT_SAMPLING_INTERVALS = {ACTIVE: 100, NPA: 10}


def loan_validation_rules() -> dict[str, Column]:
    """Return the breach conditions for loan rows, keyed by rule name. A null result is not a breach."""
    disbursed = F.col("disbursed_amount")
    outstanding = F.col("outstanding_amount")
    dpd = F.col("dpd_bucket")
    return {
        "unknown_status": F.col("status").isNull() | ~has_status(*STATUSES),
        "unknown_bucket": dpd.isNull() | ~dpd.isin(*DPD_BUCKETS),
        "missing_amount": disbursed.isNull() | outstanding.isNull(),
        "negative_balance": outstanding < 0,
        "above_disbursed": outstanding > disbursed,
        "balance_after_end": has_status(CLOSED, WRITTEN_OFF) & (outstanding != 0),
        "unflagged_npa": has_status(ACTIVE) & (dpd > NPA_THRESHOLD_DAYS),
    }


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, listing each invalid row's failed rules in ``breaches``."""
    is_invalid = reduce(operator.or_, rules.values()).eqNullSafe(True)
    breaches = F.array_compact(
        F.array(*(F.when(is_breached, name) for name, is_breached in rules.items()))
    )
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "breaches", breaches
    )


def count_rule_breaches(invalid_rows: DataFrame) -> DataFrame:
    """Count the rows and distinct loans that breach each rule in each month."""
    return (
        invalid_rows.withColumn("rule", F.explode("breaches"))
        .groupBy(*MONTH_KEYS, "rule")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loan_id").alias("loan_count"),
        )
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column row counts, null counts, sums and text lengths for source reconciliation, in one pass per table."""
    return stack(
        df.agg(F.array(*map(_column_totals, df.schema)).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in tables.items()
    )


def collections_reconciliation(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Reconcile each month's postings with its live loans, counting matched and unmatched records on both sides."""
    has_postings = F.col("posting_count").isNotNull()
    outcome = (
        F.when(is_live(), F.when(has_postings, "matched").otherwise("unbilled"))
        .when(F.col("reported"), F.when(has_postings, "not_live"))
        .when(F.max("reported").over(loan_window()), "missing_month")
        .otherwise("unknown_loan")
    )
    return cast_decimals_to_double(
        join_loans_and_postings(loans, collections)
        .withColumn("outcome", outcome)
        .filter(F.col("outcome").isNotNull())
        .groupBy(*MONTH_KEYS, "outcome")
        .agg(
            F.count("*").alias("loan_count"),
            total("posting_count").alias("posting_count"),
            total("amount_due").alias("total_due"),
            total("amount_collected").alias("total_collected"),
        )
    )


def dpd_reconciliation(
    loans: DataFrame, collections: DataFrame, materiality: float = 0.1
) -> DataFrame:
    """Group the latest live book by reported DPD bucket and the bucket implied by each loan's oldest open instalment.

    An instalment is open if its unpaid fraction exceeds ``materiality``. If only the latest instalment is open, it
    implies 30 days past due but may be a payment in transit, and is flagged as ``latest_bill_open``. Loans with older
    open instalments and a worse bucket than reported are ``understated`` and may be missing from portfolio at risk.
    """
    month = get_latest_month(loans)
    unpaid_by_loan = arrears_ageing(
        collections.filter(is_up_to_month(month)), month
    ).groupBy("loan_id")
    open_age = F.when(
        F.try_divide("unpaid_amount", "amount_due") > exact(materiality),
        F.col("age_months"),
    )
    arrears = unpaid_by_loan.agg(
        F.max(open_age).alias("oldest"), F.sum("unpaid_amount").alias("unpaid")
    )
    implied_dpd = assign_bucket((F.col("oldest") + 1) * DAYS_PER_INSTALMENT)
    return cast_decimals_to_double(
        get_live_loans(loans, month)
        .join(arrears, "loan_id", "left")
        .groupBy(
            F.col("dpd_bucket").alias("reported_dpd"), implied_dpd.alias("implied_dpd")
        )
        .agg(
            F.count("*").alias("loan_count"),
            sum_balance().alias("outstanding"),
            total("unpaid").alias("unpaid"),
        )
        .withColumn("latest_bill_open", F.col("implied_dpd") == DAYS_PER_INSTALMENT)
        .withColumn(
            "understated",
            F.expr(
                f"implied_dpd > reported_dpd AND implied_dpd > {DAYS_PER_INSTALMENT}"
            ),
        )
    )


def delivery_timeliness(loans: DataFrame, grace_days: int = 5) -> DataFrame:
    """Report each month's share of loans first loaded within ``grace_days`` of month end, and the longest delays.

    This shows how complete a report is when run on schedule, and how long its figures keep changing.
    """
    delay = F.datediff(
        F.col("loaded_at").cast("date"),
        F.last_day(F.make_date("year", "month", F.lit(1))),
    )
    delays = loans.groupBy(LOAN_MONTH_KEYS).agg(
        F.min(delay).alias("first"), F.max(delay).alias("last")
    )
    return sort_by_month(
        delays.groupBy(MONTH_KEYS).agg(
            F.count("*").alias("loan_count"),
            F.count_if(F.col("first") > grace_days).alias("late_loans"),
            pct(F.count_if(F.col("first") <= grace_days), F.count("*")).alias(
                "on_time_pct"
            ),
            F.max("first").alias("days_until_complete"),
            F.max("last").alias("days_until_final"),
        )
    )


def restatement_impact(loans: DataFrame) -> DataFrame:
    """Compare each month's AUM and gross NPA as first delivered with their values after all restatements."""
    versions = {"first": F.min_by, "current": F.max_by}
    loan_versions = loans.groupBy(LOAN_MONTH_KEYS).agg(
        (F.min("loaded_at") < F.max("loaded_at")).alias("restated"),
        *(
            agg_fn("status", "loaded_at").alias(f"{version}_status")
            for version, agg_fn in versions.items()
        ),
        *(
            agg_fn("outstanding_amount", "loaded_at").alias(f"{version}_amount")
            for version, agg_fn in versions.items()
        ),
    )

    def sum_outstanding(version: str, *statuses: str) -> Column:
        return total(f"{version}_amount", F.col(f"{version}_status").isin(*statuses))

    return sort_by_month(
        loan_versions.groupBy(MONTH_KEYS).agg(
            F.count("*").alias("loan_count"),
            F.count_if("restated").alias("restated_loans"),
            F.count_if(
                ~F.col("first_status").eqNullSafe(F.col("current_status"))
            ).alias("status_changes"),
            *(
                crores(sum_outstanding(version, ACTIVE, NPA)).alias(
                    f"{version}_aum_crores"
                )
                for version in versions
            ),
            *(
                pct(
                    sum_outstanding(version, NPA), sum_outstanding(version, ACTIVE, NPA)
                ).alias(f"{version}_gnpa_pct")
                for version in versions
            ),
        )
    )


def audit_sample(
    loans: DataFrame,
    seed: int = 0,
    intervals: Mapping[str, int] = AUDIT_SAMPLING_INTERVALS,
) -> DataFrame:
    """Draw a deterministic sample of the latest live book, stratified by product and status.

    Each stratum is ordered by a hash of the seed and the loan id, and its first loans (at least one) are
    selected. ``weight`` is the number of loans that each sampled loan represents.
    """
    columns = ["loan_id", "product_type", "status", "outstanding_amount"]
    population = get_live_loans(loans).select(
        *columns, F.xxhash64(F.lit(seed), "loan_id").alias("ticket")
    )
    stratum_size = F.col("stratum_size")
    sample_size = F.ceil(
        stratum_size
        / F.coalesce(
            *(F.when(has_status(status), step) for status, step in intervals.items())
        )
    )
    return (
        with_row_number(
            population,
            order_by=["ticket", "loan_id"],
            within=["product_type", "status"],
        )
        .withColumnRenamed("group_size", "stratum_size")
        .filter(F.col("position") < sample_size)
        .select(*columns, stratum_size, (stratum_size / sample_size).alias("weight"))
    )


def _column_totals(field: StructField) -> Column:
    value_total = (
        total(field.name) if isinstance(field.dataType, DecimalType) else F.lit(None)
    )
    text_length = (
        total(F.length(field.name))
        if isinstance(field.dataType, StringType)
        else F.lit(None)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(field.name)).alias("null_count"),
        value_total.cast("decimal(38,4)").alias("value_total"),
        text_length.cast("long").alias("text_length"),
    )
