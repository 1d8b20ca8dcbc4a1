"""Three-stage expected credit loss (ECL), with default and recovery rates estimated from portfolio history.

ECL is exposure times the probability of default (PD) times the loss given default (LGD). Current loans
(stage 1) use a 12-month PD, overdue loans (stage 2) use a PD over the full standard tenure, and non-performing
loans (stage 3) have already defaulted. Losses are not discounted and include no macroeconomic adjustment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    ACTIVE,
    NPA,
    PAR_THRESHOLDS,
    STANDARD_TENURE_MONTHS,
    STATUSES,
    WRITTEN_OFF,
    assign_bucket,
    has_status,
    is_defaulted,
    is_live,
    is_npa,
    is_overdue,
)
from loangauge.functions.money import LAKHS_PER_CRORE, clamp, total
from loangauge.functions.months import Month, is_up_to_month, month_index
from loangauge.operators.book import (
    current_book,
    get_latest_month,
    get_live_loans,
    loan_window,
)
from loangauge.operators.joins import lookup_join, prefilter_by_keys, stack
from loangauge.operators.receivables import get_writeoffs
from loangauge.operators.series import last_non_null_value
from loangauge.session import run_in_parallel, materialize

# Number of events at which a product's own rate and the pooled portfolio rate are weighted equally.
CREDIBILITY_EVENTS = 30


def expected_credit_loss(
    loans: DataFrame, collections: DataFrame, profit_loss: DataFrame
) -> DataFrame:
    """Return the ECL in lakhs of each loan live in the latest month, with the portfolio total and provisions to date.

    ``coverage_pct`` under 100 means that the provisions fall short of the expected loss.
    """
    month = get_latest_month(loans)
    losses = materialize(compute_loan_expected_losses(loans, collections, month))
    total_expected_loss = losses.agg(total("expected_loss") / LAKHS_PER_CRORE).scalar()
    provisions_held = (
        profit_loss.filter(is_up_to_month(month))
        .agg(total("provisions").cast("double"))
        .scalar()
    )
    coverage = 100 * F.try_divide("provisions_held_crores", "book_expected_loss_crores")
    totals = {
        "book_expected_loss_crores": total_expected_loss,
        "provisions_held_crores": provisions_held,
    }
    return losses.withColumns(totals).withColumn("coverage_pct", coverage)


def compute_loan_expected_losses(
    loans: DataFrame, collections: DataFrame, month: Month
) -> DataFrame:
    """Compute the stage, exposure, PD, LGD and expected loss of each loan live in ``month``.

    Only data up to ``month`` is used, so passing an earlier month allows backtesting. LGD is assumed to be
    100% until the portfolio has at least one resolved default. A loan with a null balance is flagged, and
    its exposure falls back to its last known balance, then to its disbursed amount.
    """
    loans, collections = loans.filter(is_up_to_month(month)), collections.filter(
        is_up_to_month(month)
    )
    default_history, recoveries = run_in_parallel(
        loans.sparkSession,
        lambda: materialize(_aggregate_default_history(loans, month)),
        lambda: materialize(_aggregate_recoveries(loans, collections)),
    )
    outcomes = _outcomes_by_month_ahead(default_history)
    product_risk = (
        stack(
            [_relative_risk(outcomes), _loss_given_default(default_history, recoveries)]
        )
        .groupBy("product_type")
        .agg(
            F.max("relative_risk").alias("relative_risk"),
            F.max("loss_given_default").alias("loss_given_default"),
        )
    )
    book = _compute_exposures(loans, month).withColumn("bucket", _dpd_bucket())
    with_rates = lookup_join(
        lookup_join(book, _cumulative_default_rates(outcomes), ["bucket"]),
        product_risk,
        ["product_type"],
    )

    survival = F.pow(
        1 - F.zeroifnull("default_rate"), F.coalesce("relative_risk", F.lit(1.0))
    )
    return with_rates.select(
        "loan_id",
        "product_type",
        F.when(is_npa(), 3).when(is_overdue(), 2).otherwise(1).alias("stage"),
        "exposure",
        F.col("outstanding_amount").isNull().alias("exposure_is_estimated"),
        F.when(is_npa(), 1.0).otherwise(1 - survival).alias("default_probability"),
        F.coalesce("loss_given_default", F.lit(1.0)).alias("loss_given_default"),
    ).withColumn(
        "expected_loss",
        F.col("exposure") * F.col("default_probability") * F.col("loss_given_default"),
    )


def _compute_exposures(loans: DataFrame, month: Month) -> DataFrame:
    book = materialize(get_live_loans(loans, month))
    null_balance_ids = book.filter(F.col("outstanding_amount").isNull()).select(
        "loan_id"
    )
    history_by_loan = (
        current_book(prefilter_by_keys(loans, null_balance_ids))
        .filter(is_live())
        .groupBy("loan_id")
    )
    with_last_balance = book.join(
        history_by_loan.agg(
            last_non_null_value("outstanding_amount", month_index()).alias("carried")
        ),
        "loan_id",
        "left",
    )
    balance = F.coalesce("outstanding_amount", "carried", "disbursed_amount")
    return with_last_balance.withColumn(
        "exposure", F.greatest(balance, F.lit(0)).cast("double")
    )


def _dpd_bucket() -> Column:
    return assign_bucket(F.col("dpd_bucket"), PAR_THRESHOLDS)


def _aggregate_default_history(loans: DataFrame, month: Month) -> DataFrame:
    """Count live loan-months by product, status, DPD bucket, months observed, months to default and next status."""
    latest_first_window = loan_window().orderBy(F.desc("year"), F.desc("month"))
    next_default = F.min(F.when(is_defaulted(), month_index())).over(
        latest_first_window
    )
    return (
        current_book(loans)
        .filter(has_status(*STATUSES))
        .select(
            "product_type",
            "status",
            _dpd_bucket().alias("bucket"),
            (month.number - month_index()).alias("months_watched"),
            (next_default - month_index()).alias("months_to_default"),
            F.lag("status").over(latest_first_window).alias("next_status"),
        )
        .filter(has_status(ACTIVE, NPA))
        .groupBy(
            "product_type",
            "status",
            "bucket",
            "months_watched",
            "months_to_default",
            "next_status",
        )
        .agg(F.count("*").alias("rows"))
    )


def _outcomes_by_month_ahead(default_history: DataFrame) -> DataFrame:
    """Count observed performing loan-months (``watched``) and their ``defaults`` by product, bucket and month ahead.

    Recent loans are right-censored: they count only for the months observed, not as survivors of the full horizon.
    """
    horizon = F.least(
        "months_watched",
        F.when(F.col("bucket") == 0, 12).otherwise(STANDARD_TENURE_MONTHS),
    )
    return (
        default_history.filter(has_status(ACTIVE) & (F.col("months_watched") > 0))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), horizon)))
        .groupBy("product_type", "bucket", "ahead")
        .agg(
            total("rows").alias("watched"),
            total("rows", F.col("months_to_default") == F.col("ahead")).alias(
                "defaults"
            ),
        )
    )


def _pooled_default_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the marginal default rate per bucket and month ahead, pooled across all products."""
    return outcomes.groupBy("bucket", "ahead").agg(
        (F.sum("defaults") / F.sum("watched")).alias("pooled_rate")
    )


def _cumulative_default_rates(outcomes: DataFrame) -> DataFrame:
    """Compute each bucket's cumulative default rate by summing the marginal rates over its horizon."""
    return (
        _pooled_default_rates(outcomes)
        .groupBy("bucket")
        .agg(clamp(F.sum("pooled_rate"), 0, 1).alias("default_rate"))
    )


def _relative_risk(outcomes: DataFrame) -> DataFrame:
    """Compute each product's ratio of actual to expected (pooled-rate) defaults, shrunk towards 1 for small samples."""
    expected_defaults = F.sum(F.col("watched") * F.col("pooled_rate"))
    ratio = (F.sum("defaults") + CREDIBILITY_EVENTS) / (
        expected_defaults + CREDIBILITY_EVENTS
    )
    with_pooled_rates = outcomes.join(
        _pooled_default_rates(outcomes), ["bucket", "ahead"]
    )
    return with_pooled_rates.groupBy("product_type").agg(ratio.alias("relative_risk"))


def _aggregate_recoveries(loans: DataFrame, collections: DataFrame) -> DataFrame:
    """Aggregate the write-off count, losses and subsequent recoveries per product, with amounts in lakhs."""
    writeoffs = get_writeoffs(loans, collections).filter(F.col("loss") > 0)
    sums = (F.sum(name).cast("double").alias(name) for name in ("loss", "recovery"))
    return writeoffs.groupBy("product_type").agg(F.count("*").alias("writeoffs"), *sums)


def _loss_given_default(default_history: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Estimate LGD per product as the write-off rate of resolved defaults times the unrecovered share of write-offs."""
    is_written_off = F.col("next_status") == WRITTEN_OFF
    is_resolved = is_written_off | (is_npa() & (F.col("next_status") != NPA))
    product_totals = (
        stack([default_history, recoveries])
        .groupBy("product_type")
        .agg(
            total("rows", is_resolved).alias("resolved"),
            total("rows", is_written_off).alias("lost"),
            *(total(name).alias(name) for name in ("writeoffs", "loss", "recovery")),
        )
    )

    def credibility_weighted_rate(
        numerator: str, denominator: str, events: str
    ) -> Column:
        pooled_rate = product_totals.agg(
            F.try_divide(F.sum(numerator), F.sum(denominator))
        ).scalar()
        credibility = F.col(events) / (F.col(events) + CREDIBILITY_EVENTS)
        return (
            credibility * F.zeroifnull(F.try_divide(numerator, denominator))
            + (1 - credibility) * pooled_rate
        )

    rates = product_totals.select(
        "product_type",
        credibility_weighted_rate("lost", "resolved", events="resolved").alias(
            "written_off"
        ),
        credibility_weighted_rate("recovery", "loss", events="writeoffs").alias(
            "recovered"
        ),
    )
    unrecovered_share = 1 - clamp(F.zeroifnull("recovered"), 0, 1)
    return rates.select(
        "product_type",
        (F.col("written_off") * unrecovered_share).alias("loss_given_default"),
    )
