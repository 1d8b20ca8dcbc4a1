"""Behavioural scoring models based on repayment history, with out-of-time validation."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    ACTIVE,
    NPA,
    has_status,
    is_defaulted,
    is_overdue,
    paid_ratio,
)
from loangauge.functions.months import is_in_month, is_up_to_month, month_index
from loangauge.models.scorecard import fit_and_score
from loangauge.operators.book import (
    current_book,
    get_latest_month,
    join_loans_and_postings,
    loan_window,
)
from loangauge.operators.ordering import with_quantile_bands
from loangauge.schemas import TOTAL


def npa_risk_model(
    loans: DataFrame, collections: DataFrame, horizon: int = 6, held_out: int = 6
) -> DataFrame:
    """Predict the ``probability`` that each performing loan defaults within ``horizon`` months of a cutoff.

    The cutoff is ``held_out`` months before the latest month, and ``went_bad`` is the outcome observed since;
    pass 0 to score the current book. To avoid leakage, the model uses no data after the cutoff and trains
    only on months whose outcome window had closed by then.
    """
    cutoff = get_latest_month(loans).plus(-held_out)
    is_up_to_cutoff = is_up_to_month(cutoff)
    features = repayment_history_features(through=0)
    default_label = F.max(is_defaulted().eqNullSafe(True)).over(
        _loan_month_window().rangeBetween(1, horizon)
    )
    panel_df = _build_loan_panel(
        loans.filter(is_up_to_cutoff), collections.filter(is_up_to_cutoff)
    ).withColumns(features | {"goes_bad": default_label})
    scored_df = fit_and_score(
        panel_df.filter(has_status(ACTIVE)),
        list(features),
        outcome=F.when(is_up_to_month(cutoff.plus(-horizon)), F.col("goes_bad")),
        to_score=is_in_month(cutoff),
        keep=["loan_id"],
    )
    outcomes_df = (
        current_book(loans.filter(~is_up_to_cutoff))
        .groupBy("loan_id")
        .agg(F.bool_or(is_defaulted()).alias("went_bad"))
    )
    return scored_df.join(outcomes_df, "loan_id", "left").select(
        "loan_id",
        F.col("went_bad").eqNullSafe(True).alias("went_bad"),
        F.col("estimate").alias("probability"),
    )


def risk_gains(scored_df: DataFrame, bands: int = 10) -> DataFrame:
    """Build a gains table for ``npa_risk_model`` scores, in equal-sized bands from highest to lowest risk.

    A calibrated model has ``predicted_pct`` close to ``actual_pct``. ``captured_pct`` is the cumulative
    percentage of all bad loans up to and including the band.
    """
    banded_df = with_quantile_bands(
        scored_df.withColumn("safety", -F.col("probability")),
        ["safety", "loan_id"],
        bands,
        "band",
    )
    gains_df = banded_df.groupBy("band").agg(
        F.count("*").alias("loan_count"),
        F.count_if("went_bad").alias("bad_loans"),
        (100 * F.avg("probability")).alias("predicted_pct"),
        (100 * F.count_if("went_bad") / F.count("*")).alias("actual_pct"),
    )
    cumulative_bad, total_bad = (
        F.sum("bad_loans").over(window)
        for window in (Window.orderBy("band"), Window.partitionBy())
    )
    return gains_df.withColumn(
        "captured_pct", F.try_divide(100 * cumulative_bad, total_bad)
    ).orderBy("band")


def collection_ratio_model(collections: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each loan's predicted and actual collection ratio (paid over due) for the latest month.

    The model trains on all earlier months, with each row's history features built only from preceding months.
    """
    is_latest = is_in_month(get_latest_month(collections))
    features = repayment_history_features(through=-1) | _bill_features()
    scored_df = fit_and_score(
        _build_loan_panel(loans, collections)
        .withColumns(features)
        .filter(F.col("paid").isNotNull()),
        list(features),
        outcome=F.when(~is_latest, F.col("paid")),
        to_score=is_latest,
        keep=["loan_id", "amount_due", "paid"],
    )
    renamed_df = scored_df.withColumnsRenamed(
        {"paid": "actual_ratio", "estimate": "predicted_ratio"}
    )
    return renamed_df.withColumn("amount_due", F.col("amount_due").cast(TOTAL))


def repayment_history_features(through: int) -> dict[str, Column]:
    """Build small-integer features from a loan's history ``through`` the row's month (0) or the previous one (-1)."""
    history_window = _loan_month_window().rangeBetween(
        Window.unboundedPreceding, through
    )

    def last_non_null(col: Column | str) -> Column:
        return F.last(col, ignorenulls=True).over(history_window)

    def rolling_count(condition: Column, months: int) -> Column:
        return F.count(F.when(condition, 1)).over(
            _loan_month_window().rangeBetween(through - months + 1, through)
        )

    paid = F.col("paid")
    bill_count = F.count("paid").over(history_window)
    features = {
        **{
            f"past_{days}_days": last_non_null("dpd_bucket") >= days
            for days in (30, 60, 90, 180)
        },
        "is_npa": last_non_null("status") == NPA,
        "is_off_book": ~last_non_null("status").isin(ACTIVE, NPA),
        "is_unreported": last_non_null("status").isNull(),
        "is_young": bill_count < 3,
        "last_bill_short": last_non_null(paid) < 1,
        "last_bill_under_half": last_non_null(paid) < 0.5,
        "last_bill_missed": last_non_null(paid) == 0,
        "short_in_3_months": rolling_count(paid < 1, 3),
        "short_in_6_months": rolling_count(paid < 1, 6),
        "missed_in_6_months": F.least(rolling_count(paid == 0, 6), F.lit(3)),
        "ever_overdue": F.max(is_overdue()).over(history_window),
        "tenths_of_bills_short": F.ceil(
            10 * F.count(F.when(paid < 1, 1)).over(history_window) / (bill_count + 3)
        ),
        "rate_band": F.floor(
            F.least(F.greatest(last_non_null("interest_rate"), F.lit(0)), F.lit(30)) / 3
        ),
    }
    return {name: F.zeroifnull(value.cast("int")) for name, value in features.items()}


def _bill_features() -> dict[str, Column]:
    """Flag bills more than double the previous one, which usually indicate a full loan settlement."""
    due = F.col("amount_due")
    prior_months_window = _loan_month_window().rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous_due = F.last(F.when(due > 0, due), ignorenulls=True).over(
        prior_months_window
    )
    return {"bill_has_doubled": (due > 2 * previous_due).eqNullSafe(True).cast("int")}


def _build_loan_panel(loans: DataFrame, collections: DataFrame) -> DataFrame:
    return join_loans_and_postings(loans, collections).withColumns(
        {"month_no": month_index(), "paid": paid_ratio()}
    )


def _loan_month_window() -> WindowSpec:
    return loan_window().orderBy("month_no")
