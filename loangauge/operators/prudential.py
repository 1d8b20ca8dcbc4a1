"""Prudential ratios and limit checks: capital adequacy, provision coverage and net NPA."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import (
    STATUSES,
    sum_balance,
    has_status,
    is_live,
    is_npa,
)
from loangauge.functions.money import (
    LAKHS_PER_CRORE,
    cast_decimals_to_double,
    crores,
    exact,
    pct,
)
from loangauge.functions.months import MONTH_KEYS, month_index, period
from loangauge.operators.book import current_book, loan_history_window
from loangauge.operators.kpis import cumulative_provisions, monthly_book
from loangauge.operators.series import sort_by_month

# Supervisory limits and targets, in percent.
MIN_CAR_PCT = 15
GNPA_STRESS_THRESHOLD_PCT = 5
PCR_TARGET_BAND = (55, 70)


class AssetClass(NamedTuple):
    """An asset class and its provision rate, applying from a loan's ``from_month``-th month as non-performing."""

    name: str
    from_month: int
    provision_pct: float


# Typical provisioning schedule for a non-bank lender's secured loans; pass your own if it differs.
ASSET_CLASSES = (
    AssetClass("standard", 0, 0.4),
    AssetClass("substandard", 1, 10),
    AssetClass("doubtful_1", 13, 20),
    AssetClass("doubtful_2", 25, 30),
    AssetClass("doubtful_3", 49, 50),
)


def car_compliance(
    risk_metrics: DataFrame, min_car_pct: float = MIN_CAR_PCT
) -> DataFrame:
    """Return each month's capital adequacy ratio and headroom. A ratio equal to the minimum is compliant."""
    headroom = F.col("car_pct") - exact(min_car_pct)
    return sort_by_month(
        risk_metrics.select(
            *MONTH_KEYS,
            period(),
            "car_pct",
            headroom.alias("headroom_pct"),
            (headroom >= 0).alias("compliant"),
        )
    )


def risk_flags(
    risk_metrics: DataFrame,
    gnpa_threshold: float = GNPA_STRESS_THRESHOLD_PCT,
    pcr_band: tuple[float, float] = PCR_TARGET_BAND,
) -> DataFrame:
    """Flag months whose gross NPA exceeds the stress threshold, and label coverage as below, within or above target."""
    coverage, (lower_bound, upper_bound) = F.col("pcr_pct"), map(exact, pcr_band)
    band_label = (
        F.when(coverage < lower_bound, "below")
        .when(coverage <= upper_bound, "within")
        .when(coverage > upper_bound, "above")
    )
    is_stressed = F.col("gnpa_pct") > exact(gnpa_threshold)
    return sort_by_month(
        risk_metrics.select(
            *MONTH_KEYS,
            period(),
            "gnpa_pct",
            "pcr_pct",
            is_stressed.alias("gnpa_stress"),
            band_label.alias("pcr_band"),
        )
    )


def nnpa_derived(loans: DataFrame, profit_loss: DataFrame) -> DataFrame:
    """Derive the net NPA ratio from the loans: NPA divided by the book, both net of cumulative provisions.

    The ratio turns negative once provisions exceed the non-performing balance.
    """
    return sort_by_month(
        _monthly_book_with_provisions(loans, profit_loss).select(
            *MONTH_KEYS,
            period(),
            crores("book").alias("aum_crores"),
            crores("npa").alias("npa_crores"),
            crores("provided").alias("cumulative_provisions_cr"),
            pct(
                F.col("npa") - F.col("provided"), F.col("book") - F.col("provided")
            ).alias("nnpa_pct"),
        )
    )


def pcr_derived(loans: DataFrame, profit_loss: DataFrame) -> DataFrame:
    """Derive provision coverage from the loans: cumulative provisions divided by the non-performing balance."""
    return sort_by_month(
        _monthly_book_with_provisions(loans, profit_loss).select(
            *MONTH_KEYS,
            period(),
            crores("npa").alias("npa_crores"),
            crores("provided").alias("cumulative_provisions_cr"),
            pct("provided", "npa").alias("pcr_pct"),
        )
    )


def asset_classification(
    loans: DataFrame, asset_classes: Sequence[AssetClass] = ASSET_CLASSES
) -> DataFrame:
    """Classify each month's live book by NPA age and compute the required provisions, in lakhs.

    NPA age keeps increasing through months that are missing or have an unknown status, and resets after an upgrade.
    """
    is_new_npa = is_npa() & ~F.lag(is_npa(), default=False).over(loan_history_window())
    npa_start_month = F.max(F.when(F.col("turned_npa"), month_index())).over(
        loan_history_window()
    )
    classes_by_age_desc = sorted(
        asset_classes, key=lambda asset_class: asset_class.from_month, reverse=True
    )
    class_name = F.coalesce(
        *(
            F.when(F.col("npa_months") >= asset_class.from_month, asset_class.name)
            for asset_class in classes_by_age_desc
        )
    )
    provision_rate = F.coalesce(
        *(
            F.when(
                F.col("asset_class") == asset_class.name,
                exact(asset_class.provision_pct),
            )
            for asset_class in asset_classes
        )
    )
    return cast_decimals_to_double(
        current_book(loans)
        .filter(has_status(*STATUSES))
        .withColumn("turned_npa", is_new_npa)
        .withColumn(
            "npa_months",
            F.when(is_npa(), month_index() - npa_start_month + 1).otherwise(0),
        )
        .filter(is_live())
        .groupBy(*MONTH_KEYS, class_name.alias("asset_class"))
        .agg(F.count("*").alias("loan_count"), sum_balance().alias("outstanding"))
        .withColumn(
            "provision_due",
            F.round(F.col("outstanding") * provision_rate * exact(0.01), 2),
        )
    )


def _monthly_book_with_provisions(
    loans: DataFrame, profit_loss: DataFrame
) -> DataFrame:
    """Return each month's ``book``, ``npa`` and cumulative provisions (``provided``), all in lakhs and never null."""
    monthly_balances = monthly_book(loans).join(
        cumulative_provisions(profit_loss), MONTH_KEYS
    )
    return monthly_balances.withColumns(
        {
            "book": F.zeroifnull("book"),
            "provided": F.zeroifnull("cumulative_provisions_cr") * LAKHS_PER_CRORE,
        }
    )
