"""One-year default value at risk (VaR) of the performing portfolio, using the Vasicek one-factor model.

A borrower's asset value combines a shared systematic factor with an idiosyncratic one. A loan defaults if that
value falls below a threshold calibrated to its product's historical default rate, so a borrower's loans default
together. The closed form for a granular portfolio would ignore concentration risk, so every borrower is
simulated in every scenario. Random draws are hashes of borrower and scenario, which keeps reruns and task
retries deterministic, and each task shuffles only one partial sum per scenario.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.lending import ACTIVE, sum_balance, has_status, is_defaulted
from loangauge.functions.money import (
    LAKHS_PER_CRORE,
    cast_decimals_to_double,
    total,
    lakhs_to_crores,
)
from loangauge.functions.months import Month, is_up_to_month, month_index
from loangauge.functions.normal import normal_cdf, normal_quantile
from loangauge.operators.book import current_book, get_latest_month, get_live_loans
from loangauge.operators.joins import lookup_join
from loangauge.session import materialize

HORIZON_MONTHS = 12
CONFIDENCE_LEVELS_PCT = (50, 90, 95, 99)
# Share of the variance of a borrower's asset value explained by the systematic factor.
ASSET_CORRELATION = 0.12
NUM_SCENARIOS = 10_000


def default_value_at_risk(
    loans: DataFrame,
    levels_pct: Sequence[int] = CONFIDENCE_LEVELS_PCT,
    correlation: float = ASSET_CORRELATION,
    scenarios: int = NUM_SCENARIOS,
    seed: int = 0,
) -> DataFrame:
    """Return the performing exposure, the expected defaulted amount and the VaR for each confidence level.

    The first two are exact. VaR is a quantile of the simulated scenarios, whose level q has a standard error of
    at most ``sqrt(q * (1 - q) / scenarios)``. An empty portfolio returns zeros.
    """
    exposures = materialize(default_exposures(loans))
    # Sum as decimals so that the expected value does not depend on row order.
    expected_amount = (F.col("amount") * F.col("default_rate")).cast("decimal(38,15)")
    total_exposure, total_expected = exposures.agg(
        total("amount"), total(expected_amount)
    ).first()
    defaults_desc = F.sort_array(F.collect_list("defaulted"), asc=False).alias(
        "worst_first"
    )
    quantile_index = F.expr(f"int({scenarios:d} * (100 - level_pct) div 100)")
    return cast_decimals_to_double(
        simulate_defaults(exposures, correlation, scenarios, seed)
        .agg(defaults_desc)
        .withColumn("level_pct", F.explode(F.lit(list(levels_pct))))
        .select(
            "level_pct",
            F.lit(total_exposure / LAKHS_PER_CRORE).alias("exposure_crores"),
            F.lit(total_expected / LAKHS_PER_CRORE).alias("expected_crores"),
            lakhs_to_crores(F.zeroifnull(F.get("worst_first", quantile_index))).alias(
                "at_risk_crores"
            ),
        )
    )


def default_rates(loans: DataFrame, latest_month: Month) -> DataFrame:
    """Compute each product's default rate over the horizon, from performing loan-months whose horizon has elapsed."""
    horizon_window = (
        Window.partitionBy("loan_id")
        .orderBy(month_index())
        .rangeBetween(1, HORIZON_MONTHS)
    )
    return (
        current_book(loans)
        .withColumn("went_bad", F.bool_or(is_defaulted()).over(horizon_window))
        .filter(has_status(ACTIVE) & is_up_to_month(latest_month.plus(-HORIZON_MONTHS)))
        .groupBy("product_type")
        .agg((F.count_if("went_bad") / F.count("*")).alias("default_rate"))
    )


def default_exposures(loans: DataFrame) -> DataFrame:
    """Return the latest performing balance (``amount``) per ``borrower`` and product, with its ``default_rate``.

    A loan with a null customer ID is treated as a separate borrower. A product with no history gets a rate of 0.
    """
    latest_month = get_latest_month(loans)
    is_customer_missing = F.col("customer_id").isNull()
    balances = (
        get_live_loans(loans, latest_month)
        .filter(has_status(ACTIVE) & (F.col("outstanding_amount") > 0))
        .groupBy(
            F.xxhash64(is_customer_missing, F.coalesce("customer_id", "loan_id")).alias(
                "borrower"
            ),
            "product_type",
        )
        .agg(sum_balance().alias("amount"))
    )
    return lookup_join(
        balances, default_rates(loans, latest_month), ["product_type"]
    ).fillna({"default_rate": 0.0})


def simulate_defaults(
    exposures: DataFrame, correlation: float, scenarios: int, seed: int = 0
) -> DataFrame:
    """Simulate the ``defaulted`` amount in lakhs per ``scenario``, omitting scenarios with no defaults.

    Scenario 0 has the most adverse systematic factor.
    """
    # Exposure rows are small but compute-heavy, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(
        exposures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    at_risk = exposures.filter("default_rate > 0")
    thresholds = (
        at_risk.select("default_rate")
        .distinct()
        .withColumn("threshold", normal_quantile(F.col("default_rate")))
    )
    probs_by_rate = thresholds.select(
        "default_rate",
        _conditional_default_probs(F.col("threshold"), correlation, scenarios).alias(
            "chances"
        ),
    )
    uniform_draw = F.xxhash64(F.lit(seed), "borrower", "scenario") / 2.0**64 + 0.5
    return (
        lookup_join(
            at_risk.repartition(num_partitions, "borrower"),
            probs_by_rate,
            ["default_rate"],
        )
        .select(
            "borrower", "amount", F.posexplode("chances").alias("scenario", "chance")
        )
        .filter(uniform_draw < F.col("chance"))
        .groupBy("scenario")
        .agg(F.sum("amount").alias("defaulted"))
    )


def _conditional_default_probs(
    threshold: Column, correlation: float, scenarios: int
) -> Column:
    """Return each scenario's conditional PD. Systematic factors are evenly spaced quantiles, not random draws."""
    systematic_factors = ",".join(
        str(NormalDist().inv_cdf((scenario + 0.5) / scenarios))
        for scenario in range(scenarios)
    )
    z_scores = F.zip_with(
        F.array_repeat(threshold, scenarios),
        F.split(F.lit(systematic_factors), ",").cast("array<double>"),
        lambda cutoff, factor: (cutoff - math.sqrt(correlation) * factor)
        / math.sqrt(1 - correlation),
    )
    return F.transform(z_scores, normal_cdf)
