"""Test models against holdout months, known synthetic parameters and brute-force solutions."""

import math
from collections import defaultdict
from itertools import count, product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from loangauge.functions.lending import STATES
from loangauge.functions.months import Month, is_up_to_month
from loangauge.models import (
    anomalies,
    behaviour,
    clusters,
    credit_loss,
    migration,
    volumes,
)
from loangauge.models.scorecard import fit_and_score
from loangauge.operators.book import current_book, get_latest_month
from loangauge.operators.movement import get_state_transitions
from loangauge.operators.planning import aggregate_new_lending
from loangauge.sources.parquet import read_input, read_inputs
from tests.support import (
    assert_same_rows,
    make_monthly_row,
    loan,
    loan_table,
    periods,
    posting,
    table,
    values,
)


@pytest.fixture(scope="module")
def large(spark, large_folder):
    return read_inputs(spark, large_folder, "loan_portfolio", "collections")


def roc_auc(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def seasonal_curve(base, growth, amplitude, period):
    year, month = map(int, period.split("-"))
    return (
        base
        * (1 + growth * (year - 2022))
        * (1 + amplitude * math.sin(2 * math.pi * month / 12))
    )


def make_disbursements_df(spark, monthly_crores):
    rows = [
        loan(n, period, disbursed_amount=round(100.0 * crores, 2))
        for n, (period, crores) in enumerate(monthly_crores)
    ]
    return loan_table(spark, rows)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        ("id % 20 IN (0, 1, 3, 5, 7, 9)", [0.1, 0.5]),
        ("if(odd = 1, 0.9, 0.3)", [0.3, 0.9]),
        ("if(odd = 1, 0.9, NULL)", [0.9, 0.9]),
        ("false", [0, 0]),
        ("NULL", [0.5, 0.5]),
    ],
    ids=["flags", "shares", "partly unknown", "constant", "unknown"],
)
def test_scorecard_recovers_known_rates(spark, outcome, expected):
    df = spark.range(100_000).selectExpr("id", "int(id % 2) AS odd", "0 AS flat")
    scored = fit_and_score(
        df, ["odd", "flat"], F.expr(outcome), to_score=F.col("id") < 4, keep=["id"]
    )
    assert values(scored.orderBy("id"), "estimate") == pytest.approx(
        expected * 2, abs=0.005
    )


def test_risk_model_is_calibrated_and_outperforms_dpd_baseline(large):
    loans, collections = large
    active_at_cutoff = current_book(loans).where(
        "year = 2024 AND month = 6 AND status = 'Active'"
    )
    scored = (
        behaviour.npa_risk_model(loans, collections)
        .join(active_at_cutoff, "loan_id", "full")
        .toPandas()
    )
    assert (
        len(scored) == active_at_cutoff.count()
        and scored.probability.between(0, 1).all()
    )
    assert 0.5 < scored.probability.mean() / scored.went_bad.mean() < 2
    assert (
        roc_auc(scored.went_bad, scored.probability)
        >= roc_auc(scored.went_bad, scored.dpd_bucket.fillna(0)) + 0.02
    )


def test_risk_model_does_not_leak_data_after_cutoff(spark, awkward_folder):
    loans, collections = read_inputs(
        spark, awkward_folder, "loan_portfolio", "collections"
    )
    up_to_cutoff = is_up_to_month(get_latest_month(loans).plus(-6))
    perturbed_loans = loans.withColumn(
        "status", F.when(up_to_cutoff, F.col("status")).otherwise("NPA")
    )
    before = behaviour.npa_risk_model(loans, collections)
    after = behaviour.npa_risk_model(perturbed_loans, collections.where(up_to_cutoff))
    assert dict(values(after, "loan_id", "probability")) == dict(
        values(before, "loan_id", "probability")
    )


def test_risk_model_trains_only_on_months_with_complete_outcome_window(spark):
    """Half of the loans default in month 7, giving 6 positive examples per 7 negative at the month 13 cutoff."""
    months = list(enumerate(periods("2023-01", 13), start=1))
    rows = [
        loan(n, period, status="NPA" if n % 2 and age >= 7 else "Active")
        for n in range(100)
        for age, period in months
    ]
    scored = behaviour.npa_risk_model(
        loan_table(spark, rows), table(spark, "collections", []), held_out=0
    )
    assert values(scored, "probability") == pytest.approx([6 / 13] * 50, abs=0.001)


def test_gains_accumulate_from_highest_risk_band(spark):
    scores = [
        (1, False, 0.1),
        (2, True, 0.9),
        (3, True, 0.5),
        (4, False, 0.5),
        (5, True, 0.0),
        (6, False, 0.7),
    ]
    gains = behaviour.risk_gains(
        spark.createDataFrame(scores, ["loan_id", "went_bad", "probability"]), bands=2
    )
    assert_same_rows(
        values(gains),
        [(1, 3, 2, 70.0, 200 / 3, 200 / 3), (2, 3, 1, 20.0, 100 / 3, 100.0)],
        ordered=True,
    )


def test_collection_model_outperforms_mean_baseline(large):
    loans, collections = large
    predicted = behaviour.collection_ratio_model(collections, loans).toPandas()
    assert predicted.predicted_ratio.between(0, 1).all()
    # The holdout month's own mean is the best constant predictor, so its variance is the baseline MSE.
    assert (
        (predicted.actual_ratio - predicted.predicted_ratio) ** 2
    ).mean() <= 0.8 * predicted.actual_ratio.var()


def test_collection_model_does_not_leak_target_month(spark, small_folder):
    loans, collections = read_inputs(
        spark, small_folder, "loan_portfolio", "collections"
    )
    collections = collections.union(
        table(spark, "collections", [posting(-1, "2024-12", 5, 5)])
    )
    up_to_cutoff = is_up_to_month(Month(2024, 11))
    masked = collections.withColumn(
        "amount_collected", F.when(up_to_cutoff, F.col("amount_collected"))
    )
    before = values(
        behaviour.collection_ratio_model(collections, loans),
        "loan_id",
        "predicted_ratio",
    )
    after = values(
        behaviour.collection_ratio_model(masked, loans.where(up_to_cutoff)),
        "loan_id",
        "predicted_ratio",
    )
    assert dict(after) == dict(before)
    assert 0 <= dict(before)[-1] <= 1


@pytest.mark.parametrize("planted", [(50, 0.18, 0.08), (4000, -0.3, -0.9), (2, 3, 0)])
def test_volume_fit_recovers_known_parameters(spark, planted):
    loans = make_disbursements_df(
        spark,
        [
            (period, seasonal_curve(*planted, period))
            for period in periods("2022-01", 30)
        ],
    )
    (fitted,) = values(volumes.volume_model_fit(loans), "base", "growth", "amplitude")
    assert fitted == pytest.approx(planted, abs=1e-3)


def test_volume_fit_is_finite_with_zero_intercept(spark):
    loans = make_disbursements_df(
        spark, [(period, int(period[:4]) - 2022) for period in periods("2023-01", 24)]
    )
    (fitted,) = values(
        volumes.volume_model_fit(loans), "rmse", "base", "growth", "amplitude"
    )
    assert fitted[0] < 1e-6 and all(map(math.isfinite, fitted))


def make_erratic_disbursements_df(spark):
    """Build 20 products with log-normal volumes that span orders of magnitude, without trend or seasonality."""
    rng = np.random.default_rng(3)
    product_months = product(range(20), periods("2021-06", 26))
    amounts = (round(float(rng.lognormal(5, 2.5)), 2) for _ in count())
    return loan_table(
        spark,
        [
            loan(
                n, period, product_type=f"P{product_id}", disbursed_amount=next(amounts)
            )
            for n, (product_id, period) in enumerate(product_months)
        ],
    )


@pytest.mark.parametrize("erratic", [False, True])
def test_volume_fit_is_no_worse_than_amplitude_grid_search(
    spark, medium_folder, erratic
):
    loans = (
        make_erratic_disbursements_df(spark)
        if erratic
        else read_input(spark, medium_folder, "loan_portfolio")
    )
    monthly = aggregate_new_lending(loans).where("disbursed > 0").toPandas()
    fits = volumes.volume_model_fit(loans).collect()
    assert (
        len(fits)
        == (monthly.groupby("product_type", dropna=False).size() >= 24).sum()
        > 0
    )
    for fit in fits:
        history = monthly[monthly.product_type == fit.product_type]
        disbursed, years = (
            history.disbursed.to_numpy(float) / 100,
            history.year.to_numpy() - 2022,
        )
        season = np.sin(2 * np.pi * history.month.to_numpy() / 12)
        factors = (
            1 + amplitude * season
            for amplitude in np.tan(np.linspace(-1.57, 1.57, 1001))
        )
        min_sse = min(
            np.linalg.lstsq(np.column_stack([factor, factor * years]), disbursed)[1][0]
            for factor in factors
        )
        residuals = disbursed - fit.base * (1 + fit.growth * years) * (
            1 + fit.amplitude * season
        )
        assert fit.rmse == pytest.approx(math.sqrt((residuals**2).mean()))
        assert fit.rmse <= math.sqrt(min_sse / len(history)) + 1e-9


def test_forecast_is_accurate_on_holdout_months(large):
    forecast = volumes.disbursement_forecast(large[0]).toPandas()
    assert (forecast.groupby("product_type", dropna=False).size() == 6).all() and (
        forecast.forecast_crores >= 0
    ).all()
    assert (
        forecast.forecast_crores - forecast.actual_crores
    ).abs().sum() <= 0.15 * forecast.actual_crores.sum()


def test_forecast_extrapolates_seasonal_curve(spark):
    loans = make_disbursements_df(
        spark,
        [
            (period, seasonal_curve(50, 0.2, 0.1, period))
            for period in periods("2022-01", 22)
        ],
    )
    forecast = volumes.disbursement_forecast(loans, held_out=0).orderBy("year", "month")
    expected = [
        seasonal_curve(50, 0.2, 0.1, period) for period in periods("2023-11", 6)
    ]
    assert values(forecast, "forecast_crores") == pytest.approx(expected, rel=1e-4)
    assert set(values(forecast, "actual_crores")) == {None}


def test_short_history_gives_flat_forecast_from_pre_cutoff_data(spark):
    forecast = volumes.disbursement_forecast(
        make_disbursements_df(spark, [("2024-01", 3), ("2024-03", 6), ("2024-09", 500)])
    )
    assert sorted(values(forecast, "actual_crores", "forecast_crores")) == [
        (0, 3)
    ] * 5 + [(500, 3)]


def test_forecast_changes_smoothly_with_history_length(spark):
    rows = [
        loan(
            100 * age + n,
            period,
            product_type=f"{age:02d}",
            disbursed_amount=round(100.0 * seasonal_curve(50, 0, 0.5, period), 2),
        )
        for age in range(6, 20)
        for n, period in enumerate(periods("2022-07", 24)[-age:])
    ]
    september = volumes.disbursement_forecast(
        loan_table(spark, rows), held_out=0
    ).where("month = 9")
    by_age = values(september.orderBy("product_type"), "forecast_crores")
    assert by_age[-1] == pytest.approx(25, rel=1e-3) and np.abs(
        np.diff(by_age)
    ).max() < 0.1 * np.ptp(by_age)


def test_clustering_separates_many_near_identical_profiles(spark):
    """Among 9,000 distinct profiles, three clusters are 1e-4 apart, with a much smaller within-cluster spread."""
    postings = spark.range(6 * 9000).selectExpr(
        "id div 6 AS loan_id",
        "2024 AS year",
        "int(id % 6 + 1) AS month",
        "1000000000 AS amount_due",
        "array(500300000, 500200000, 500100000, 499000000)[int(id div 6 % 4)] + id div 6 AS amount_collected",
    )
    assert (
        clusters.repayment_clusters(postings).where("cluster = loan_id % 4").count()
        == 9000
    )


def test_clusters_are_ordered_and_match_spark_ml_kmeans_cost(large):
    clustered = clusters.repayment_clusters(large[1])
    loans = clustered.toPandas()
    means = loans.groupby("cluster").mean_ratio.mean()
    assert list(means.index) == [0, 1, 2, 3] and means.is_monotonic_decreasing
    vectors = VectorAssembler(
        inputCols=clusters.FEATURES, outputCol="features"
    ).transform(clustered)
    min_cost = min(
        KMeans(k=4, seed=seed).fit(vectors).summary.trainingCost for seed in range(2)
    )
    assert (
        within_cluster_sum_of_squares(
            loans[clusters.FEATURES].to_numpy(), loans.cluster.to_numpy()
        )
        <= 1.02 * min_cost
    )


@pytest.mark.parametrize(
    "payments", [[100, 99.99, 99.98, 99.9, 40, 0, 0], [100, 100, 0]]
)
def test_clustering_is_optimal_on_small_inputs(spark, payments):
    rows = [
        posting(n, period, 100, paid)
        for n, paid in enumerate(payments)
        for period in periods("2024-01", 6)
    ]
    loans = clusters.repayment_clusters(table(spark, "collections", rows)).toPandas()
    points = loans[clusters.FEATURES].to_numpy()
    min_cost = min(
        within_cluster_sum_of_squares(points, np.array([0, *labels]))
        for labels in product(range(4), repeat=len(payments) - 1)
    )
    assert set(loans.cluster) == set(range(min(4, len(set(payments)))))
    assert within_cluster_sum_of_squares(
        points, loans.cluster.to_numpy()
    ) == pytest.approx(min_cost)


@pytest.mark.parametrize("tables", ["medium_folder", "awkward_folder"])
def test_lifetime_writeoff_risk_matches_markov_chain_limit(spark, request, tables):
    loans = read_input(spark, request.getfixturevalue(tables), "loan_portfolio")
    transitions = defaultdict(lambda: np.zeros((8, 8)))
    balances = defaultdict(float)
    latest_month = get_latest_month(loans)
    for row in get_state_transitions(loans).collect():
        if row.next_state is not None:
            transitions[row.product_type][row.state, row.next_state] += 1
        if (row.year, row.month) == latest_month:
            balances[row.product_type, row.state] += float(row.outstanding_amount or 0)
    expected = []
    for product_type, counts in transitions.items():
        totals = counts.sum(axis=1, keepdims=True)
        writeoff_probs = np.linalg.matrix_power(
            np.where(totals > 0, counts / np.maximum(totals, 1), np.eye(8)), 2**20
        )[:, -1]
        for state in np.flatnonzero(totals):
            prob = float(writeoff_probs[state])
            balance = balances[product_type, state]
            expected.append(
                (
                    product_type,
                    STATES[state],
                    int(totals[state, 0]),
                    prob,
                    balance,
                    balance * prob,
                )
            )
    assert_same_rows(values(migration.lifetime_writeoff_risk(loans)), expected)


def test_migration_forecast_includes_only_products_with_current_balance(spark):
    """Half of the current loans closed last month, so the remaining loan's count and balance halve every month."""
    home = [
        loan(1, "2024-01"),
        loan(1, "2024-02", 80),
        loan(2, "2024-01"),
        loan(2, "2024-02", 0, "Closed"),
    ]
    others = [
        loan(3, "2024-01", product_type="Gold"),
        loan(4, "2024-02", 0, product_type="Vehicle"),
    ]
    forecast = migration.dpd_migration_forecast(
        loan_table(spark, home + others), months=2
    ).where("state = '0'")
    assert sorted(values(forecast)) == [
        ("Home", 1, "0", 0.5, 40),
        ("Home", 2, "0", 0.25, 20),
    ]


def test_states_in_closed_cycle_have_zero_writeoff_probability(spark):
    cyclic_rows = [
        loan(1, period, dpd=days)
        for period, days in zip(periods("2024-01", 4), [90, 0, 30, 0])
    ]
    loans = loan_table(
        spark,
        [
            *cyclic_rows,
            loan(2, "2024-01", dpd=90),
            loan(2, "2024-02", 0, "Written-off"),
        ],
    )
    risks = values(
        migration.lifetime_writeoff_risk(loans), "state", "writeoff_probability"
    )
    assert dict(risks) == {"0": 0, "30": 0, "90": 0.5}


def test_expected_loss_matches_manual_calculation(spark):
    """One of two defaults cures and the other is written off with 25% recovery, so loss given default is 3/8."""
    histories = {
        1: ["Active", "NPA", "Written-off"],
        2: ["NPA", "Closed"],
        3: ["NPA"] * 4,
        4: ["Active"] * 4,
    }
    rows = [
        loan(n, period, 100, status)
        for n, history in histories.items()
        for period, status in zip(periods("2024-01", 4), history)
    ]
    pnl_rows = [
        make_monthly_row(period, provisions=amount)
        for period, amount in (("2024-01", 0.1), ("2024-04", 0.2), ("2024-05", 9))
    ]
    losses = credit_loss.expected_credit_loss(
        loan_table(spark, rows),
        table(spark, "collections", [posting(1, "2024-04", 0, 25)]),
        table(spark, "profit_loss", pnl_rows),
    )
    # Of the four performing loan-months with a month of follow-up, one defaulted in that month and none later.
    portfolio_metrics = (0.46875, 0.3, 64.0)
    expected = [
        (3, "Home", 3, 100.0, False, 1.0, 0.375, 37.5),
        (4, "Home", 1, 100.0, False, 0.25, 0.375, 9.375),
    ]
    assert_same_rows(values(losses), [(*row, *portfolio_metrics) for row in expected])


def test_expected_loss_estimates_exposure_for_null_balance(spark):
    rows = [
        loan(1, "2024-01", 90),
        loan(1, "2024-02", 80),
        *(loan(n, "2024-03", None, "NPA") for n in (1, 2)),
    ]
    losses = credit_loss.compute_loan_expected_losses(
        loan_table(spark, rows), table(spark, "collections", []), Month(2024, 3)
    )
    assert sorted(values(losses, "expected_loss", "exposure_is_estimated")) == [
        (80, True),
        (1000, True),
    ]


def test_default_probabilities_are_calibrated_in_one_year_backtest(large):
    loans, collections = large
    defaulted = current_book(loans).where(
        "year = 2024 AND status IN ('NPA', 'Written-off')"
    )
    estimates = credit_loss.compute_loan_expected_losses(
        loans, collections, Month(2023, 12)
    ).toPandas()
    estimates["defaulted"] = estimates.loan_id.isin(values(defaulted, "loan_id"))
    stages = estimates.groupby("stage")[["default_probability", "defaulted"]].mean()
    assert stages.default_probability.is_monotonic_increasing
    assert (stages.default_probability / stages.defaulted).between(0.5, 2).all()
    assert estimates.expected_loss.between(0, estimates.exposure).all()


def test_injected_anomalies_are_flagged_with_correct_reason(spark, medium_folder):
    loans, collections = read_inputs(
        spark, medium_folder, "loan_portfolio", "collections"
    )
    baseline = {
        "outstanding": 100,
        "disbursed_amount": 100,
        "interest_rate": 10,
        "emi_amount": 1.5,
    }
    overrides_by_reason = {
        None: {},
        "balance": {"outstanding": 1000},
        "interest_rate": {"interest_rate": 100},
        "instalment": {"emi_amount": 0},
        "receipts": {},
    }
    injected = [
        loan(-n, "2024-06", **baseline | overrides)
        for n, overrides in enumerate(overrides_by_reason.values())
    ]
    scores = anomalies.loan_anomaly_scores(
        loans.union(loan_table(spark, injected)),
        collections.union(
            table(spark, "collections", [posting(-4, "2024-06", 1.5, 150)])
        ),
    ).toPandas()
    injected_scores = scores[scores.loan_id <= 0].sort_values(
        "loan_id", ascending=False
    )
    assert list(injected_scores.reason.where(injected_scores.flagged, None)) == list(
        overrides_by_reason
    )
    assert len(scores) == current_book(loans).count() + len(injected)
    assert pd.notna(scores.score).all() and scores.flagged.mean() < 0.03


def test_valid_month_after_balance_anomaly_is_not_flagged(spark):
    rows = [
        loan(n, period, (1000 - 20 * age) * (10 if (n, age) == (0, 3) else 1))
        for n in range(40)
        for age, period in enumerate(periods("2024-01", 6))
    ]
    scores = anomalies.loan_anomaly_scores(
        loan_table(spark, rows), table(spark, "collections", [])
    )
    assert values(scores.where("flagged"), "loan_id", "month") == [(0, 4)]


def test_product_baseline_weight_grows_smoothly_with_sample_size(spark):
    sizes = [98, 99, 100, 101]
    terms = [("Home", 12)] * 9000 + [
        (f"P{size:03d}", 20) for size in sizes for _ in range(size)
    ]
    rows = [
        loan(n, "2024-01", product_type=name, interest_rate=rate)
        for n, (name, rate) in enumerate(terms)
    ]
    scores = anomalies.loan_anomaly_scores(
        loan_table(spark, rows), table(spark, "collections", [])
    )
    by_size = [
        score for _, score in sorted(set(values(scores, "product_type", "score")))[1:]
    ]
    assert len(by_size) == len(sizes) and all(
        -0.1 < step < 0 for step in np.diff(by_size)
    )
