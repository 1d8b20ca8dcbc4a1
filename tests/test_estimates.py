"""Tests that compare sketch estimates and samples with exact counts."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loangauge.operators import sketches
from loangauge.operators.book import get_live_loans
from loangauge.operators.quality import audit_sample
from loangauge.plans import load_sql_statement
from loangauge.sources.parquet import read_input
from tests.support import run_sql, arrow_to_tuples, values


@pytest.fixture(params=["large_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def loans(spark, folder):
    return read_input(spark, folder, "loan_portfolio")


def test_approx_distinct_borrowers_are_within_five_percent(loans, folder):
    exact_sql = load_sql_statement("exact_distinct_borrowers")
    exact_counts = {
        row[:3]: row[3:] for row in arrow_to_tuples(run_sql(folder, exact_sql))
    }
    estimates = values(sketches.approx_distinct_borrowers(loans))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        for estimate, count in zip(row[3:], exact_counts[row[:3]]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_quantiles_are_actual_balances_within_rank_tolerance(loans, folder):
    exact_sql = load_sql_statement("sorted_live_balances")
    balances_by_group = {
        row[:3]: row[3] for row in arrow_to_tuples(run_sql(folder, exact_sql))
    }
    estimates = values(sketches.approx_balance_quantiles(loans.repartition(16)))
    assert len(estimates) == len(balances_by_group)
    for row in estimates:
        balances = balances_by_group[row[:3]]
        count = row[3]
        assert count == len(balances)
        for estimate, quantile in zip(row[4:], sketches.QUANTILES.values()):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in balances[max(min_rank - 1, 0) : max_rank]


def assert_heavy_borrowers_are_found(loans):
    live_loans = loans.filter("status IN ('Active', 'NPA') AND customer_id IS NOT NULL")
    year_counts = dict(values(live_loans.groupBy("year").count()))
    exact_counts = {
        row[:2]: row[2]
        for row in arrow_to_tuples(
            live_loans.groupBy("year", "customer_id").count().toArrow()
        )
    }
    estimates = values(sketches.approx_heavy_borrowers(loans))
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.001 * year_counts[key[0]]
    } <= {row[:2] for row in estimates}
    for year, borrower, estimate, year_rows in estimates:
        assert year_rows == year_counts[year]
        assert (
            abs(estimate - exact_counts[year, borrower])
            <= 0.0005 * year_rows
            <= exact_counts[year, borrower]
        )


def test_heavy_borrowers(loans):
    assert_heavy_borrowers_are_found(loans)


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_heavy_borrowers_near_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, order
):
    borrower_expr = "CASE WHEN id < 20100 THEN id % 100 WHEN id < 30000 THEN 100 + id % 100 ELSE id END AS customer_id"
    df = (
        spark.range(200_000, numPartitions=3)
        .sortWithinPartitions(F.expr(order))
        .checkpoint()
    )
    assert_heavy_borrowers_are_found(
        df.selectExpr("2024 AS year", "'Active' AS status", borrower_expr)
    )


def test_audit_sample_is_uniform_within_each_stratum(loans):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in get_live_loans(loans).collect():
        strata[row.product_type, row.status].append(row.loan_id)
    for row in audit_sample(loans).collect():
        samples[row.product_type, row.status].append(row)
    assert samples.keys() == strata.keys()
    for (product, status), population in strata.items():
        sample, expected_size = samples[product, status], math.ceil(
            len(population) / (10 if status == "NPA" else 100)
        )
        sampled_ids = {row.loan_id for row in sample}
        assert len(sample) == len(sampled_ids) == expected_size and sampled_ids <= set(
            population
        )
        assert {(row.stratum_size, row.weight) for row in sample} == {
            (len(population), len(population) / expected_size)
        }
        if expected_size >= 30:
            lower_half = set(sorted(population)[: len(population) // 2])
            assert abs(
                len(sampled_ids & lower_half) / expected_size - 0.5
            ) <= 2 / math.sqrt(expected_size)


@pytest.mark.usefixtures("many_partitions")
def test_audit_sample_depends_on_seed_but_not_row_order(spark, medium_folder):
    loans = read_input(spark, medium_folder, "loan_portfolio")
    sample = set(values(audit_sample(loans)))
    assert set(values(audit_sample(loans.repartition(5, "geography")))) == sample
    assert set(values(audit_sample(loans, seed=1))) != sample
