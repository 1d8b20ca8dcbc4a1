"""Large tables are processed with more tasks rather than larger tasks, and produce the same results."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from loangauge.jobs.colocate import write_bucketed_tables
from loangauge.jobs.report import ReportMeta, write_report
from loangauge.models.clusters import repayment_clusters, repayment_profiles
from loangauge.operators import spreading
from loangauge.operators.book import join_loans_and_postings, monthly_postings
from loangauge.operators.dominance import count_inversions
from loangauge.plans import get_named_plans
from loangauge.sources.parquet import read_inputs, read_reporting_tables
from tests.support import (
    assert_same_rows,
    write_stream_file,
    loan,
    collect_stage_metrics,
    periods,
    posting,
    measure_rows_read,
    measure_shuffle_writes,
    values,
    write_tables,
)

SKEW_HANDLING_QUERIES = [
    "unsecured_bridge",
    "indexed_collateral_cover",
    "arrears_ageing",
    "arrears_ledger",
    "early_warning_loans",
    "pricing_inversions",
    "repayment_clusters",
    "collateral_cover",
    "collection_efficiency",
    "kpi_cards",
    "margin_calls",
    "collection_by_dpd",
    "collections_reconciliation",
]


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Return a context manager that treats all tables as large and longer loans as hot keys, yielding the task count."""

    @contextmanager
    def lower_thresholds():
        tasks = max(spark.sparkContext.defaultParallelism, 16) + 3
        with monkeypatch.context() as patched:
            limits = {
                "BYTES_PER_TASK": 1,
                "MOST_TASKS": tasks,
                "CROWDED_ROWS": 30,
                "SAMPLED_SHARE": 1.0,
            }
            for name, value in limits.items():
                patched.setattr(spreading, name, value)
            yield tasks

    return lower_thresholds


def widths(stages):
    """Return the distinct task counts of the stages that read shuffle data."""
    return {stage.numTasks() for stage in stages if stage.shuffleReadRecords()}


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_large_table_returns_same_rows_with_more_tasks(
    spark, awkward_folder, tiny_tasks, name
):
    expected = values(get_named_plans()[name](spark, awkward_folder))
    with tiny_tasks() as tasks:
        actual, stages = collect_stage_metrics(
            spark, lambda: values(get_named_plans()[name](spark, awkward_folder))
        )
    assert tasks in widths(stages)
    assert_same_rows(actual, expected)


def test_task_count_scales_with_input_file_size(spark, tmp_path, monkeypatch):
    folder = tmp_path / "with space"
    df = spark.range(0, 1000, numPartitions=1)
    df.write.parquet(str(folder))
    assert spreading.tasks_for(spark.read.parquet(str(folder))) is None
    tasks = 20 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        spreading,
        "BYTES_PER_TASK",
        next(folder.glob("*.parquet")).stat().st_size / (tasks - 0.1),
    )
    assert spreading.tasks_for(spark.read.parquet(str(folder)), df) == tasks
    df.write.mode("append").parquet(str(folder))
    assert spreading.tasks_for(spark.read.parquet(str(folder))) == 2 * tasks


@pytest.mark.parametrize("crowded", [0, None])
def test_hot_key_duplicates_are_not_shuffled(spark, crowded):
    df = spark.range(200_000).select(
        F.when(F.col("id").between(1, 99), F.col("id")).otherwise(crowded)
    )
    df = df.toDF("loan_id")
    actual, rows_shuffled, _ = measure_shuffle_writes(
        spark,
        lambda: values(
            spreading.reduce_by_loan(df, lambda subset_df: subset_df.distinct(), 5)
        ),
    )
    assert_same_rows(actual, [(loan_id,) for loan_id in (crowded, *range(1, 100))])
    assert rows_shuffled < 1000


@pytest.mark.parametrize(
    "crowded", [[0], [None], [None, *range(12)]], ids=["one", "null", "many"]
)
def test_files_clustered_by_loan_id_allow_data_skipping(
    spark, tmp_path, tiny_tasks, crowded
):
    unskewed_ids = [*range(100, 600), *{None} - set(crowded)]
    for loan_ids in (crowded * 30, unskewed_ids):
        write_stream_file(
            tmp_path,
            "collections",
            [posting(loan_id, "2024-01", 1, 1) for loan_id in loan_ids],
        )
    (postings_df,) = read_inputs(spark, str(tmp_path), "collections")
    with tiny_tasks() as tasks:
        counts_df = spreading.reduce_by_loan(
            postings_df, lambda df: df.groupBy("loan_id").count(), tasks
        )
    actual, rows_read = measure_rows_read(spark, lambda: values(counts_df))
    assert_same_rows(
        actual,
        [(loan_id, 30) for loan_id in crowded]
        + [(loan_id, 1) for loan_id in unskewed_ids],
    )
    assert rows_read <= len(unskewed_ids) + 2 * 30 * len(crowded)


def test_bucketed_tables_are_not_repartitioned(
    spark, awkward_folder, tmp_path, tiny_tasks
):
    input_dfs = read_inputs(spark, awkward_folder, "loan_portfolio", "collections")
    with tiny_tasks():
        bucketed_dfs = write_bucketed_tables(
            *input_dfs, name="dealt", folder=str(tmp_path), buckets=2
        )
        assert list(map(spreading.tasks_for, bucketed_dfs)) == [None, None]


def test_ledger_on_large_table_shuffles_unskewed_postings_once(
    spark, tmp_path, tiny_tasks
):
    postings = [
        posting(loan_id, period, 10, 9)
        for loan_id in range(1, 101)
        for period in periods("2024-01", 10)
    ]
    folder = write_tables(
        tmp_path, {"collections": postings + [posting(0, "2024-01", 0, 1)] * 500}
    )
    with tiny_tasks():
        ledger_df = get_named_plans()["arrears_ledger"](spark, folder)
    actual, rows_shuffled, _ = measure_shuffle_writes(
        spark, lambda: values(ledger_df, "net_balance")
    )
    assert sorted(actual) == sorted([-1, *range(1, 11)] + [*range(1, 11)] * 99)
    assert rows_shuffled < 1.1 * len(postings)


def test_sql_kpi_uses_more_tasks_and_preserves_session_config(
    spark, awkward_folder, tiny_tasks, request
):
    query = get_named_plans()["efficiency_by_segment"]
    expected = values(query(spark, awkward_folder))
    request.getfixturevalue("many_partitions")
    original_conf = spark.conf.getAll
    with tiny_tasks() as tasks:
        actual, stages = collect_stage_metrics(
            spark, lambda: values(query(spark, awkward_folder))
        )
    assert tasks in widths(stages) and spark.conf.getAll == original_conf
    assert_same_rows(actual, expected)


def test_report_is_identical_with_more_tasks(
    spark, awkward_folder, tmp_path, tiny_tasks
):
    tables = read_reporting_tables(spark, awkward_folder)
    meta = ReportMeta(company="Lender", data_range="All months")
    write_report(tables, str(tmp_path / "small.json"), meta)
    with tiny_tasks() as tasks:
        _, stages = collect_stage_metrics(
            spark, lambda: write_report(tables, str(tmp_path / "large.json"), meta)
        )
    assert tasks in widths(stages)
    assert (tmp_path / "large.json").read_bytes() == (
        tmp_path / "small.json"
    ).read_bytes()


@pytest.fixture(scope="module")
def ordinary_folder(tmp_path_factory):
    """Write tables of 300 loans with ten months each and no hot keys."""
    loan_months = [
        (loan_id, period)
        for loan_id in range(1, 301)
        for period in periods("2024-01", 10)
    ]
    tables = {
        "loan_portfolio": [loan(*loan_month) for loan_month in loan_months],
        "collections": [posting(*loan_month, 10, 9) for loan_month in loan_months],
        "profit_loss": [],
        "risk_metrics": [],
    }
    return write_tables(tmp_path_factory.mktemp("ordinary"), tables)


def measure_relative_peak_memory(df, folder, tasks):
    """Return the highest per-stage peak memory of ``df``, relative to a single sort of the postings in ``folder``."""

    def measure_peak_memory(result_df):
        return max(
            stage.peakExecutionMemory()
            for stage in collect_stage_metrics(df.sparkSession, result_df.toArrow)[1]
        )

    (postings_df,) = read_inputs(df.sparkSession, folder, "collections")
    return measure_peak_memory(df) / measure_peak_memory(
        spreading.spread(postings_df, tasks).sortWithinPartitions("loan_id")
    )


def test_ledger_task_buffers_postings_once(spark, ordinary_folder, tiny_tasks):
    with tiny_tasks() as tasks:
        assert (
            measure_relative_peak_memory(
                get_named_plans()["arrears_ledger"](spark, ordinary_folder),
                ordinary_folder,
                tasks,
            )
            < 1.5
        )


def test_repartitioned_postings_are_deduplicated_and_treat_nulls_as_zero(
    spark, tmp_path, tiny_tasks
):
    amounts = [(10, 9), (10, None), (None, 9), (None, None), (-3, 0)]
    postings = [
        posting(loan_id, "2024-01", *pair) for loan_id in (1, None) for pair in amounts
    ] * 2
    postings += [
        posting(1, "2024-01", 10, 9, posted_at=None),
        *[posting(1, "2024-02", None, None)] * 3,
    ]
    (postings_df,) = read_inputs(
        spark, write_tables(tmp_path, {"collections": postings}), "collections"
    )
    with tiny_tasks():
        monthly_df = monthly_postings(postings_df)
    assert_same_rows(
        values(monthly_df),
        [(1, 2024, 1, 6, 27, 27), (1, 2024, 2, 1, 0, 0), (None, 2024, 1, 5, 17, 18)],
    )
    assert monthly_df.schema == monthly_postings(postings_df).schema


def test_inversion_task_count_scales_with_price_points(spark, monkeypatch):
    tasks = max(spark.sparkContext.defaultParallelism, 16) + 3
    df = spark.range(100 * tasks).selectExpr(
        "id", "id % 3 AS g", "int(id % 128) AS x", "id * 37 % 10007 / 100 AS y"
    )
    expected = values(count_inversions(df, ["g"], "x", "y", 127))
    # Each point expands to seven rows, one per bit.
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 700, raising=False)
    actual, stages = collect_stage_metrics(
        spark, lambda: values(count_inversions(df, ["g"], "x", "y", 127))
    )
    assert max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks() == tasks
    assert_same_rows(actual, expected)


def test_profile_task_memory_is_limited_to_one_sort_and_loan_totals(
    spark, ordinary_folder, tiny_tasks
):
    with tiny_tasks() as tasks:
        profiles_df = repayment_profiles(
            *read_inputs(spark, ordinary_folder, "collections")
        )
        assert measure_relative_peak_memory(profiles_df, ordinary_folder, tasks) < 3.5


def test_clustering_scans_large_table_with_more_tasks_and_preserves_session_config(
    spark, tmp_path, tiny_tasks
):
    with tiny_tasks() as tasks:
        for loan_id in range(tasks):
            write_stream_file(
                tmp_path,
                "collections",
                [posting(loan_id, period, 10, 5) for period in periods("2024-01", 6)],
            )
        (postings_df,), original_conf = (
            read_inputs(spark, str(tmp_path), "collections"),
            spark.conf.getAll,
        )
        actual, stages = collect_stage_metrics(
            spark, lambda: values(repayment_clusters(postings_df))
        )
    assert {
        stage.numTasks() for stage in stages if stage.shuffleWriteRecords() == 6 * tasks
    } == {tasks}
    assert spark.conf.getAll == original_conf
    assert_same_rows(actual, [(loan_id, 0.5, 1.0, 0.0, 0) for loan_id in range(tasks)])


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    """Write one loan with six months of 100 postings, each appearing twice, and 5,000 copies of a null-amount posting."""
    postings = [
        posting(0, period, 100, paid)
        for period in periods("2024-01", 6)
        for paid in range(100)
    ] * 2
    postings += [posting(0, "2024-01", None, None)] * 5000
    tables = {"loan_portfolio": [loan(0, "2024-01")], "collections": postings}
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


def assert_hot_key_is_distributed(stages, tasks):
    """Assert that the hot key's postings are shuffled across at least ``tasks`` tasks, without the 5,000 duplicates."""
    largest_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert largest_stage.numTasks() >= tasks
    assert 600 < largest_stage.shuffleReadRecords() < 1300


def test_profiles_deduplicate_hot_key_across_tasks(spark, crowded_folder, tiny_tasks):
    with tiny_tasks() as tasks:
        profiles_df = repayment_profiles(
            *read_inputs(spark, crowded_folder, "collections")
        )
    actual, stages = collect_stage_metrics(spark, lambda: values(profiles_df))
    assert_same_rows(actual, [(0, 0.495, 1.0, 0.0)])
    assert_hot_key_is_distributed(stages, tasks)


def test_loan_posting_join_deduplicates_hot_key_across_tasks(
    spark, crowded_folder, tiny_tasks
):
    with tiny_tasks() as tasks:
        joined_df = join_loans_and_postings(
            *read_inputs(spark, crowded_folder, "loan_portfolio", "collections")
        )
    actual, stages = collect_stage_metrics(
        spark,
        lambda: values(
            joined_df, "month", "reported", "posting_count", "amount_collected"
        ),
    )
    assert_same_rows(
        actual,
        [(1, True, 101, 4950), *((month, False, 100, 4950) for month in range(2, 7))],
    )
    assert_hot_key_is_distributed(stages, tasks)


def get_loan_stage_task_counts(spark, action):
    """Return the task counts of the stages that read at least two shuffle records for each of the 300 unskewed loans."""
    return widths(
        stage
        for stage in collect_stage_metrics(spark, action)[1]
        if stage.shuffleReadRecords() >= 2 * 300
    )


def test_kpi_cards_count_loans_in_large_portfolio_with_more_tasks(
    spark, ordinary_folder, tiny_tasks
):
    with tiny_tasks() as tasks:
        assert get_loan_stage_task_counts(
            spark,
            lambda: values(get_named_plans()["kpi_cards"](spark, ordinary_folder)),
        ) == {tasks}


def test_report_counts_loans_in_large_portfolio_with_more_tasks(
    spark, ordinary_folder, tmp_path, tiny_tasks
):
    tables = read_reporting_tables(spark, ordinary_folder)
    meta = ReportMeta(company="Lender", data_range="All months")
    with tiny_tasks() as tasks:
        assert get_loan_stage_task_counts(
            spark, lambda: write_report(tables, str(tmp_path / "report.json"), meta)
        ) == {tasks}


def test_reconciliation_task_buffers_loans_and_postings_once_each(
    spark, ordinary_folder, tiny_tasks
):
    with tiny_tasks() as tasks:
        reconciliation_df = get_named_plans()["collections_reconciliation"](
            spark, ordinary_folder
        )
        assert (
            measure_relative_peak_memory(reconciliation_df, ordinary_folder, tasks)
            < 2.5
        )
