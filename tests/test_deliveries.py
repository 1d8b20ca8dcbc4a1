"""Test loan book merges and incremental KPI refreshes with late, duplicate and interrupted deliveries."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from loangauge.jobs import deliveries
from loangauge.operators import spreading
from loangauge.sources import stored
from tests.support import loan, loan_table, measure_shuffle_writes, values

FIRST_DELIVERY = [
    loan(1, "2024-01", 100),
    loan(2, "2024-01", 200),
    loan(1, "2024-02", 90),
]
SECOND_DELIVERY = [
    loan(1, "2024-01", 50, loaded_at=datetime(2024, 4, 1)),
    loan(1, "2024-01", None, "NPA", loaded_at=datetime(2024, 4, 2)),
    loan(1, "2024-03", 80, loaded_at=datetime(2024, 4, 2)),
]
EXPECTED_BOOK = {(1, 1, None), (2, 1, 200), (1, 2, 90), (1, 3, 80)}
EXPECTED_KPIS = {(1, 2, 2.0), (2, 1, 0.9), (3, 1, 0.8)}


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@pytest.fixture
def first(spark):
    return loan_table(spark, FIRST_DELIVERY)


@pytest.fixture
def second(spark):
    return loan_table(spark, SECOND_DELIVERY)


def collect_balances(df):
    balances = values(df, "loan_id", "month", "outstanding_amount")
    assert len(balances) == len(set(balances))
    return set(balances)


def list_february_files(path):
    return sorted(Path(path, "year=2024", "month=2").iterdir())


def test_backlog_is_split_by_load_quarter(first, second):
    with deliveries.quarterly_deliveries(second.union(first)) as batches:
        assert [(quarter, df.count()) for quarter, df in batches.items()] == [
            ("2024-Q1", 3),
            ("2024-Q2", 3),
        ]


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path, first, second):
    book = deliveries.get_loan_book_table(spark, str(tmp_path))
    book.merge(first)
    february_files = sorted(tmp_path.glob("slots/*/year=2024/month=2/*"))
    book.merge(second)
    book.merge(second.limit(0))
    assert collect_balances(book.read()) == EXPECTED_BOOK
    assert (
        february_files
        and sorted(tmp_path.glob("slots/*/year=2024/month=2/*")) == february_files
    )


def test_merge_writes_each_row_once_and_preserves_reader_snapshot(
    spark, tmp_path, first, second
):
    book = deliveries.get_loan_book_table(spark, str(tmp_path))
    book.merge(first)
    existing_files = set(tmp_path.rglob("*.parquet"))
    snapshot_df = book.read()
    book.merge(second)
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
        ).count()
        == 3
    )
    assert collect_balances(snapshot_df) == collect_balances(first)


def test_merge_into_large_book_shuffles_only_affected_rows(
    spark, tmp_path, monkeypatch, first, second
):
    monkeypatch.setattr(spreading, "BYTES_PER_TASK", 1)
    book = deliveries.get_loan_book_table(spark, str(tmp_path))
    unaffected_ids = range(10, 5000)
    book.merge(
        first.union(
            loan_table(spark, [loan(loan_id, "2024-01") for loan_id in unaffected_ids])
        )
    )
    int_key_df = second.withColumn("loan_id", second.loan_id.cast("int"))
    for delivery_df in (int_key_df, first, second, second.limit(0)):
        _, shuffle_records, _ = measure_shuffle_writes(
            spark, partial(book.merge, delivery_df)
        )
        assert (
            collect_balances(book.read())
            == EXPECTED_BOOK | {(loan_id, 1, 100) for loan_id in unaffected_ids}
            and shuffle_records < 100
        )


def test_merge_is_idempotent_and_order_independent(spark, tmp_path, first, second):
    book = deliveries.get_loan_book_table(spark, str(tmp_path))
    for delivery_df in (second, first, second, first):
        book.merge(delivery_df)
    assert collect_balances(book.read()) == EXPECTED_BOOK


def test_interrupted_merge_leaves_table_unchanged(
    spark, tmp_path, monkeypatch, first, second
):
    book = deliveries.get_loan_book_table(spark, str(tmp_path))
    replace_partitions = stored.replace_partitions
    book.merge(first)

    def crash_after_partial_write(df, *args):
        replace_partitions(df.filter("loan_id = 1 AND month = 1"), *args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(stored, "replace_partitions", crash_after_partial_write)
        book.merge(second)
    assert collect_balances(book.read()) == collect_balances(first)

    deliveries.get_loan_book_table(spark, str(tmp_path)).merge(second)
    assert collect_balances(book.read()) == EXPECTED_BOOK


def test_refresh_skips_completed_batch_and_resumes_interrupted_batch(
    spark, tmp_path, monkeypatch, first, second
):
    kpis = deliveries.IncrementalKpiTable(spark, str(tmp_path))
    assert kpis.refresh("first", first)
    february_files = list_february_files(tmp_path / "figures")

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(deliveries, "replace_partitions", simulate_crash)
        kpis.refresh("second", second)

    resumed_kpis = deliveries.IncrementalKpiTable(spark, str(tmp_path))
    assert [
        resumed_kpis.refresh("first", first),
        resumed_kpis.refresh("second", second),
    ] == [False, True]
    assert sorted(
        values(resumed_kpis.read(), "month", "live_loans", "aum_crores")
    ) == sorted(EXPECTED_KPIS)
    assert list_february_files(tmp_path / "figures") == february_files


def test_refresh_lists_only_files_in_affected_partitions(
    spark, tmp_path, monkeypatch, first, second
):
    kpis = deliveries.IncrementalKpiTable(spark, str(tmp_path))
    current_book = deliveries.current_book
    listed_partitions = set()
    kpis.refresh("first", first)

    def record_input_partitions(df):
        listed_partitions.update(
            (Path(file).parts[-4], Path(file).parts[-2]) for file in df.inputFiles()
        )
        return current_book(df)

    monkeypatch.setattr(deliveries, "current_book", record_input_partitions)
    assert kpis.refresh("second", second) and kpis.refresh("empty", second.limit(0))
    assert listed_partitions == {
        ("batch=first", "month=1"),
        ("batch=second", "month=1"),
        ("batch=second", "month=3"),
    }
    assert sorted(values(kpis.read(), "month", "live_loans", "aum_crores")) == sorted(
        EXPECTED_KPIS
    )
