"""Tests for extract diffs, using Python multisets as the reference."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from loangauge.operators import joins
from loangauge.operators.differences import (
    DIFF_COLUMNS,
    apply_diff,
    book_diff,
    get_changed_fields,
    diff_extracts,
)
from tests.awkward import generate_edge_case_tables
from tests.support import loan, loan_table, measure_shuffle_writes, values


@pytest.mark.parametrize(
    ("cells_per_month", "can_broadcast"), [(1, True), (4096, True), (4096, False)]
)
def test_diff_matches_multiset_difference(
    spark, monkeypatch, cells_per_month, can_broadcast
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: can_broadcast)
    rows = generate_edge_case_tables()["loan_portfolio"]
    rng = random.Random(1)
    old, new = (
        loan_table(spark, rng.sample(rows, len(rows) - 9) + rng.choices(rows, k=9))
        for _ in range(2)
    )
    before, after = (Counter(values(extract, *DIFF_COLUMNS)) for extract in (old, new))
    expected = {
        (*row, before[row], after[row]): 1
        for row in before | after
        if before[row] != after[row]
    }
    assert (
        Counter(values(diff_extracts(old, new, cells_per_month=cells_per_month)))
        == expected
    )


def test_diff_detects_changes_missed_by_naive_hash_or_sum(spark):
    changes = [
        ({"geography": None}, {"geography": ""}),
        ({"dpd_bucket": None}, {"dpd_bucket": 0}),
        (
            {"geography": "\N{LATIN SMALL LETTER E WITH ACUTE}"},
            {"geography": "e\N{COMBINING ACUTE ACCENT}"},
        ),
        (
            {"customer_segment": "x", "geography": None},
            {"customer_segment": None, "geography": "x"},
        ),
        ({"emi_amount": 1}, {"emi_amount": 2}),
        ({"emi_amount": 2}, {"emi_amount": 1}),
    ]
    old, new = (
        [loan(n, "2024-01") | change[side] for n, change in enumerate(changes)]
        for side in (0, 1)
    )
    duplicates = [loan(9, "2024-01")]
    diff = diff_extracts(
        loan_table(spark, old + duplicates), loan_table(spark, new + duplicates * 3)
    )
    assert Counter(values(diff, "old_count", "new_count")) == {
        (1, 0): 6,
        (0, 1): 6,
        (1, 3): 1,
    }


def test_diff_avoids_shuffling_unchanged_rows(spark):
    rows = [loan(n, f"2024-0{1 + n % 4}") for n in range(20_000)]
    old = loan_table(spark, rows)
    new = loan_table(spark, rows[:0:-1])
    actual, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: values(diff_extracts(old, new, cells_per_month=16), "loan_id")
    )
    assert actual == [0] and shuffled_rows < 2000


def test_book_diff_cuts_off_old_extract_just_before_latest_month(spark):
    cutoff = datetime(2024, 3, 1)
    rows = [
        *(loan(loan_id, "2024-01") for loan_id in (1, 2, 3)),
        loan(1, "2024-01", 90, loaded_at=cutoff - timedelta(microseconds=1)),
        loan(2, "2024-01", 80, loaded_at=cutoff),
        loan(3, "2024-01", loaded_at=cutoff),
        *[loan(4, "2024-03")] * 2,
    ]
    actual = values(
        book_diff(loan_table(spark, rows)),
        "loan_id",
        "outstanding_amount",
        "old_count",
        "new_count",
    )
    assert sorted(actual) == [(2, 80, 0, 1), (2, 100, 1, 0), (4, 100, 0, 2)]


def test_book_diff_avoids_shuffling_unchanged_rows_when_broadcast_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    recent_rows = [
        loan(1, "2024-01", 90, loaded_at=datetime(2024, 3, 2)),
        loan(2, "2024-03"),
    ]
    loans = loan_table(spark, [loan(n, "2024-01") for n in range(20_000)] + recent_rows)
    columns = "loan_id", "outstanding_amount", "old_count", "new_count"
    actual, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: values(book_diff(loans), *columns)
    )
    assert (
        sorted(actual) == [(1, 90, 0, 1), (1, 100, 1, 0), (2, 100, 0, 1)]
        and shuffled_rows < 200
    )


def count_row_copies(extract):
    return Counter(
        tuple(row) for *row, copies in values(extract) for _ in range(copies)
    )


def test_apply_diff_reproduces_new_extract_and_is_idempotent(spark):
    rows = [*generate_edge_case_tables()["loan_portfolio"], loan(None, "2024-01")]
    rng = random.Random(3)
    old, new = (
        loan_table(spark, rng.sample(rows, len(rows) - 20) + rng.choices(rows, k=20))
        for _ in range(2)
    )
    diff = diff_extracts(old, new)
    patched = apply_diff(old, diff)
    assert (
        count_row_copies(patched)
        == Counter(values(new, *DIFF_COLUMNS))
        == count_row_copies(apply_diff(patched, diff, copies="copies"))
    )


def test_apply_diff_rejects_mismatched_base_extract(spark):
    row = loan(7, "2024-01")
    diff = diff_extracts(loan_table(spark, [row]), loan_table(spark, [row] * 2))
    with pytest.raises(ValueError, match="do not fit loan 7 in 2024-01"):
        apply_diff(loan_table(spark, []), diff).collect()


def test_apply_diff_rejects_conflicting_update(spark):
    old, new, conflicting = (
        loan_table(spark, [loan(7, "2024-01", balance)]) for balance in (100, 90, 80)
    )
    with pytest.raises(ValueError, match="do not fit loan 7 in 2024-01"):
        apply_diff(conflicting, diff_extracts(old, new)).collect()


def test_apply_diff_shuffles_only_affected_loans(spark):
    rows = [loan(n, "2024-01") for n in range(20_000)]
    patched = apply_diff(
        loan_table(spark, rows),
        diff_extracts(loan_table(spark, rows[:1]), loan_table(spark, [])),
    )
    actual, shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: values(patched, "loan_id")
    )
    assert sorted(actual) == list(range(1, 20_000)) and shuffled_rows < 50


def test_changed_fields_are_reported_only_for_one_to_one_updates(spark):
    old = [loan(n, "2024-01") for n in (1, 2, 3, 4)]
    new = [
        loan(1, "2024-01", 99.5, geography=None),
        *[old[1]] * 2,
        loan(4, "2024-01", 1),
        loan(4, "2024-01", 2),
    ]
    changed_fields = get_changed_fields(
        diff_extracts(
            loan_table(spark, old), loan_table(spark, [*new, loan(5, "2024-01")])
        )
    )
    assert sorted(values(changed_fields)) == [
        (1, 2024, 1, "geography", "Metro", None),
        (1, 2024, 1, "outstanding_amount", "100.00", "99.50"),
    ]
