"""Test manifest merging and diffing against full Merkle trees and multisets built in pure Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loangauge.llm import manifest_versions
from loangauge.llm.manifest import Manifest, build_manifest
from loangauge.llm.manifest_versions import audit, changes, combine, groups
from tests.llm.support import with_conflicting_columns, table
from tests.llm.test_manifest import collect_proofs, reference_proofs
from tests.support import measure_shuffle_writes, values

SMALL_SOURCES = [None, "", "a", "m", "z", "😀"]
OLD_ROWS = [
    (n, f"text {n}", "en", "hot" if n >= 30 else SMALL_SOURCES[n % 6])
    for n in range(1500)
]
# Row 0 is deleted, 1 has null text, 2 changes source, 3 is duplicated, and a new source adds a row with a null ID.
NEW_ROWS = [
    (1, None, "en", ""),
    (2, "text 2", "en", "z"),
    OLD_ROWS[3],
    *OLD_ROWS[3:],
    (None, "new", None, "b"),
]
EXPECTED_CHANGES = [
    (0, None, "removed"),
    (1, "", "altered"),
    (2, "a", "removed"),
    (2, "z", "added"),
    (3, "m", "altered"),
    (None, "b", "added"),
]


@pytest.fixture(scope="module")
def first(spark):
    return build_manifest(table(spark, "documents", OLD_ROWS))


@pytest.mark.usefixtures("many_partitions")
def test_upserting_and_deleting_sources_matches_full_rebuild(
    spark, first, monkeypatch, tmp_path
):
    monkeypatch.setattr(manifest_versions, "GROUPS_PER_STRETCH", 3)
    incoming_rows = [
        (9000 + n, "later", "de", source)
        for n, source in enumerate([None, None, "b", "zz"] * 4)
    ]
    incoming_manifest = build_manifest(table(spark, "documents", incoming_rows))
    combine(
        first.save(str(tmp_path)), incoming_manifest, withdrawn=F.col("group") == "a"
    ).save(str(tmp_path))
    expected_df = table(
        spark,
        "documents",
        [row for row in OLD_ROWS if row[3] not in (None, "a")] + incoming_rows,
    )
    assert collect_proofs(
        Manifest.load(spark, str(tmp_path)).proofs(part_size=200)
    ) == reference_proofs(expected_df.collect())


def test_deleting_all_sources_leaves_no_root(first):
    empty_manifest = combine(first, withdrawn=F.lit(True))
    assert empty_manifest.root() is None and groups(empty_manifest).collect() == []
    assert Counter(values(changes(first, empty_manifest), "change")) == {
        "removed": len(OLD_ROWS)
    }


def test_combine_rejects_mismatched_arity(first):
    with pytest.raises(ValueError, match="one arity"):
        combine(
            first,
            Manifest(first.leaves, first.nodes.withMetadata("digest", {"arity": 2})),
        )


def test_diff_compares_only_changed_sources(spark, first):
    new_manifest = build_manifest(table(spark, "documents", NEW_ROWS))
    actual, shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: values(changes(first, new_manifest))
    )
    assert (
        Counter(actual) == Counter(EXPECTED_CHANGES)
        and shuffle_records < len(OLD_ROWS) / 4
    )
    assert changes(first, first).collect() == []


def test_audit_detects_changes_including_missing_and_duplicate_rows(spark, first):
    assert Counter(
        values(
            audit(first, with_conflicting_columns(table(spark, "documents", NEW_ROWS)))
        )
    ) == Counter(EXPECTED_CHANGES)
    assert audit(first, table(spark, "documents", OLD_ROWS[::-1])).collect() == []
