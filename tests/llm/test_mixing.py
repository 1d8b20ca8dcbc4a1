"""Test source mixing against reference implementations using iterative budget reallocation and per-source sorting."""

import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loangauge.llm import mixing, queries
from loangauge.llm.mixing import SourceMixer, round_robin_weights, weights_by_source
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    uses_python_workers,
    table,
)
from tests.support import values


def reference_allocation(sizes, weights, budget, max_epochs=2):
    capped = {}
    while True:
        remaining_budget, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_default_mix_matches_reference_allocation(spark, medium_folder):
    docs = queries.read_table(spark, medium_folder, "documents").collect()
    word_counts = {
        doc.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", doc.text)) for doc in docs
    }
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += word_counts[doc.doc_id]
    targets = reference_allocation(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}, 1.5
    )

    result_df = queries.source_mix(spark, medium_folder)
    plan = result_df.toPandas()
    assert dict(
        zip(plan.doc_id, plan["size"])
    ) == word_counts and not uses_python_workers(result_df)
    assert (plan.taken / plan["size"]).isin([0, 1, 2]).all()
    for source, group in plan.groupby("source"):
        assert set(group.source_size) == {sizes[source]} and list(
            set(group.target)
        ) == [pytest.approx(targets[source])]
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2 + 1


@pytest.mark.usefixtures("many_partitions")
def test_threshold_sampling_matches_sorting_and_is_monotonic_in_budget(
    spark, monkeypatch
):
    # Four buckets per level exercise every refinement level and leave tied ranks.
    monkeypatch.setattr(mixing, "BUCKET_BITS", 2)
    monkeypatch.setattr(mixing, "RANK_BITS", 8)
    docs = table(
        spark,
        "documents",
        [(n, "w " * (n % 17), None, "abb"[n % 3]) for n in range(900)],
    )
    ranks = dict(
        values(
            docs.select(
                "doc_id",
                F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 56),
            )
        )
    )
    budgets = [0.0, 0.21, 0.6, 1.3, 5.0]
    plan = SourceMixer(F.lit(1)).plan(docs.repartition(5), budgets).toPandas()
    for _, group in plan.assign(rank=plan.doc_id.map(ranks)).groupby(
        ["source", "budget"]
    ):
        cumulative_sizes = list(
            accumulate(list(group.groupby("rank")["size"].sum()) * 2, initial=0)
        )
        assert group.taken.sum() == min(
            cumulative_sizes, key=lambda size: abs(size - round(group.target.iloc[0]))
        )
        assert group.sort_values("rank").copies.is_monotonic_decreasing
    by_budget = plan.pivot(index="budget", columns="doc_id", values="taken")
    assert list(by_budget.index) == budgets and (by_budget.diff().dropna() >= 0).all(
        axis=None
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, "empty"),
        (1, "", None, "empty"),
        (2, "a\xa0b\tc", None, "Z"),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            [*rows, (3, "w " * 10**6, None, "é"), *[(4, "twice")] * 2],
        )
    )
    plan = SourceMixer(round_robin_weights(5, 2, 1)).plan(docs, [1.0])
    assert Counter(
        values(plan, "doc_id", "size", "source_size", "target", "taken")
    ) == {
        (None, 0, 0, 0, 0): 1,
        (1, 0, 0, 0, 0): 1,
        (2, 2, 2, 4, 4): 1,
        (3, 10**6, 10**6, 10**6 - 4, 10**6): 1,
        (4, 1, 2, 4, 2): 2,
    }


def test_mix_upsamples_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (n, "one two", None, ["books", "web", "web", None][n % 4]) for n in range(40)
    ]
    mixed_df = SourceMixer(weights_by_source({"books": 5, "web": 1}), max_epochs=3).mix(
        with_conflicting_columns(table(spark, "documents", rows)), 1
    )
    actual = mixed_df.collect()
    epochs_by_source = defaultdict(list)
    for row in actual:
        epochs_by_source[row.source].append(row.epoch)
    assert {source: sorted(epochs) for source, epochs in epochs_by_source.items()} == {
        "books": sorted([1, 2, 3] * 10),
        "web": [1] * 10,
    }
    assert_conflicting_columns_preserved(actual)
