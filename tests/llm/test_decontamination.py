"""Test detection of injected benchmark items, verbatim and with substituted values. The questions are synthetic."""

import random
import re

import numpy as np
import pytest

from loangauge.llm import queries
from loangauge.llm.decontamination import Decontaminator
from loangauge.llm.question_templates import whole_readings, extract_windows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    to_multiset,
    with_conflicting_columns,
    make_documents_df,
    prose,
    table,
)
from tests.support import measure_shuffle_writes, values

QUESTION_TEMPLATE = "{} walks {} {} to the mill and {} walks {} {} more. If {} rests after {} {}, how far is {} from the mill?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ann", 12, "miles", "Bob", 3, "miles", "Ann", 12, "miles", "Bob"
)
PASSAGE = prose(0, 40)

# Document text -> (expected benchmark item IDs, whether their values were substituted).
CASES = {
    BENCHMARK_ITEM: ([1], False),
    BENCHMARK_ITEM.upper().replace(" ", " |\n"): ([1], False),
    QUESTION_TEMPLATE.format(
        "Mary Lou",
        "1,250.5",
        "km",
        "Raj",
        "seven",
        "km",
        "Mary Lou",
        "1,250.5",
        "km",
        "Raj",
    ): ([1], True),
    QUESTION_TEMPLATE.format(
        "Ann", 1, "km", "Bob", 2, "feet", "Cy", 3, "yards", "Di"
    ): ([], False),
    QUESTION_TEMPLATE.format("Al", 5, "km", "Al", 5, "km", "Al", 5, "km", "Al"): (
        [],
        False,
    ),
    "Ann walks 12 miles to the mill and sings.": ([], False),
    " ".join(PASSAGE.split()[20:33]): ([2], False),
    " ".join(PASSAGE.split()[20:32]): ([], False),
    " ".join(word for i, word in enumerate(PASSAGE.split()) if i % 10): ([2], False),
    f"{PASSAGE} and {BENCHMARK_ITEM}": ([1, 2], False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, "benchmark", [(1, BENCHMARK_ITEM), (2, PASSAGE)])


@pytest.mark.parametrize(
    "filter_bits", [6, 26], ids=["saturated filter", "sparse filter"]
)
def test_flags_items_with_consistent_slot_values(spark, benchmark, filter_bits):
    docs = make_documents_df(
        spark,
        [
            f"{prose(n + 1, 50)} {text} {prose(n + 50, 50)}"
            for n, text in enumerate(CASES)
        ],
    )
    flagged_rows = (
        Decontaminator(benchmark, filter_bits=filter_bits)
        .flag(docs)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.reparameterised) for row in flagged_rows] == list(
        CASES.values()
    )
    assert [row.coverage for row in flagged_rows if row.contaminated] == [
        1,
        1,
        1,
        13 / 40,
        36 / 40,
        1,
    ]


def test_handles_edge_case_rows(spark):
    items = with_conflicting_columns(
        table(
            spark,
            "benchmark",
            [
                (None, PASSAGE),
                (1, None),
                (2, ""),
                (3, "yes"),
                *[(4, BENCHMARK_ITEM)] * 2,
            ],
        )
    )
    contaminated_rows = [
        (5, f"{prose(1, 200_000)} {PASSAGE}"),
        (None, BENCHMARK_ITEM),
        (6, f"{BENCHMARK_ITEM} " * 300),
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            [
                (None, None),
                (1, ""),
                *[(7, "yes sir")] * 2,
                (8, "Yes!"),
                *contaminated_rows,
            ],
        )
    )
    clean_df = Decontaminator(items).keep_clean(docs)
    assert to_multiset(clean_df, "doc_id", "text") == {
        (None, None): 1,
        (1, ""): 1,
        (7, "yes sir"): 2,
    }
    assert clean_df.columns == docs.columns
    assert_conflicting_columns_preserved(clean_df.collect())


def test_split_short_item_matches_only_within_max_gap(spark):
    first_half, second_half = prose(1, 7), prose(2, 7)
    docs = make_documents_df(
        spark, [f"{first_half} {prose(3, gap)} {second_half}" for gap in (100, 101)]
    )
    flagged_df = Decontaminator(
        table(spark, "benchmark", [(1, f"{first_half} {second_half}")])
    ).flag(docs)
    assert values(flagged_df.orderBy("doc_id"), "contaminated") == [True, False]


def get_matched_item_ids(spark, items, texts):
    flagged_df = Decontaminator(table(spark, "benchmark", list(enumerate(items)))).flag(
        make_documents_df(spark, texts)
    )
    return [
        row.item_ids for row in sorted(flagged_df.collect(), key=lambda row: row.doc_id)
    ]


def test_matches_short_items_and_scripts_without_spaces(spark):
    items = [
        "Who wrote Tides and Lanterns?",
        "小明有三个苹果，他又买了五个，现在一共有几个苹果？",
        "Define entropy.",
    ]
    cases = {
        f"{prose(1, 30)} who wrote tides and lanterns {prose(2, 30)}": [0],
        "Who wrote Salt and Iron?": [],
        f"今天的题目是{items[1]}请回答": [1],
        "小明喜欢苹果": [],
        "define ENTROPY": [2],
        "We define entropy as follows.": [],
    }
    assert get_matched_item_ids(spark, items, cases) == list(cases.values())


def test_matches_full_items_without_a_scan_per_length():
    items = [prose(length, length) for length in range(4, 60)]
    lookup_counts = []
    fingerprints = [pair[0] for pair in whole_readings(items).to_pylist()]
    item_hashes = [
        fingerprint[name]
        for fingerprint in fingerprints
        for name in ("hash", "opening")
    ]

    def is_candidate(hashes):
        lookup_counts.append(len(hashes))
        return np.isin(hashes.view(np.int64), item_hashes)

    text = " ".join([prose(0, 5000), *items])
    matched_hashes = {
        window["hash"]
        for window in extract_windows([text], 6, is_candidate, range(4, 60))[0].as_py()
    }
    assert matched_hashes >= {
        fingerprint["hash"] for fingerprint in fingerprints
    } and sum(lookup_counts) < 5 * len(text.split())


def test_shared_instruction_is_not_flagged_or_joined_to_items(spark):
    instruction = prose(0, 16)
    items = [
        *(f"{instruction} {prose(n + 1, 10)}" for n in range(300)),
        f"{instruction} why",
    ]
    texts = [
        items[7],
        prose(9, 10),
        items[300],
        *(f"{prose(n + 999, 20)} {instruction}" for n in range(100)),
    ]
    actual, shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: get_matched_item_ids(spark, items, texts)
    )
    _, baseline_shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: get_matched_item_ids(spark, items, texts[:3])
    )
    assert (
        actual == [[7], [8], [300], *[[]] * 100]
        and shuffle_records - baseline_shuffle_records < 1000
    )


def test_distinguishes_items_sharing_a_template_by_literal_values(spark):
    items = [
        QUESTION_TEMPLATE.format(
            "Ann", n, "km", "Bob", 999 - n, "km", "Ann", n, "km", "Bob"
        )
        for n in range(200)
    ]
    assert get_matched_item_ids(
        spark, items, [items[77], BENCHMARK_ITEM, "how far is Bob from the mill?"]
    ) == [[77], [0], []]


def test_template_matches_iff_values_map_one_to_one(spark):
    rng = random.Random(0)
    template = (
        "start with {} and add {} then take {} away, multiply by {} and divide by {}"
    )
    original = (1, 2, 1, 3, 2)
    substitutions = [rng.choices([7, 8, 9], k=5) for _ in range(400)]
    decontaminator = Decontaminator(
        table(spark, "benchmark", [(0, template.format(*original))]), min_consistency=1
    )
    flagged_df = decontaminator.flag(
        make_documents_df(
            spark, [template.format(*numbers) for numbers in substitutions]
        )
    )
    expected = [
        n
        for n, numbers in enumerate(substitutions)
        if len(set(zip(original, numbers))) == len(set(numbers)) == 3
    ]
    assert (
        expected
        and sorted(values(flagged_df.filter("contaminated"), "doc_id")) == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = Decontaminator(table(spark, "benchmark", [])).flag(
        make_documents_df(spark, [BENCHMARK_ITEM])
    )
    assert values(flagged_df, "contaminated") == [False]


def test_query_matches_brute_force_search(spark, medium_folder):
    def read_normalised_texts(table_name):
        rows = queries.read_table(spark, medium_folder, table_name).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"\w+", row.text.lower()), ""])
            for row in rows
        }

    items = read_normalised_texts("benchmark").values()
    match_counts = {
        doc_id: sum(item in text for item in items)
        for doc_id, text in read_normalised_texts("documents").items()
    }
    actual = to_multiset(
        queries.benchmark_leaks(spark, medium_folder),
        "doc_id",
        "contaminated",
        "n_items",
    )
    assert any(match_counts.values()) and actual == {
        (doc_id, count > 0, count): 1 for doc_id, count in match_counts.items()
    }
