"""Test exact deduplication against the reference SQL, for both heavy-hitter and infrequent keys."""

import random
from collections import defaultdict
from importlib import resources

import duckdb
import pyarrow.parquet as pq
import pytest

from loangauge.llm import queries
from loangauge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.llm.support import (
    arrow_table,
    assert_conflicting_columns_preserved,
    to_multiset,
    with_conflicting_columns,
    uses_python_workers,
    table,
)
from tests.support import assert_same_rows, arrow_to_tuples, values

LONG_TEXT = "x" * 3_000_000
EDGE_CASE_ROWS = [
    *[(1, "Twice")] * 2,
    *[
        (2, None),
        (3, ""),
        (4, " "),
        (5, "École A"),
        (6, "École a"),
        (7, "école a"),
        (None, "TWICE"),
        (None, "alone"),
    ],
    *[(8, LONG_TEXT + "a"), (9, LONG_TEXT + "A"), (10, LONG_TEXT + "b")],
    *((n, "Hot") for n in range(100, 130)),
]


def run_reference_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        statement = (
            resources.files("loangauge.llm") / "sql" / "exact_copies.sql"
        ).read_text()
        return arrow_to_tuples(connection.sql(statement).to_arrow_table())


def test_query_matches_reference_sql(spark, medium_folder):
    result_df = queries.exact_copies(spark, medium_folder)
    assert_same_rows(
        values(result_df),
        run_reference_sql(pq.read_table(f"{medium_folder}/documents.parquet")),
    )
    assert not uses_python_workers(result_df)


@pytest.mark.parametrize(
    "counters", [1, 3, 4096], ids=["none frequent", "one frequent", "all frequent"]
)
def test_edge_case_results_are_independent_of_heavy_hitter_threshold(spark, counters):
    docs = with_conflicting_columns(table(spark, "documents", EDGE_CASE_ROWS))
    assert_same_rows(
        values(find_exact_duplicates(docs, counters)),
        run_reference_sql(arrow_table("documents", EDGE_CASE_ROWS)),
    )
    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert to_multiset(deduplicated_df, "doc_id") == {
        (n,): 1 for n in (1, 3, 4, 6, 7, None, 9, 10, 129)
    }
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_random_text_groups_match_python_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aAéÉ ", k=rng.randrange(5))) for _ in range(2000)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text.encode().lower()].append(doc_id)
    result_df = find_exact_duplicates(
        table(spark, "documents", list(enumerate(texts))), 16
    )
    expected = {
        (doc_id, group[-1], len(group)): 1
        for group in groups.values()
        for doc_id in group
    }
    assert to_multiset(result_df, "doc_id", "keep_id", "group_size") == expected


def test_heavy_hitters_have_no_false_negatives_or_false_positives(spark):
    digests = spark.range(0, 9000, numPartitions=7).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'spread' WHEN id < 900 THEN 'early' ELSE string(id div 2) END AS text_sha256",
    )
    assert sorted(values(find_heavy_hitters(digests, counters=16))) == [
        ("early", 899, 600),
        ("spread", 8997, 3000),
    ]
