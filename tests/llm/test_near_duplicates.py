"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from loangauge.llm import queries
from loangauge.llm.chosen_paths import ChosenPaths
from loangauge.llm.components import connected_components
from loangauge.llm.near_duplicates import JaccardJoin
from loangauge.llm.shingles import compute_minhash_sketches
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    to_multiset,
    with_conflicting_columns,
    make_documents_df,
    prose,
    table,
)
from tests.support import measure_shuffle_writes, values


def brute_force_clusters(texts, threshold=0.8):
    """Return a multiset of (document ID, cluster ID, degree) for each text, using all-pairs Jaccard similarity."""
    token_lists = [text.lower().split() for text in texts]
    shingles = [
        set(map(hash, zip(*(words[offset:] for offset in range(5))))) or {tuple(words)}
        for words in token_lists
    ]
    cluster_ids = np.arange(len(texts))
    degrees = Counter()
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold:
            degrees.update([i, j])
            cluster_ids[cluster_ids == max(cluster_ids[[i, j]])] = min(
                cluster_ids[[i, j]]
            )
    return {(n, cluster_ids[n], degrees[n]): 1 for n in range(len(texts))}


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_brute_force(spark, medium_folder):
    texts = values(
        queries.read_table(spark, medium_folder, "documents").orderBy("doc_id"), "text"
    )
    assert to_multiset(
        queries.near_copies(spark, medium_folder)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_oversized_buckets_are_split_or_tiled_without_duplicate_edges(spark, threshold):
    """Cover a dense cluster, a sparse group sharing a passage, a chain, and many exact duplicates of one document."""
    dense = [
        apply_random_edits(prose(1, 150), seed, 1 + seed % 3) for seed in range(60)
    ]
    sparse = [
        f"{prose(2, 60)} {apply_random_edits(prose(100 + seed // 2, 50), seed, 1)}"
        for seed in range(160)
    ]
    chain = [
        " ".join(prose(3, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts = [*dense, *sparse, *chain, *dense[:1] * 100]
    result_df = JaccardJoin(threshold, recall=0.999, bucket_size=8).classes(
        make_documents_df(spark, texts)
    )
    assert to_multiset(result_df) == brute_force_clusters(texts, threshold)


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    variants = [
        apply_random_edits(prose(1, 300), seed, 1 + seed % 9) for seed in range(150)
    ]
    texts = [*variants, *variants[:20]]
    join = JaccardJoin(recall=0.999, bucket_size=8)
    expected = brute_force_clusters(texts)
    assert to_multiset(join.classes(make_documents_df(spark, texts))) == expected
    assert to_multiset(
        join.keep_one_per_class(make_documents_df(spark, texts)), "doc_id"
    ) == {(min_id,): 1 for _, min_id, _ in expected}


def test_dense_cluster_shuffle_size_scales_linearly(spark):
    def measure_shuffle_bytes(size):
        docs = make_documents_df(
            spark, [apply_random_edits(prose(1, 150), seed, 1) for seed in range(size)]
        )
        actual, _, shuffle_bytes = measure_shuffle_writes(
            spark,
            lambda: to_multiset(JaccardJoin().classes(docs), "class_id", "n_links"),
        )
        assert actual == {(0, size - 1): size}
        return shuffle_bytes

    assert measure_shuffle_bytes(6000) < 5 * measure_shuffle_bytes(1500)


def test_oversized_bucket_does_not_reshuffle_unrelated_texts(spark):
    def measure_shuffle_bytes(texts):
        return measure_shuffle_writes(
            spark,
            lambda: JaccardJoin(bucket_size=8)
            .classes(make_documents_df(spark, texts))
            .collect(),
        )[2]

    pairs = [
        apply_random_edits(prose(100 + seed // 2, 20_000), seed, 1)
        for seed in range(40)
    ]
    dense_cluster = [apply_random_edits(prose(1, 150), seed, 1) for seed in range(20)]
    assert measure_shuffle_bytes(
        [*pairs, *dense_cluster]
    ) < 1.2 * measure_shuffle_bytes(pairs)


@pytest.mark.parametrize("recall", [0.6, 0.99])
def test_reaches_target_recall_at_similarity_threshold(recall):
    rng = np.random.default_rng(0)
    paths = ChosenPaths(0.8)

    def random_pair_collides():
        shingles = rng.integers(2**63, size=100).astype(np.uint64)
        sketches, shared_paths = (
            compute_minhash_sketches([shingles[:90], shingles[10:]]),
            shingles[: paths.runs_for(recall)],
        )
        for _ in range(4):
            shared_paths = np.intersect1d(
                *(
                    paths.extend(shared_paths, np.full(len(shared_paths), i), sketches)[
                        0
                    ]
                    for i in (0, 1)
                )
            )
        return len(shared_paths) > 0

    assert (
        recall - 0.02
        <= np.mean([random_pair_collides() for _ in range(500)])
        <= recall + 0.3
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    words = prose(2, 13).split()
    boundary_rows = [
        (7, " ".join(words[:9])),
        (8, " ".join(words[:8])),
        (9, " ".join(words[:7])),
    ]
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, "A b"),
        (3, "A b"),
        (4, "a  B"),
        (3, "a"),
        *boundary_rows,
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            [
                *rows,
                (6, long_text),
                (5, apply_random_edits(long_text, 0, 9)),
                (None, "no id"),
            ],
        )
    )
    assert to_multiset(JaccardJoin().classes(docs)) == Counter(
        [
            (None, 1, 2),
            (1, 1, 2),
            (2, 1, 2),
            (3, 3, 2),
            (3, 3, 2),
            (4, 3, 2),
            (3, 3, 0),
            (None, None, 0),
        ]
        + [(7, 7, 1), (8, 7, 1), (9, 9, 0), (5, 5, 1), (6, 5, 1)]
    )
    deduplicated_rows = JaccardJoin().keep_one_per_class(docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, 3, 3, 7, 9, 5, None]
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_long_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (5000, 5000),
    ]
    roots = connected_components(
        spark.createDataFrame(edges * 2, "node long, other long")
    )
    assert to_multiset(roots) == Counter(
        [(n, 0) for n in range(1, 300)]
        + [(n, 1000) for n in [*range(1001, 1500), 2000]]
    )
