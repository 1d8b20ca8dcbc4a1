"""Test that results are unaffected by broadcast limits or executor loss, and that hot keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from loangauge.llm import frames, queries
from loangauge.llm.frames import (
    prefilter_by_keys,
    sparse_lookup_join,
    with_group_aggregates,
)
from loangauge.llm.near_duplicates import JaccardJoin
from loangauge.operators import joins
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    to_multiset,
    with_conflicting_columns,
    make_documents_df,
    prose,
    write_folder,
)
from tests.support import values


@pytest.fixture(scope="module")
def lopsided_folder(tmp_path_factory):
    """Write skewed synthetic tables in which one text, source, host and page each account for a third of the rows."""
    benchmark_item = prose(0, 20)
    hot_text = f"{prose(1, 80)} {benchmark_item} ask Zyxquist zq@mail.example"
    other_texts = [
        f"{prose(n, 60)} Zyxquist" + " zq@mail.example" * (n % 9 > 0)
        for n in range(2, 100)
    ]
    texts = [*[hot_text] * 50, f"{hot_text} now", f"so {hot_text}", *other_texts]
    sources = ["hot" if n % 3 == 0 else f"site{n % 7}" for n in range(len(texts))]
    return write_folder(
        tmp_path_factory.mktemp("lopsided"),
        documents=[
            (n, text, None, source)
            for n, (text, source) in enumerate(zip(texts, sources))
        ],
        pages=[
            (n, f"//{source}/", f"<p>Hello<p>{text}")
            for n, (text, source) in enumerate(zip(texts, sources))
        ],
        benchmark=[(0, benchmark_item)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "main_texts",
        "personal_data",
        "source_mix",
        "benchmark_leaks",
        "near_copies",
        "archived_pages",
    ],
)
def test_results_are_unchanged_above_broadcast_limit_and_after_executor_loss(
    spark, lopsided_folder, monkeypatch, name
):
    expected = to_multiset(getattr(queries, name)(spark, lopsided_folder))
    monkeypatch.setattr(
        joins, "_size_in_bytes", lambda df: joins.BROADCAST_LIMIT_BYTES + 1
    )
    result_df = getattr(queries, name)(spark, lopsided_folder)
    rows = result_df.collect()
    assert len(rows) == 150 and set(map(tuple, rows)) == set(expected)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(result_df.collect()) == set(rows)


@pytest.mark.usefixtures("many_partitions")
def test_group_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = with_group_aggregates(
            skewed_df, "key", "id", F.count("*").alias("size")
        )
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum("size").alias("sizes")
        )
        row_counts, size_sums = zip(*values(partition_stats_df, "rows", "sizes"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(row_counts) < 6000 and sum(size_sums) == 10_000**2 + 20_000


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter_by_keys(spark.range(300_000), spark.range(100_000), "id")
    assert (
        filtered_df.filter("id < 100000").count()
        == 100_000
        < filtered_df.count()
        < 101_000
    )


@pytest.mark.parametrize(
    ("most_keys", "most_moved"), [(frames.MOST_SIEVED_KEYS, 210), (0, 20_000)]
)
def test_sparse_lookup_join_limits_shuffled_rows_above_broadcast_limit(
    spark, monkeypatch, most_keys, most_moved
):
    monkeypatch.setattr(frames, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(frames, "MOST_SIEVED_KEYS", most_keys)
    shuffled_row_counts = []

    def salted_join_spy(left_df, right_df, on):
        shuffled_row_counts.append(left_df.count())
        return joins.salted_join(left_df, right_df, on)

    monkeypatch.setattr(frames, "salted_join", salted_join_spy)
    df = spark.range(20_000).selectExpr("id", "nullif(id % 10000, 0) AS key")
    lookup_df = spark.range(0, 10_000, 100).selectExpr(
        "nullif(id, 0) AS key", "id + 1 AS value"
    )
    expected = {(n, n % 10_000 + 1 if n % 100 == 0 else None): 1 for n in range(20_000)}
    assert (
        to_multiset(sparse_lookup_join(df, lookup_df, "key"), "id", "value") == expected
    )
    assert 200 <= sum(shuffled_row_counts) <= most_moved


def test_removes_near_duplicates_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "fits_broadcast", lambda df: False)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [prose(1, 90), f"{prose(1, 90)} too", prose(2, 90), None, ""]
        )
    )
    deduplicated_rows = JaccardJoin().keep_one_per_class(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [0, 2, 3]
    assert_conflicting_columns_preserved(deduplicated_rows)
