"""Test the pipeline stages in sequence on synthetic documents, and every query on empty tables."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from loangauge.llm import queries
from loangauge.llm.__main__ import main
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    prose,
    write_folder,
)
from tests.support import values

EXPECTED_SCHEMAS = {
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.benchmark_leaks: (
        "doc_id bigint, contaminated boolean, n_items bigint, coverage double, reparameterised boolean"
    ),
    queries.near_copies: "doc_id bigint, class_id bigint, n_links bigint",
    queries.archived_pages: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    queries.whitened_embeddings: "vec_id bigint, whitened array<double>",
    queries.piece_encodings: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    corpus_pipeline.run: "doc_id bigint, text string, lang string, source string, n_chars bigint, epoch int",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_folder(tmp_path))
    assert (
        result_df.collect() == []
        and ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_item = prose(900, 30)
    texts = {
        n: prose(n, 150) if n < 60 else "!! ".join(prose(n, 150).upper().split())
        for n in range(80)
    }
    texts |= {
        80: texts[1].capitalize(),
        81: f"{texts[2]} and more",
        82: f"{prose(82, 100)} {benchmark_item}",
    }
    rows = [(n, text, None, "ab"[n % 2]) for n, text in texts.items()]
    labels = [(n, int(n < 60)) for n in range(80)]
    folder = write_folder(
        tmp_path,
        documents=[*rows, rows[3]],
        labels=labels,
        benchmark=[(0, benchmark_item)],
    )

    docs_df = with_conflicting_columns(queries.read_table(spark, folder, "documents"))
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        removed_ids[name] = sorted(
            (
                Counter(values(docs_df, "doc_id"))
                - Counter(values(output_df, "doc_id"))
            ).elements()
        )
        assert output_df.columns == docs_df.columns
        docs_df = output_df
    assert removed_ids == {
        "quality": [*range(60, 80)],
        "exact_dedup": [1, 3],
        "near_dedup": [81],
        "decontamination": [82],
    }

    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, folder).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 62, "b": 28}
    assert_conflicting_columns_preserved(mixed_rows)


def test_pipeline_handles_null_empty_and_very_long_texts(spark, tmp_path):
    long_text = prose(1, 200_000)
    rows = [
        (None, None, None, None),
        (1, "", None, None),
        (2, long_text, None, None),
        (None, long_text, "xx", "a"),
    ]
    mixed_df = corpus_pipeline.run(
        spark, write_folder(tmp_path, documents=rows, labels=[(None, None, None)])
    )
    stages_dir = Path(urlparse(mixed_df.inputFiles()[0]).path).parents[1]
    stage_id_counts = [
        Counter(values(spark.read.parquet(str(stages_dir / name)), "doc_id"))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert stage_id_counts[:-1] == [{None: 2, 1: 1, 2: 1}, *[{1: 1, 2: 1}] * 3]
    assert sorted(values(mixed_df, "doc_id", "text", "epoch")) == [
        (1, "", 1),
        (1, "", 2),
        (2, long_text, 1),
    ]


def test_cli_writes_query_result(spark, small_folder, tmp_path):
    main(["exact_copies", "--input", small_folder, "--output", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == queries.read_table(spark, small_folder, "documents").count()
    )
