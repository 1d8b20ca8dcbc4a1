"""Build a training mix from raw documents: quality filtering, exact and near deduplication, decontamination, mixing.

Each stage takes a SparkSession, the previous stage's output, and the directory of the input tables.
Every stage but the last returns a subset of its input rows, preserving any extra columns. Null text is
treated as an empty string, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from loangauge.llm.batches import with_small_batches
from loangauge.llm.decontamination import Decontaminator
from loangauge.llm.exact_dedup import drop_exact_duplicates
from loangauge.llm.near_duplicates import JaccardJoin
from loangauge.llm.queries import (
    MIX_BUDGET,
    QUALITY_THRESHOLD,
    read_table,
    build_default_mixer,
    train_default_quality_model,
)
from loangauge.session import new_checkpoint_path


@with_small_batches
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the ``labels`` table.

    All documents are kept if there are no labels. Null or empty text has no signal and scores like a typical labelled text.
    """
    return train_default_quality_model(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs, QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


@with_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Identical rows collapse to one."""
    return JaccardJoin().keep_one_per_class(docs)


@with_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. All are kept if the table is empty."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).keep_clean(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row each time the mix samples a document, numbered by ``epoch``. Null counts as a separate source."""
    return build_default_mixer().mix(docs, MIX_BUDGET)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared checkpoint directory."""
    checkpoint_path = new_checkpoint_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_path}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{checkpoint_path}/{name}")
    return docs
