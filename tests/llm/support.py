"""Helpers for building small test corpora. All texts, names and addresses are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key id salt _salt position hash root size rank budget copies features prediction probability label found "
    "host template spans edits coverage keep_id group_size text_sha256 payload original count a.b "
    "vector length group digest tree index width part"
).split()


def arrow_table(name, rows):
    """Build an Arrow table from tuples using the named schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows)).coalesce(3)


def make_documents_df(spark, texts):
    return table(spark, "documents", list(enumerate(texts)))


def write_folder(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def with_conflicting_columns(df):
    """Add columns named like the operators' intermediate columns, using a non-comparable map type."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.create_map(F.lit("mine"), F.lit(1)))
    )


def assert_conflicting_columns_preserved(rows, but=()):
    assert all(
        row[name] == {"mine": 1}
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in but
    )


def prose(seed, words, syllables="ba ko mi tu le ra so ne di fa gu po"):
    """Generate text from synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(words)
    )


def to_multiset(df, *columns):
    """Collect rows into a Counter of tuples, so comparisons ignore order but respect duplicates."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def uses_python_workers(df):
    return (
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
        is not None
    )
