"""Named corpus queries, each applying one operator with default settings to a folder of Parquet tables.

The folder must contain whichever of ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` the
query reads. A deterministic subset of the documents is excluded from model training and flagged as ``held_out``
in the result, so that the models can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loangauge.llm.batches import with_small_batches
from loangauge.llm.decontamination import Decontaminator
from loangauge.llm.exact_dedup import find_exact_duplicates
from loangauge.llm.identifiers import PII_PATTERNS
from loangauge.llm.language_id import train_language_model
from loangauge.llm.manifest import build_manifest
from loangauge.llm.mixing import SourceMixer, round_robin_weights
from loangauge.llm.near_duplicates import JaccardJoin
from loangauge.llm.pieces import PieceTokenizer
from loangauge.llm.quality import QualityModel, train_quality_model
from loangauge.llm.sanitisation import ACTIONS, sanitise
from loangauge.llm.site_templates import extract_main_text
from loangauge.llm.toxicity import train_toxicity_model
from loangauge.llm.warc import write_archive
from loangauge.llm.whitening import fit_whitening
from loangauge.session import new_checkpoint_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
MIX_BUDGET = 1.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_default_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model, excluding the held-out labels."""
    return train_quality_model(docs, labels.filter(~_has_held_out_label()))


def build_default_mixer() -> SourceMixer:
    """Build a mixer with round-robin source weights of 5, 2 and 1, capped at two epochs per source."""
    return SourceMixer(round_robin_weights(5, 2, 1), max_epochs=2)


@with_small_batches
def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template boilerplate."""
    texts_df = extract_main_text(read_table(spark, folder, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


@with_small_batches
def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = train_language_model(docs.filter(~is_held_out))
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


@with_small_batches
def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_table(spark, folder, "documents")
    model = train_default_quality_model(docs, read_table(spark, folder, "labels"))
    return _select_predictions(model.score(docs), QUALITY_THRESHOLD)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its PII spans, and all spans to sanitise."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(format_spans(*PII_PATTERNS), 256).alias("base_sha256"),
        format_spans(*PII_PATTERNS, *ACTIONS).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the default mix samples from each document."""
    plan_df = build_default_mixer().plan(
        read_table(spark, folder, "documents"), [MIX_BUDGET]
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


@with_small_batches
def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~_has_held_out_label())
    )
    return _select_predictions(model.score(docs), TOXICITY_THRESHOLD)


@with_small_batches
def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the number of matched items and the item coverage."""
    flagged_df = Decontaminator(read_table(spark, folder, "benchmark")).flag(
        read_table(spark, folder, "documents")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return flagged_df.select(
        "doc_id", "contaminated", n_items, "coverage", "reparameterised"
    )


@with_small_batches
def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return JaccardJoin().classes(read_table(spark, folder, "documents"))


@with_small_batches
def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared checkpoint directory and read back each record's metadata."""
    archive = write_archive(
        read_table(spark, folder, "pages"), new_checkpoint_path(spark, "archive")
    )
    return archive.pages().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


@with_small_batches
def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, each scaled to unit variance."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return (
        fit_whitening(embeddings_df).apply(embeddings_df).select("vec_id", "whitened")
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Merkle root of the corpus and an inclusion proof for each document."""
    return build_manifest(read_table(spark, folder, "documents")).proofs()


@with_small_batches
def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, and hashes of its token ids and decoded text."""
    tokenizer = PieceTokenizer(spark)
    return tokenizer.decode(
        tokenizer.encode(read_table(spark, folder, "documents"))
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _has_held_out_label() -> Column:
    return _is_in_fold(0, of=5)


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
