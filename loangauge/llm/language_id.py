"""Language identification with a bidirectional recurrent network over the bytes of a text.

Each text is split into fixed-length windows so that hundreds of them can be processed in one batch, and the
hidden state is carried between windows in both directions. The network classifies every byte, and a document's
probabilities are the mean over all of its letter bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.llm import gru
from loangauge.llm.batches import to_list_array, map_texts
from loangauge.llm.frames import pack_row, to_valid_text, unpack_row
from loangauge.operators.joins import lookup_join
from loangauge.session import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 512
WINDOW_BATCH_SIZE = 768

# Backpropagation is truncated to segments of this length. The driver holds one partition of segments at a time.
SEGMENT_BYTES = 64
SEGMENTS_PER_STEP = 128
STRETCHES_PER_PART = 50_000

# Pads the last window of a text. This byte never occurs in UTF-8.
PAD_BYTE = 0xFF
# Mask of the byte values that can be part of a letter in lowercased text.
IS_LETTER = np.array(
    [
        bytes([byte]).islower() or 0x80 <= byte < PAD_BYTE
        for byte in range(gru.BYTE_VALUES)
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label of each output class."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the most likely language ``lang_pred`` and its probability ``score``, based only on the full text.

        Null texts, texts without letters, and all texts scored by a model trained on no examples get
        ``und`` with a score of 0. Ties go to the language that sorts first, and identical texts get
        identical results. Other columns are preserved, empty input gives empty output, and no shuffle is needed.
        """
        prediction = map_texts(
            to_valid_text(text), self._identify, "struct<lang: string, score: double>"
        )
        return unpack_row(
            pack_row(docs, found=prediction),
            lang_pred=F.col("found.lang"),
            score=F.col("found.score"),
        )

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the mean-pooled probability of each language, with one row per text."""
        windows, text_indices = _split_into_windows(texts, WINDOW_BYTES)
        window_sums, text_sums = (
            np.zeros((num_rows, len(self.languages)))
            for num_rows in (len(windows), len(texts))
        )
        for batch_indices, byte_probs in self._label(windows, text_indices):
            window_sums[batch_indices] = (
                (byte_probs * IS_LETTER[windows[batch_indices].T][:, None])
                .sum(axis=0)
                .T
            )
        np.add.at(text_sums, text_indices, window_sums)
        return text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 1e-9)

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each byte of the lowercased text, to locate language switches."""
        windows, text_indices = _split_into_windows([text], WINDOW_BYTES)
        labels = np.zeros(windows.shape, int)
        for batch_indices, byte_probs in self._label(windows, text_indices):
            labels[batch_indices] = byte_probs.argmax(axis=1).T
        return [self.languages[label] for label in labels[windows != PAD_BYTE]]

    def _label(
        self, windows: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return gru.predict_chained(
            self.weights,
            windows,
            np.diff(text_indices, prepend=-1) == 0,
            WINDOW_BATCH_SIZE,
        )

    def _identify(self, texts: list[str]) -> pa.Array:
        predictions = [{"lang": UNDETERMINED, "score": 0.0}] * len(texts)
        if self.languages:
            for i, probs in enumerate(self.probabilities(texts)):
                if any(map(str.isalpha, texts[i])):
                    predictions[i] = {
                        "lang": self.languages[probs.argmax()],
                        "score": probs.max(),
                    }
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )


def train_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    max_examples: int = 100_000,
    units: int = 12,
    steps: int = 400,
    seed: int = 0,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train on a sample of about ``per_language`` full texts per language, capped at ``max_examples`` in total.

    Training runs for ``steps`` steps, or more if needed to complete one epoch. Texts are sampled and ordered
    by hash, so the model does not depend on partitioning. Rows with a null language or without any letters
    are ignored. The default ``units`` and ``steps`` suit a handful of languages; increase both for more.
    """
    labelled_df = (
        docs.select(
            F.col(lang).cast("string").alias("lang"), to_valid_text(text).alias("text")
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text", F.lit(seed)))
    )
    text_counts_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    # Estimate each text's rank by hash within its language, without sorting.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    ranked_df = lookup_join(labelled_df, text_counts_df, ["lang"]).select(
        approx_rank.alias("place"), "lang", "text"
    )
    examples_df = materialize(
        ranked_df.filter(F.col("place") <= per_language).distinct()
    )
    sample_keys_df = F.broadcast(
        examples_df.select("place", "lang").orderBy("place", "lang").limit(max_examples)
    )
    examples_df = examples_df.join(sample_keys_df, ["place", "lang"], "left_semi")
    segment_cols = F.posexplode(
        map_texts(F.col("text"), _split_into_segments, "array<binary>")
    ).alias("number", "stretch")
    segments_df = materialize(examples_df.select("lang", "place", segment_cols))
    segment_counts = dict(segments_df.groupBy("lang").count().collect())

    languages = sorted(segment_counts)
    num_segments = sum(segment_counts.values())
    weights = gru.init_weights(len(languages), units, np.random.default_rng(seed))
    if num_segments:
        steps = max(steps, -(-num_segments // SEGMENTS_PER_STEP))
        gru.train(
            weights,
            _iter_training_batches(segments_df, num_segments, languages, steps),
            steps,
        )
    return LanguageModel(tuple(languages), weights)


def _iter_training_batches(
    segments_df: DataFrame, num_segments: int, languages: list[str], steps: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield segment batches in a deterministic shuffled order, cycling if there are too few for ``steps``."""
    shuffle_key = F.xxhash64("place", "number")
    shuffled_df = segments_df.repartition(
        -(-num_segments // STRETCHES_PER_PART), shuffle_key
    ).sortWithinPartitions(shuffle_key, "lang", "stretch")
    rows = shuffled_df.select("lang", "stretch").toLocalIterator()
    if num_segments <= (steps - 1) * SEGMENTS_PER_STEP:
        rows = cycle(rows)
    while batch := list(islice(rows, SEGMENTS_PER_STEP)):
        labels, segments = zip(*batch)
        sequences = np.frombuffer(b"".join(segments), np.uint8).reshape(
            -1, SEGMENT_BYTES
        )
        yield sequences, np.searchsorted(languages, labels), IS_LETTER[sequences]


def _split_into_segments(texts: list[str]) -> pa.Array:
    segments, text_indices = _split_into_windows(texts, SEGMENT_BYTES)
    return to_list_array(
        pa.array(map(bytes, segments), pa.binary()),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _split_into_windows(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as right-padded windows of ``size`` bytes, and the text index of each window."""
    encoded = [text.lower().encode() for text in texts]
    padded = [
        content + bytes([PAD_BYTE]) * (-len(content) % size) for content in encoded
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(content) // size for content in padded]
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, size), text_indices
