"""Compression-based quality classifier: good text compresses better with a good-text dictionary than a bad-text one.

Texts are compressed in short blocks, because back-references within a long text would soon mask the difference
between the dictionaries. The bytes saved per input byte are converted to a probability with Platt scaling.

Training reads the full examples on the executors. They are chunked and hash-partitioned into shards that fit in
one task. Each shard trains its own dictionaries, which are merged so that the driver only collects the final pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.llm.batches import map_rows, map_texts
from loangauge.llm.frames import sample_labelled_docs, to_valid_text
from loangauge.session import materialize

BLOCK_BYTES = 512
DICTIONARY_BYTES = 256 * 1024
COMPRESSION_LEVEL = 3
NUM_FOLDS = 5
NO_FOLD = -1

# Splits a text into chunks of bounded length, at line breaks where possible.
CHUNK_PATTERN = r"(?s).{1,32768}(?:\n|\z)|.{1,32768}"
SHARD_BYTES = 32 * 1024 * 1024
SHARDS_PER_MERGE = 64
DICTIONARIES_SCHEMA = "shard long, left_out long, bad binary, good binary"

# Smoothing prior: each text is scored as if it had this many extra typical bytes, so short texts are weak evidence.
PRIOR_BYTES = 50


@dataclass(frozen=True)
class Dictionaries:
    """A pair of Zstandard dictionaries, trained on bad and good text respectively."""

    bad: bytes
    good: bytes

    @classmethod
    def build(cls, texts: Sequence[str], labels: Sequence[int]) -> "Dictionaries":
        """Train one dictionary per label, both sized to fit the minority class so that neither has a size advantage.

        Lines that occur under both labels, such as boilerplate notices, are excluded. Otherwise one dictionary
        could include such a line by chance, and it would dominate the score of every short text containing it.
        """
        texts_by_label = [
            dict.fromkeys(
                text for text, label in zip(texts, labels) if label == target_label
            )
            for target_label in (0, 1)
        ]
        shared_lines = set.intersection(
            *(
                {line for text in label_texts for line in text.split("\n")}
                for label_texts in texts_by_label
            )
        )
        blocks_by_label = [
            [
                block
                for text in label_texts
                for block in _blocks(_remove_lines(shared_lines, text).encode())
            ]
            for label_texts in texts_by_label
        ]
        dict_size = min(
            DICTIONARY_BYTES,
            *(sum(map(len, blocks)) // 2 for blocks in blocks_by_label),
        )
        return cls(
            *(_train_dictionary(blocks, dict_size) for blocks in blocks_by_label)
        )

    @classmethod
    def distil(
        cls, bad_dicts: Sequence[bytes], good_dicts: Sequence[bytes]
    ) -> "Dictionaries":
        """Merge per-shard dictionaries into a single pair that retains their most frequent content."""
        dict_size = min(
            DICTIONARY_BYTES, sum(map(len, bad_dicts)), sum(map(len, good_dicts))
        )
        return cls(
            *(
                _train_dictionary(
                    [
                        block
                        for dictionary in shard_dicts
                        for block in _blocks(dictionary)
                    ],
                    dict_size,
                )
                for shard_dicts in (bad_dicts, good_dicts)
            )
        )

    def savings(self, texts: Sequence[str]) -> np.ndarray:
        """Return a 2 x N array: bytes saved per text by the good dictionary over the bad, and text sizes in bytes."""
        compressors = self.compressors()
        encoded_texts = [text.encode() for text in texts]
        return np.array(
            [
                [_count_bytes_saved(data, *compressors) for data in encoded_texts],
                list(map(len, encoded_texts)),
            ]
        )

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.bad), _compressor(self.good)


@dataclass(frozen=True)
class QualityModel:
    """A dictionary pair and the logistic calibration that maps savings per byte to the probability of good quality."""

    dictionaries: Dictionaries
    typical_saving: float
    slope: float
    intercept: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that the full text is good quality. Does not shuffle.

        Identical texts get identical scores. Null or empty text falls back to the prior, scoring as a typical text.
        An existing ``score`` is overwritten, other columns are unchanged, and empty input produces an empty result.
        """
        return docs.withColumn(
            "score", map_texts(to_valid_text(text), self._scores, "double")
        )

    def keep_good(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(
            map_texts(to_valid_text(text), self._scores, "double") >= threshold
        )

    def _scores(self, texts: list[str]) -> pa.Array:
        savings_per_byte = _smoothed_savings_per_byte(
            *self.dictionaries.savings(texts), self.typical_saving
        )
        return pa.array(_sigmoid(self.slope * savings_per_byte + self.intercept))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 5000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train on at most ``max_examples`` full documents that ``labels`` marks as good (1) or bad (0).

    Calibration compresses each example with out-of-fold dictionaries. If either label is missing, every text
    gets the same score: the smoothed fraction of good examples, or 0.5 if there are no examples.
    """
    sample_df = sample_labelled_docs(docs, labels, label, max_examples, doc_id, text)
    examples_df = materialize(
        sample_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )
    totals_df = examples_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)", "sum(octet_length(text))"
    )
    n_good, n_bad, total_bytes = totals_df.first()
    if not (n_good and n_bad and total_bytes):
        return QualityModel(
            Dictionaries(b"", b""), 0.0, 0.0, np.log((n_good + 1) / (n_bad + 1))
        )

    out_of_fold_dicts = _train_out_of_fold_dictionaries(
        examples_df, shards=-(-total_bytes // SHARD_BYTES)
    )

    def compute_out_of_fold_savings(rows: Iterator[dict]) -> Iterator[dict]:
        compressors = {
            fold: dictionaries.compressors()
            for fold, dictionaries in out_of_fold_dicts.items()
        }
        for row in rows:
            data = row["text"].encode()
            yield {
                "label": row["label"],
                "saved": _count_bytes_saved(data, *compressors[row["fold"]]),
                "size": len(data),
            }

    is_good, *savings = np.array(
        sorted(
            map_rows(
                examples_df,
                compute_out_of_fold_savings,
                "label long, saved long, size long",
            ).collect()
        )
    ).T
    median_saving = np.median(savings[0] / np.maximum(savings[1], 1))
    return QualityModel(
        out_of_fold_dicts[NO_FOLD],
        median_saving,
        *_fit_platt_scaling(
            _smoothed_savings_per_byte(*savings, median_saving), is_good
        ),
    )


def _train_out_of_fold_dictionaries(
    examples_df: DataFrame, shards: int
) -> dict[int, Dictionaries]:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("draw", "label", "place")]
        )
        chunks, labels, folds = (
            shard[name].to_numpy() for name in ("piece", "label", "fold")
        )
        shard_id = shard["shard"][0].as_py()
        train_masks = {fold: folds != fold for fold in range(NO_FOLD, NUM_FOLDS)}
        dicts_by_fold = {
            fold: Dictionaries.build(chunks[mask], labels[mask])
            for fold, mask in train_masks.items()
        }
        return pa.Table.from_pylist(
            [
                {"shard": shard_id, "left_out": fold, **asdict(dictionaries)}
                for fold, dictionaries in dicts_by_fold.items()
            ]
        )

    def merge_shards(
        group_key: tuple[pa.Scalar, pa.Scalar], shard_dicts: pa.Table
    ) -> pa.Table:
        merged = Dictionaries.distil(
            sorted(shard_dicts["bad"].to_pylist()),
            sorted(shard_dicts["good"].to_pylist()),
        )
        return pa.Table.from_pylist(
            [
                {
                    "shard": group_key[0].as_py(),
                    "left_out": group_key[1].as_py(),
                    **asdict(merged),
                }
            ]
        )

    exploded_chunks = F.posexplode(
        F.regexp_extract_all("text", F.lit(CHUNK_PATTERN), 0)
    ).alias("place", "piece")
    sharded_df = examples_df.select(
        "draw", "label", "fold", exploded_chunks
    ).withColumn("shard", F.pmod(F.xxhash64("piece"), shards))
    dictionaries_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, DICTIONARIES_SCHEMA
    )
    while shards > 1:
        grouped = dictionaries_df.withColumn(
            "shard", F.expr(f"shard div {SHARDS_PER_MERGE}")
        ).groupBy("shard", "left_out")
        dictionaries_df, shards = grouped.applyInArrow(
            merge_shards, DICTIONARIES_SCHEMA
        ), -(-shards // SHARDS_PER_MERGE)
    return {
        row.left_out: Dictionaries(bytes(row.bad), bytes(row.good))
        for row in dictionaries_df.collect()
    }


def _count_bytes_saved(
    data: bytes,
    bad_compressor: zstandard.ZstdCompressor,
    good_compressor: zstandard.ZstdCompressor,
) -> int:
    return sum(
        len(bad_compressor.compress(block)) - len(good_compressor.compress(block))
        for block in _blocks(data)
    )


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray, sizes: np.ndarray, prior_saving: float
) -> np.ndarray:
    return (bytes_saved + prior_saving * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


def _remove_lines(excluded_lines: set[str], text: str) -> str:
    return "\n".join(line for line in text.split("\n") if line not in excluded_lines)


def _blocks(data: bytes) -> Iterator[bytes]:
    """Split ``data`` into blocks of roughly equal length."""
    n_blocks = -(-len(data) // BLOCK_BYTES)
    return (
        data[len(data) * i // n_blocks : len(data) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    )


def _train_dictionary(blocks: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, blocks, level=COMPRESSION_LEVEL, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to the raw text as the dictionary.
        return b"".join(blocks)[:dict_size]


def _compressor(dict_bytes: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=DICTIONARY_BYTES,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(dict_bytes)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _fit_platt_scaling(savings: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept with Newton's method. Label smoothing prevents overconfidence on separable data."""
    n_good = is_good.sum()
    n_bad = len(is_good) - is_good.sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design_matrix = np.column_stack([savings, np.ones(len(savings))])
    coefficients = np.zeros(2)
    ridge = 1e-6 * np.eye(2)
    for _ in range(50):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + ridge
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - targets) + ridge @ coefficients
        )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
