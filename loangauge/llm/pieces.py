"""Encode text to SentencePiece ids and decode it back, in Arrow batches and without a shuffle.

Each batch is pre-tokenized into words at boundaries that no piece can span, which also splits scripts without
spaces. Each distinct word is then encoded once by ``BatchBpeMerger``. Tasks keep no state between batches.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loangauge.llm.agendas import BatchBpeMerger, concat_lists
from loangauge.llm.batches import to_list_array
from loangauge.llm.frames import to_valid_text
from loangauge.llm.piece_vocabulary import (
    SPACE_SYMBOL,
    Vocabulary,
    disable_dummy_prefix,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Python decodes each invalid UTF-8 byte to one of these surrogates, whereas SentencePiece emits U+FFFD.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)

# sentencepiece uses a few hundred bytes of memory per decoded id, so long sequences are decoded in chunks.
PIECES_PER_STRETCH = 20_000


class PieceTokenizer:
    """Tokenizer for the SentencePiece model at ``path``, or for the default model in ``TOKENIZER_DIR``.

    The model file is read on the driver. With ``verify``, the encoded words and decoded ids of each batch
    are checked against the sentencepiece library, and any mismatch fails the job.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, verify: bool = True
    ):
        model_proto = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL_FILE)
        ).read_bytes()
        self._shared = spark.sparkContext.broadcast(
            (vars(Vocabulary.parse(model_proto)), model_proto if verify else None)
        )

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add an ``ids`` column with each full text's token ids, without BOS or EOS. Null or empty text has no ids.

        Identical texts get identical ids. Other columns are unchanged, and empty input produces an empty result.
        """
        model_broadcast = self._shared

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary_fields, model_proto = model_broadcast.value
            yield from map(
                Encoder(Vocabulary(**vocabulary_fields), model_proto), batches
            )

        return docs.withColumn(
            "ids", F.arrow_udf(encode_batches, "array<int>")(to_valid_text(text))
        )

    def decode(self, df: DataFrame, ids: str = "ids") -> DataFrame:
        """Add a ``decoded`` column with the text of each id list. A null or empty list decodes to an empty string.

        Encoded text round-trips unchanged, except that a literal ``SPACE_SYMBOL`` becomes a space.
        Null ids and control ids produce no output, and an out-of-range id raises an error.
        """
        model_broadcast = self._shared

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary_fields, model_proto = model_broadcast.value
            yield from map(
                Decoder(Vocabulary(**vocabulary_fields), model_proto), batches
            )

        return df.withColumn(
            "decoded", F.arrow_udf(decode_batches, "string")(F.coalesce(ids, F.array()))
        )


class Encoder:
    """Encodes batches of texts to id lists, verifying against sentencepiece if ``model_proto`` is given."""

    def __init__(self, vocabulary: Vocabulary, model_proto: bytes | None = None):
        self._vocabulary = vocabulary
        self._agendas = BatchBpeMerger(vocabulary)
        self._library = model_proto and sentencepiece.SentencePieceProcessor(
            model_proto=disable_dummy_prefix(model_proto)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._split(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = self._agendas.merge(distinct_words)
        if self._library and distinct_words:
            self._verify(distinct_words, encoded_words)
        return concat_lists(encoded_words.take(words.indices), word_offsets)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at merge boundaries, returning a flat array of words and each text's offsets into it."""
        unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_SYMBOL, " ")
        prefixes = pc.if_else(pc.equal(unescaped, ""), "", self._vocabulary.prefix)
        _, offsets_buffer, data_buffer = pc.binary_join_element_wise(
            prefixes, unescaped, ""
        ).buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        text_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_word_start = np.zeros(text_offsets[-1] + 1, bool)
        is_word_start[1:-1] = self._vocabulary.seams[text_bytes[:-1], text_bytes[1:]]
        is_word_start[text_offsets] = True
        word_starts = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), data_buffer
        )
        return words, np.searchsorted(word_starts, text_offsets)

    def _verify(self, words: list[str], encoded_words: pa.Array) -> None:
        expected = self._library.encode(words, num_threads=1)
        if not encoded_words.equals(
            to_list_array(
                np.fromiter(chain.from_iterable(expected), np.int32),
                list(map(len, expected)),
            )
        ):
            _verify_against_reference(words, encoded_words.to_pylist(), expected)


class Decoder:
    """Decodes batches of id lists to texts, verifying against sentencepiece if ``model_proto`` is given."""

    def __init__(self, vocabulary: Vocabulary, model_proto: bytes | None = None):
        self._model = model_proto
        self._library = model_proto and sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        self._vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._sizes = pc.binary_length(self._surfaces).to_numpy()

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        pieces = self._surfaces.take(id_lists.flatten()).fill_null(b"")
        byte_strings = pc.binary_join(
            to_list_array(pieces, id_lists.value_lengths().to_numpy()), b""
        ).to_pylist()
        id_arrays = [id_list.values.drop_null().to_numpy() for id_list in id_lists]
        texts = list(map(self._text, byte_strings, id_arrays))
        if self._library:
            _verify_against_reference(
                id_arrays, texts, list(map(self._expected, id_arrays))
            )
        return pa.array(texts, pa.string())

    def _text(self, data: bytes, ids: np.ndarray) -> str:
        """Decode the bytes to text, splitting at control ids: they emit no bytes, but a character cannot span one."""
        piece_sizes = self._sizes[ids]
        control_offsets = (
            [] if piece_sizes.all() else piece_sizes.cumsum()[piece_sizes == 0].tolist()
        )
        segments = (
            _decode_utf8(data[start:end])
            for start, end in pairwise([0, *control_offsets, len(data)])
        )
        return "".join(segments)[self._prefix_size(ids) :]

    def _expected(self, ids: np.ndarray) -> str:
        """Decode with sentencepiece. Later chunks start at a normal piece, so multi-byte characters are never split."""
        if len(ids) <= PIECES_PER_STRETCH:
            return self._library.decode(ids.tolist()) if len(ids) else ""
        first_chunk, *remaining_chunks = np.split(
            ids,
            np.flatnonzero(self._is_ordinary[ids])[
                PIECES_PER_STRETCH::PIECES_PER_STRETCH
            ],
        )
        return self._library.decode(first_chunk.tolist()) + "".join(
            self._unprefixed.decode(chunk.tolist()) for chunk in remaining_chunks
        )

    @cached_property
    def _is_ordinary(self) -> np.ndarray:
        return np.isin(
            np.arange(len(self._surfaces)), list(self._vocabulary.ids.values())
        )

    @cached_property
    def _unprefixed(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=disable_dummy_prefix(self._model)
        )

    def _prefix_size(self, ids: np.ndarray) -> int:
        """Return the length of the dummy prefix to strip. It is only stripped when it is part of a normal piece."""
        vocabulary = self._vocabulary
        for piece_id in ids:
            if surface := _decode_utf8(vocabulary.surfaces[piece_id]):
                return len(vocabulary.prefix) * (
                    surface[0] == " " and vocabulary.ids.get(surface) == piece_id
                )
        return 0


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )


def _verify_against_reference(inputs: list, actual: list, expected: list) -> None:
    if actual != expected:
        input_value, actual_value, expected_value = next(
            case for case in zip(inputs, actual, expected) if case[1] != case[2]
        )
        raise RuntimeError(
            f"{input_value!r:.200} gives {actual_value!r:.200}, but {expected_value!r:.200} in sentencepiece"
        )
