"""Vectorized tokenization and hashing of words and n-grams, without allocating a string per token."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

OTHER, SPACE, DIGIT, LOWER, UPPER = range(5)

# The odd base of the polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Hashing uses about 40 bytes per character, so texts are processed in chunks of roughly this many characters.
SLICE_CHARACTERS = 512 * 1024
WHITESPACE_PATTERN = re.compile(r"\s")


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    return DIGIT if category == "Nd" else SPACE if char.isspace() else OTHER


# Both tables cover the Basic Multilingual Plane. Higher code points clip to the last entry, a caseless non-letter.
CHAR_KIND_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(0x10000)], np.uint8
)
LOWERCASE_OFFSETS = np.array(
    [ord(chr(code).lower()[0]) - code for code in range(0x10000)], np.int32
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(HASH_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(HASH_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """Ordered word spans for a batch of texts: start and end offsets, and each word's text index (``owners``)."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class CharBuffer:
    """Concatenated, newline-terminated texts, as lowercased code points (``codes``) and original character ``kinds``."""

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        self.codes = (
            code_points + LOWERCASE_OFFSETS.take(code_points, mode="clip")
        ).view(np.uint64)
        self.kinds = CHAR_KIND_TABLE.take(code_points, mode="clip")
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def words(self, char_classes: np.ndarray) -> WordSpans:
        """Return the maximal runs of same-class characters, treating class 0 or False as a delimiter."""
        boundaries = np.flatnonzero(char_classes != np.roll(char_classes, 1))
        is_word_start = char_classes[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_word_start]
        ends = boundaries[1:][is_word_start]
        word_counts = np.diff(np.searchsorted(starts, self.offsets))
        return WordSpans(
            starts, ends, np.repeat(np.arange(len(word_counts)), word_counts)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)


class SpanHasher:
    """Polynomial hasher for arbitrary spans, using prefix sums. Equal spans have equal hashes at any position."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(HASH_BASE, len(codes)), out=self._sums[1:])
        self._shifts = _powers(pow(HASH_BASE, -1, 2**64), len(codes))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
            + _encode_span_lengths(starts, ends)
        )


def iter_text_chunks(texts: Sequence[str]) -> Iterator[tuple[CharBuffer, np.ndarray]]:
    """Yield size-limited chunks of text segments, along with the source text index of each segment.

    Texts are split only at whitespace, which is replaced by the segment's terminating newline.
    """
    segments = []
    text_indices = []
    remaining_chars = SLICE_CHARACTERS
    for text_index, text in enumerate(texts):
        start = 0
        while separator := WHITESPACE_PATTERN.search(
            text, start + max(remaining_chars, 0)
        ):
            yield CharBuffer([*segments, text[start : separator.start()]]), np.array(
                [*text_indices, text_index]
            )
            segments = []
            text_indices = []
            remaining_chars = SLICE_CHARACTERS
            start = separator.end()
        segments.append(text[start:])
        text_indices.append(text_index)
        remaining_chars -= len(text) - start
    yield CharBuffer(segments), np.array(text_indices, np.int64)


def tokenize_and_hash(
    texts: Sequence[str], classify: Callable[[CharBuffer], np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Tokenize by the classes from ``classify``, returning each token's hash, first character kind and text index."""
    chunk_results = []
    for buffer, text_indices in iter_text_chunks(texts):
        spans = buffer.words(classify(buffer))
        hashes = SpanHasher(buffer.codes)(spans.starts, spans.ends)
        chunk_results.append(
            (hashes, buffer.kinds[spans.starts], text_indices[spans.owners])
        )
    return tuple(map(np.concatenate, zip(*chunk_results)))


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, case-insensitive hashes of ``words``, matching those produced by ``tokenize_and_hash``."""
    buffer = CharBuffer(list(words))
    return np.sort(
        SpanHasher(buffer.codes)(buffer.offsets[:-1], buffer.offsets[1:] - 1)
    )


class WeightedVocabulary:
    """Maps word hashes to weights. A prefilter on the top 16 bits skips the binary search for most words."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray | float = 1.0):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.weights = np.broadcast_to(weights, hashes.shape)[order]
        self._present = np.zeros(2**16, bool)
        self._present[hashes >> 48] = True

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the weight of each word hash, returning 0 for out-of-vocabulary words."""
        candidates = np.flatnonzero(self._present[(hashes >> 48).view(np.int64)])
        positions = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        weights = np.zeros(len(hashes))
        weights[candidates] = self.weights[positions] * (
            self.hashes[positions] == hashes[candidates]
        )
        return weights


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that does not cross a text boundary."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= np.uint64(HASH_BASE)
        ngram_hashes += hashes[offset : offset + count]
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[ngram_size - 1 : ngram_size - 1 + count]
    )
    return starts, mix(ngram_hashes[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def split_by_text(
    values: np.ndarray, text_indices: np.ndarray, texts: int
) -> list[np.ndarray]:
    """Split ``values`` into one array per text, given sorted ``text_indices`` and the number of ``texts``."""
    return np.split(values, np.searchsorted(text_indices, np.arange(1, texts)))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _encode_span_lengths(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (ends - starts).astype(np.uint64) << 32
