"""Word shingling, MinHash sketches, and exact pairwise overlaps for small groups of shingle sets."""

from collections.abc import Sequence

import numpy as np

from loangauge.llm.words import (
    SPACE,
    split_by_text,
    distinct,
    hash_ngrams,
    mix,
    tokenize_and_hash,
)

SKETCH_SIZE = 128
PERMUTATIONS = mix(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
TOKEN_BATCH_SIZE = 4096


def build_shingle_sets(texts: Sequence[str], shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``shingle_size`` consecutive lowercased words.

    Words are split on whitespace. A shorter or empty text yields a single shingle of all its words.
    """
    hashes, _, text_indices = tokenize_and_hash(
        texts, lambda characters: characters.kinds != SPACE
    )
    word_counts = np.bincount(text_indices, minlength=len(texts))
    hashes = np.insert(
        hashes,
        np.repeat(np.cumsum(word_counts), np.maximum(shingle_size - word_counts, 0)),
        0,
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.maximum(word_counts, shingle_size)
    )
    starts, shingles = hash_ngrams(hashes, text_indices, shingle_size)
    return [
        distinct(text_shingles)
        for text_shingles in split_by_text(shingles, text_indices[starts], len(texts))
    ]


def compute_minhash_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute ``SKETCH_SIZE`` 16-bit MinHash values per set. The fraction that match estimates Jaccard similarity."""
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, shingle_sets[:-1])])
    min_hashes = [
        np.minimum.reduceat(shingles * permutation, starts)
        for permutation in PERMUTATIONS
    ]
    return np.column_stack(min_hashes).astype(np.uint16)


def count_pairwise_overlaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
        order
    ]
    equals_previous = np.zeros(len(shingles) + 1, bool)
    equals_previous[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
    for first_column in range(
        0, columns[-1] + 1 if len(columns) else 0, TOKEN_BATCH_SIZE
    ):
        start, end = np.searchsorted(
            columns, [first_column, first_column + TOKEN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        overlaps += incidence @ incidence.T
    return overlaps
