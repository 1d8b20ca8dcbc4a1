"""Test word hashing, shingles and MinHash sketches against pure-Python reference results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loangauge.llm.abuse_features import Lexicons, TokenizedTexts
from loangauge.llm.question_templates import extract_windows
from loangauge.llm.shingles import (
    count_pairwise_overlaps,
    build_shingle_sets,
    compute_minhash_sketches,
)
from loangauge.llm.words import (
    SPACE,
    CharBuffer,
    SpanHasher,
    WeightedVocabulary,
    hash_words,
)
from tests.llm.support import prose

TEXTS = st.lists(
    st.text(st.sampled_from(list("aAbÉé \n\t\xa0\0😀")), max_size=14),
    min_size=1,
    max_size=6,
)

# Synthetic fragments covering an obfuscated insult, every template slot type and a script written without spaces.
FRAGMENTS = [
    *" \n\xa0!",
    "you",
    "1d10t",
    "Mary",
    "Ann",
    "12",
    "km",
    "sooo",
    "中文",
    "the",
]
LEXICONS = Lexicons(
    WeightedVocabulary(hash_words(["idiot"])),
    WeightedVocabulary(hash_words(["the"]), 0.5),
)
READERS = {
    "shingles": lambda texts: [
        shingles.tobytes() for shingles in build_shingle_sets(texts, 3)
    ],
    "windows": lambda texts: extract_windows(
        texts, 3, lambda hashes: np.arange(len(hashes)) < 100, [4]
    ).to_pylist(),
    "features": lambda texts: TokenizedTexts(texts).features(LEXICONS).tolist(),
}


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal_ignoring_case(texts):
    char_buffer = CharBuffer(texts)
    words = char_buffer.words(char_buffer.kinds != SPACE)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in text.lower().split()
    ]
    hashes = SpanHasher(char_buffer.codes)(words.starts, words.ends)
    assert list(zip(words.owners, hashes)) == [
        (text_index, hash_words([word])[0]) for text_index, word in expected
    ]
    assert len(set(hashes)) == len({word for _, word in expected})


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_shingle_overlaps_match_python_set_intersections(texts, shingle_size):
    word_lists = [text.lower().split() for text in texts]
    expected_sets = [
        set(zip(*(words[offset:] for offset in range(shingle_size)))) or {tuple(words)}
        for words in word_lists
    ]
    shingle_sets = build_shingle_sets(texts, shingle_size)
    assert list(map(len, shingle_sets)) == list(map(len, expected_sets))
    overlaps = count_pairwise_overlaps(shingle_sets)
    assert all(
        overlaps[i, j] == len(expected_sets[i] & expected_sets[j])
        for i in range(len(texts))
        for j in range(i)
    )


def test_minhash_approximates_jaccard_similarity():
    for num_shared_words in (2000, 6000, 9000):
        shared_prefix = prose(1, num_shared_words)
        shingle_sets = build_shingle_sets(
            [
                f"{shared_prefix} {prose(seed, 10_000 - num_shared_words)}"
                for seed in (2, 3)
            ],
            5,
        )
        left_sketch, right_sketch = compute_minhash_sketches(shingle_sets)
        assert count_pairwise_overlaps(shingle_sets)[0, 1] == num_shared_words - 4
        assert (
            abs(
                np.mean(left_sketch == right_sketch)
                - num_shared_words / (20_000 - num_shared_words)
            )
            < 0.12
        )


def test_out_of_vocabulary_words_have_zero_weight():
    known_hashes = hash_words(["red"])
    unknown_hashes = hash_words(["green"])
    assert list(
        WeightedVocabulary(known_hashes, 0.5).weigh(
            np.append(unknown_hashes, known_hashes)
        )
    ) == [0, 0.5]
    assert list(WeightedVocabulary(hash_words([])).weigh(known_hashes)) == [0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_results_are_independent_of_slice_size(texts, slice_size):
    expected = [reader(texts) for reader in READERS.values()]
    with patch("loangauge.llm.words.SLICE_CHARACTERS", slice_size):
        assert [reader(texts) for reader in READERS.values()] == expected


@pytest.mark.parametrize("reader", READERS)
def test_peak_memory_scales_with_word_count_not_character_count(reader):
    text = f"{'long' * 10} " * 500_000
    tracemalloc.start()
    try:
        READERS[reader]([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * len(text)
