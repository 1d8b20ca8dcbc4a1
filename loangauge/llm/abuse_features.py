"""Dense features for abuse detection: lexicon matches, second-person targeting, capitalisation and obfuscation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loangauge.llm.words import (
    DIGIT,
    LOWER,
    OTHER,
    UPPER,
    CharBuffer,
    SpanHasher,
    WeightedVocabulary,
    split_by_text,
    distinct,
    hash_words,
    iter_text_chunks,
)

# Common English insults and profanity. Other words and languages are learned from labelled documents.
INSULTS = """
    asshole assholes bastard bastards bitch bitches bullshit cretin cunt dickhead disgusting douchebag dumb dumbass
    fuck fucker fucking idiot idiotic idiots imbecile jackass jerk loser losers moron moronic morons motherfucker
    pathetic prick scum scumbag shit slut stupid twat wanker whore worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves u ur du dich dir dein deine euch tu toi vous votre usted ustedes vosotros tú
""".split()

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "*": "*",
    "@": "a",
}

STEM_LENGTH = 4
PROXIMITY_WINDOW_WORDS = 4
PASSAGE_WORDS = 50

FEATURES = (
    "listed_density",
    "insult_density",
    "learned_word_density",
    "learned_stem_density",
    "listed_words",
    "strongest_word",
    "densest_passage",
    "second_person_density",
    "aimed_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguised_density",
    "disguised_listed_density",
    "stretched_rate",
    "words",
)


@dataclass(frozen=True)
class Lexicons:
    """The predefined ``insults``, the words and stems ``learned`` from labelled data, and second-person pronouns."""

    insults: WeightedVocabulary
    learned: WeightedVocabulary
    second_person: WeightedVocabulary = WeightedVocabulary(
        hash_words(SECOND_PERSON_WORDS)
    )


class TokenizedTexts:
    """A batch of texts tokenized into words, with leetspeak digits and symbols normalised to letters."""

    def __init__(self, texts: Sequence[str]):
        chunk_results = [
            (*_deobfuscate_words(chunk, text_indices), _tallies(chunk), text_indices)
            for chunk, text_indices in iter_text_chunks(texts)
        ]
        *word_arrays, char_counts, text_indices = map(
            np.concatenate, zip(*chunk_results)
        )
        self._hashes, self._stems, self._is_disguised, self._owners = word_arrays
        self._count = len(texts)
        self._tallies = [
            np.bincount(text_indices, counts, len(texts)) for counts in char_counts.T
        ]

    def terms(self) -> list[np.ndarray]:
        """Return the distinct word and stem hashes of each text."""
        term_hashes = np.column_stack([self._hashes, self._stems])
        return [
            distinct(text_hashes.ravel())
            for text_hashes in split_by_text(term_hashes, self._owners, self._count)
        ]

    def features(self, lexicons: Lexicons) -> np.ndarray:
        """Return a matrix with one row of ``FEATURES`` per text. Empty texts get all zeros."""
        features_by_name = self._word_features(lexicons) | self._character_features()
        return np.column_stack([features_by_name[name] for name in FEATURES]).astype(
            float
        )

    def _word_features(self, lexicons: Lexicons) -> dict[str, np.ndarray]:
        text_indices = self._owners
        obfuscated_indices = np.flatnonzero(self._is_disguised)
        word_counts = np.bincount(text_indices, minlength=self._count)
        insult_weights = lexicons.insults.weigh(self._hashes)
        learned_word_weights = lexicons.learned.weigh(self._hashes)
        learned_stem_weights = lexicons.learned.weigh(self._stems)
        lexicon_weights = np.maximum(
            insult_weights, np.maximum(learned_word_weights, learned_stem_weights)
        )
        match_indices = np.flatnonzero(lexicon_weights)
        pronoun_indices = np.flatnonzero(lexicons.second_person.weigh(self._hashes))

        def density(
            word_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            sums = np.bincount(
                text_indices[word_indices],
                None if weights is None else weights[word_indices],
                self._count,
            )
            return sums / np.maximum(word_counts, 1)

        def max_per_text(match_values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(self._count)
            np.maximum.at(maxima, text_indices[match_indices], match_values)
            return maxima

        def count_near_matches(
            word_indices: np.ndarray, before: int, after: int
        ) -> np.ndarray:
            """Count the given words in a window around each match. Positions are offset so no window spans two texts."""
            match_positions, word_positions = (
                indices + text_indices[indices] * (before + after + 1)
                for indices in (match_indices, word_indices)
            )
            return np.searchsorted(
                word_positions, match_positions + after, side="right"
            ) - np.searchsorted(word_positions, match_positions - before)

        return {
            "listed_density": density(match_indices, lexicon_weights),
            "insult_density": density(match_indices, insult_weights),
            "learned_word_density": density(match_indices, learned_word_weights),
            "learned_stem_density": density(match_indices, learned_stem_weights),
            "listed_words": np.bincount(
                text_indices[match_indices], lexicon_weights[match_indices], self._count
            ),
            "strongest_word": max_per_text(lexicon_weights[match_indices]),
            "densest_passage": max_per_text(
                count_near_matches(match_indices, 0, PASSAGE_WORDS - 1)
            ),
            "second_person_density": density(pronoun_indices),
            "aimed_density": density(
                match_indices[
                    count_near_matches(
                        pronoun_indices, PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS
                    )
                    > 0
                ],
                lexicon_weights,
            ),
            "disguised_density": density(obfuscated_indices),
            "disguised_listed_density": density(obfuscated_indices, lexicon_weights),
            "words": word_counts,
        }

    def _character_features(self) -> dict[str, np.ndarray]:
        characters, letters, capitals, exclamations, punctuation, elongations = (
            self._tallies
        )
        return {
            "capital_rate": capitals / np.maximum(letters, 1),
            "exclamation_rate": exclamations / characters,
            "punctuation_rate": punctuation / characters,
            "stretched_rate": elongations / np.maximum(letters, 1),
        }


def _deobfuscate_words(
    char_buffer: CharBuffer, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's normalised hash, normalised stem hash, obfuscation flag and text index."""
    codes = char_buffer.codes
    char_classes = char_buffer.kinds
    is_letter = char_classes >= LOWER
    # A trailing symbol is punctuation, whereas a trailing digit may still stand for a letter.
    candidates = np.flatnonzero(
        ((char_classes == OTHER) & np.roll(char_classes >= DIGIT, -1))
        | ((char_classes == DIGIT) & (np.roll(is_letter, 1) | np.roll(is_letter, -1)))
    )
    normalised_codes = codes.copy()
    is_leet_char = np.zeros(len(codes), bool)
    for symbol, letter in LEETSPEAK_MAP.items():
        positions = candidates[codes[candidates] == ord(symbol)]
        normalised_codes[positions], is_leet_char[positions] = ord(letter), True

    words = char_buffer.words(is_letter | is_leet_char)
    hasher = SpanHasher(normalised_codes)
    is_obfuscated = np.zeros(len(words.ends), bool)
    is_obfuscated[
        np.searchsorted(words.ends, np.flatnonzero(is_leet_char), side="right")
    ] = True
    stem_hashes = ~hasher(
        words.starts, np.minimum(words.ends, words.starts + STEM_LENGTH)
    )
    return (
        hasher(words.starts, words.ends),
        stem_hashes,
        is_obfuscated,
        text_indices[words.owners],
    )


def _tallies(char_buffer: CharBuffer) -> np.ndarray:
    """Count characters, letters, capitals, ``!`` and ``?`` marks, punctuation and elongations per text segment."""
    codes = char_buffer.codes
    char_classes = char_buffer.kinds
    is_repeat = (codes == np.roll(codes, 1)) & (char_classes >= LOWER)
    is_exclamation = (codes == ord("!")) | (codes == ord("?"))
    masks = (
        char_classes >= LOWER,
        char_classes == UPPER,
        is_exclamation,
        char_classes == OTHER,
        is_repeat & np.roll(is_repeat, 1),
    )
    return np.column_stack(
        [np.diff(char_buffer.offsets), *map(char_buffer.count, masks)]
    )
