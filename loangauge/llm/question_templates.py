"""Tokenize texts into templates with typed slots for numbers, names and units, and extract sliding windows."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loangauge.llm.batches import to_list_array, matrix_to_list_array
from loangauge.llm.words import (
    DIGIT,
    LOWER,
    UPPER,
    CharBuffer,
    SpanHasher,
    WeightedVocabulary,
    hash_ngrams,
    hash_words,
    mix,
    tokenize_and_hash,
)

NUMBER, NAME, UNIT, PRONOUN, OPENER = range(1, 6)

# English words grouped by their role in a question. Pronouns vary with the names they refer to.
# Openers are common sentence-initial words, which are capitalised but are not names.
ROLE_WORDS = {
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen
    """,
    UNIT: """
        mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
        kilometre kilometres inch inches foot feet ft yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
        ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros rupee rupees yen percent degree degrees celsius fahrenheit
    """,
    PRONOUN: "he she him her his hers himself herself",
    OPENER: """
        a after all an and answer are as at because before but by calculate can compute determine did do does during
        each every find for from given how i if in is it let of on question since so solve suppose that the then
        there these they this to we what when where which while who why with you
    """,
}
ROLE_LOOKUP = WeightedVocabulary(
    np.concatenate([hash_words(words.split()) for words in ROLE_WORDS.values()]),
    np.array([role for role, words in ROLE_WORDS.items() for _ in words.split()]),
)

# Minimum non-slot tokens per window. A window of mostly slots would match any numeric table.
MIN_FIXED_WORDS = 2
# Shorter phrases are too common to count as a match unless they make up the entire text.
MIN_PHRASE_LENGTH = 4

# The Unicode blocks of scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0xF00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
]
IS_UNSPACED = (
    np.searchsorted(np.ravel(UNSPACED_SCRIPT_RANGES), np.arange(0x10000), side="right")
    % 2
    == 1
)

WINDOW_FIELDS = (
    "hash: long, is_template: boolean, position: int, length: int, slots: array<long>"
)
WINDOWS_SCHEMA = f"array<struct<{WINDOW_FIELDS}>>"
TOKENIZATIONS_SCHEMA = f"array<struct<{WINDOW_FIELDS}, opening: long>>"


class Tokens(NamedTuple):
    """A tokenized batch of texts: each token's match key, slot value (0 if not a slot) and source text index."""

    symbols: np.ndarray
    values: np.ndarray
    owners: np.ndarray


def tokenize_texts(texts: Sequence[str]) -> tuple[Tokens, Tokens]:
    """Return the literal tokenization (ignoring case and punctuation) and the template tokenization of the texts.

    In a template, adjacent slots of the same type, such as ``1,250.75`` or ``Mary Ann``, are merged into one.
    In scripts without spaces, each character is a token.
    """
    hashes, first_char_kinds, text_indices = tokenize_and_hash(
        texts, _classify_characters
    )
    roles = ROLE_LOOKUP.weigh(hashes).astype(np.uint8)
    roles[first_char_kinds == DIGIT] = NUMBER
    roles[(first_char_kinds == UPPER) & (roles == 0)] = NAME
    roles[roles == OPENER] = 0
    is_slot = (roles > 0) & (roles != PRONOUN)

    is_continuation = np.zeros(len(roles), bool)
    is_continuation[1:] = (
        is_slot[1:]
        & (roles[1:] == roles[:-1])
        & (text_indices[1:] == text_indices[:-1])
    )
    starts = np.flatnonzero(~is_continuation)
    slot_hashes = hashes * is_slot
    slot_hashes[is_continuation] = mix(slot_hashes[is_continuation])
    symbols = ~np.where(roles > 0, roles, hashes)
    return (
        Tokens(hashes, np.zeros_like(hashes), text_indices),
        Tokens(
            symbols[starts], np.add.reduceat(slot_hashes, starts), text_indices[starts]
        ),
    )


def extract_windows(
    texts: Sequence[str],
    window_size: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] = lambda hashes: np.ones(
        len(hashes), bool
    ),
    full_text_lengths: Sequence[int] = (),
) -> pa.Array:
    """Extract the ``window_size``-token windows whose hash passes ``hash_filter`` from both tokenizations of each text.

    The result follows ``WINDOWS_SCHEMA``. Each window has its ``position``, the ``length`` of the tokenized text,
    and each token's slot value (0 if not a slot). N-grams of each size in ``full_text_lengths`` are also extracted,
    and have the same hash as an identical text in ``whole_readings``. They are only considered where their prefix
    also passes the filter, so a single pass handles any number of lengths.
    """
    batches = []
    for is_template, tokens in zip((False, True), tokenize_texts(texts)):
        offsets = np.searchsorted(tokens.owners, np.arange(len(texts) + 1))
        for size, starts, hashes in _runs(
            tokens, offsets, window_size, hash_filter, full_text_lengths
        ):
            mask = hash_filter(hashes)
            starts, hashes = starts[mask], hashes[mask]
            slots = tokens.values[starts[:, None] + np.arange(size)]
            text_indices = tokens.owners[starts]
            has_enough_fixed_words = (slots == 0).sum(axis=1) >= min(
                MIN_FIXED_WORDS, size
            )
            positions_and_lengths = (
                starts - offsets[text_indices],
                np.diff(offsets)[text_indices],
            )
            structs = _build_window_structs(
                hashes,
                is_template,
                *positions_and_lengths,
                matrix_to_list_array(slots.view(np.int64)),
            )
            batches.append(
                (
                    structs.filter(has_enough_fixed_words),
                    text_indices[has_enough_fixed_words],
                )
            )
    return _group_by_text(batches, len(texts))


def whole_readings(texts: Sequence[str]) -> pa.Array:
    """Return two full-text tokenizations, literal then template, for each text with at least one word.

    The result follows ``TOKENIZATIONS_SCHEMA``, where ``opening`` is the hash of the first ``MIN_PHRASE_LENGTH`` tokens.
    """
    batches = []
    for is_template, tokens in zip((False, True), tokenize_texts(texts)):
        text_indices, starts, lengths = np.unique(
            tokens.owners, return_index=True, return_counts=True
        )
        hasher, slots = SpanHasher(tokens.symbols), to_list_array(
            tokens.values.view(np.int64), lengths
        )
        hashes, prefix_hashes = (
            hasher(starts, starts + sizes)
            for sizes in (lengths, np.minimum(lengths, MIN_PHRASE_LENGTH))
        )
        structs = _build_window_structs(
            hashes,
            is_template,
            0 * starts,
            lengths,
            slots,
            opening=prefix_hashes.view(np.int64),
        )
        batches.append((structs, text_indices))
    return _group_by_text(batches, len(texts))


def _classify_characters(characters: CharBuffer) -> np.ndarray:
    """Assign character classes so that digits and letters form separate tokens.

    Characters of unspaced scripts alternate between two classes, which makes each one its own token.
    """
    kinds = characters.kinds
    classes = np.minimum(kinds, LOWER) * (kinds >= DIGIT)
    unspaced_indices = np.flatnonzero(
        IS_UNSPACED.take(characters.codes.view(np.int64), mode="clip")
        & (kinds == LOWER)
    )
    classes[unspaced_indices] = UPPER + 1 + unspaced_indices % 2
    return classes


def _runs(
    tokens: Tokens,
    offsets: np.ndarray,
    window_size: int,
    hash_filter: Callable[[np.ndarray], np.ndarray],
    full_text_lengths: Sequence[int],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window size with the start indices and hashes of its n-grams, which never cross text boundaries."""
    yield window_size, *hash_ngrams(tokens.symbols, tokens.owners, window_size)
    if not full_text_lengths:
        return
    hasher = SpanHasher(tokens.symbols)
    remaining_tokens = offsets[tokens.owners + 1] - np.arange(len(tokens.owners))
    prefix_starts = np.flatnonzero(remaining_tokens >= MIN_PHRASE_LENGTH)
    prefix_starts = prefix_starts[
        hash_filter(hasher(prefix_starts, prefix_starts + MIN_PHRASE_LENGTH))
    ]
    for size in full_text_lengths:
        full_text_starts = offsets[:-1][np.diff(offsets) == size]
        starts = (
            prefix_starts[remaining_tokens[prefix_starts] >= size]
            if size >= MIN_PHRASE_LENGTH
            else full_text_starts
        )
        if hash_filter(hashes := hasher(starts, starts + size)).any():
            yield size, starts, hashes


def _build_window_structs(
    hashes: np.ndarray,
    is_template: bool,
    positions: np.ndarray,
    lengths: np.ndarray,
    slots: pa.Array,
    **extra_fields: np.ndarray,
) -> pa.Array:
    fields = {
        "hash": hashes.view(np.int64),
        "is_template": np.full(len(hashes), is_template),
        "position": positions.astype(np.int32),
        "length": lengths.astype(np.int32),
        "slots": slots,
        **extra_fields,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _group_by_text(batches: list[tuple[pa.Array, np.ndarray]], texts: int) -> pa.Array:
    structs = pa.concat_arrays([array for array, _ in batches])
    text_indices = np.concatenate([indices for _, indices in batches])
    return to_list_array(
        structs.take(np.argsort(text_indices, kind="stable")),
        np.bincount(text_indices, minlength=texts),
    )
