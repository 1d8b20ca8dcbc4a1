"""SentencePiece BPE vocabulary: parses the model file and merges characters into pieces."""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from heapq import heapify, heappop, heappush

import numpy as np

# The symbol SentencePiece uses to represent a space.
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"

# Constants from the SentencePiece protobuf schema: piece types, the BPE model type, and the field numbers we read.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BPE_MODEL_TYPE = 2
PIECES, TRAINER, NORMALISER, DENORMALISER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5


class UnsupportedModelError(ValueError):
    """Raised for a model whose SentencePiece encoding this implementation cannot reproduce."""


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a lossless BPE model, i.e. one with byte fallback and no text normalization.

    ``ids`` and ``ranks`` are keyed by piece text with plain spaces; rank 1 has the highest score. ``surfaces``
    holds the bytes that each id decodes to. ``prefix`` is prepended to every non-empty text. ``pairs`` is the
    merge table, with one row per symbol pair that forms a piece: the ``pair_key``, piece id and rank. ``seams``
    indicates, for each byte pair, whether a text can be split between the two bytes without changing its ids.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    prefix: str
    seams: np.ndarray
    pairs: np.ndarray | None = None

    @classmethod
    def parse(cls, model_proto: bytes) -> "Vocabulary":
        """Parse a serialized model, raising ``UnsupportedModelError`` unless it is a lossless BPE model."""
        fields = list(_iter_protobuf_fields(model_proto))
        pieces = [
            dict(_iter_protobuf_fields(payload))
            for field_number, payload in fields
            if field_number == PIECES
        ]
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        payload
                        for field_number, payload in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALISER, DENORMALISER)
        )
        texts = [
            piece[PIECE_TEXT].decode().replace(SPACE_SYMBOL, " ") for piece in pieces
        ]
        piece_types = [piece.get(PIECE_KIND, NORMAL) for piece in pieces]
        unsupported_checks = {
            "is not of the merge type": trainer_spec.get(MODEL_TYPE) != BPE_MODEL_TYPE,
            "has no byte fallback": not trainer_spec.get(BYTE_FALLBACK),
            "rewrites characters": normaliser_spec.get(CHARACTER_MAP)
            or denormaliser_spec.get(CHARACTER_MAP),
            "drops spaces": normaliser_spec.get(SQUEEZE_SPACES, True),
            "does not mark spaces in front": trainer_spec.get(SPACE_AS_SUFFIX)
            or not normaliser_spec.get(ESCAPE_SPACES, True),
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
            & set(piece_types),
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise UnsupportedModelError(f"The model {' and '.join(reasons)}")

        ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if piece_types[piece_id] == NORMAL
        }
        scores = {
            text: struct.unpack("<f", pieces[ids[text]].get(PIECE_SCORE, bytes(4)))[0]
            for text in ids
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        special_surfaces = {
            CONTROL: b"",
            UNKNOWN: trainer_spec.get(
                UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ),
        }
        vocabulary = cls(
            ids=ids,
            ranks={text: rank_by_score[score] for text, score in scores.items()},
            byte_ids=[texts.index(f"<0x{byte:02X}>") for byte in range(256)],
            surfaces=[
                (
                    bytes.fromhex(text[3:5])
                    if piece_type == BYTE
                    else special_surfaces.get(piece_type, text.encode())
                )
                for text, piece_type in zip(texts, piece_types)
            ],
            prefix=" " if normaliser_spec.get(DUMMY_PREFIX, True) else "",
            seams=_find_merge_boundaries(ids),
        )
        return replace(vocabulary, pairs=vocabulary._list_pairs())

    def symbol(self, text: str) -> int | None:
        """Return the piece id, an id past the vocabulary for an out-of-vocabulary character, or otherwise None."""
        return self.ids.get(
            text, len(self.surfaces) + ord(text) if len(text) == 1 else None
        )

    def spell(self, symbol: int) -> list[int]:
        """Return a symbol's token ids: its piece id, or byte fallback ids for an out-of-vocabulary character."""
        if symbol < len(self.surfaces):
            return [symbol]
        return [
            self.byte_ids[byte]
            for byte in chr(symbol - len(self.surfaces))
            .replace(" ", SPACE_SYMBOL)
            .encode()
        ]

    def _list_pairs(self) -> np.ndarray:
        rows = [
            (pair_key(left, right), self.ids[text], rank)
            for text, rank in self.ranks.items()
            for split_pos in range(1, len(text))
            if (left := self.symbol(text[:split_pos])) is not None
            and (right := self.symbol(text[split_pos:])) is not None
        ]
        return np.array(rows, np.int64).reshape(-1, 3)

    def merge(self, word: str) -> list[int]:
        """Encode a word with BPE, merging the highest-scoring adjacent pair first and the leftmost on ties.

        Candidate pairs are kept in a heap, so this runs in O(n log n). Pairs invalidated by another merge
        are deleted lazily: they stay in the heap and are skipped when popped.
        """
        get_rank, length = self.ranks.get, len(word)
        # Linked list indexed by symbol start: the symbol's end (0 once merged away) and the previous symbol's start.
        ends = [*range(1, length + 1), 0]
        prev_starts = [*range(-1, length)]
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(length - 1)
            if (rank := get_rank(word[i : i + 2]))
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])):
                heappush(heap, (rank, prev_starts[start], start, end))
            if end < length and (rank := get_rank(word[start : ends[end]])):
                heappush(heap, (rank, start, end, ends[end]))

        ids, start = [], 0
        while start < length:
            ids += self.spell(self.symbol(word[start : ends[start]]))
            start = ends[start]
        return ids


def pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two adjacent symbol ids into a single integer key."""
    return left << 32 | right


def disable_dummy_prefix(model_proto: bytes) -> bytes:
    """Return the model with its dummy prefix disabled by appending an override; protobuf uses a field's last value."""
    override = bytes([DUMMY_PREFIX << 3, False])
    return model_proto + bytes([NORMALISER << 3 | 2, len(override)]) + override


def _find_merge_boundaries(pieces: Iterable[str]) -> np.ndarray:
    """Mark byte pairs that are safe to split: never adjacent in a piece, and not inside a UTF-8 character."""
    is_boundary = np.ones((256, 256), bool)
    # Delimit the pieces with a byte that never occurs in UTF-8.
    piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
    is_boundary[piece_bytes[:-1], piece_bytes[1:]] = is_boundary[:, 0x80:0xC0] = False
    return is_boundary


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for a protobuf message, with varints as ints and other values as raw bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
