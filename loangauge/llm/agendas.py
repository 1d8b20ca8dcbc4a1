"""Vectorised BPE merging for a batch of words, each merging its adjacent symbol pairs in rank order.

Words with the same number of symbols form the rows of one matrix. Each step merges the best-ranked pair in every
row, which shortens the rows by one symbol, so they are then batched with the words that started at that length.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa

from loangauge.llm.batches import to_list_array
from loangauge.llm.piece_vocabulary import Vocabulary, pair_key

# Every step scans the full row. For longer words a heap is faster and produces the same ids.
MAX_ROW_WIDTH = 96

# The symbol that terminates every row, and the rank of a pair that cannot be merged.
END_SENTINEL = -1
NO_MERGE_RANK = np.iinfo(np.int32).max

ID_LIST_TYPE = pa.list_(pa.int32())


class BatchBpeMerger:
    """Encodes words in bulk, producing the same ids as calling ``Vocabulary.merge`` on each word."""

    def __init__(self, vocabulary: Vocabulary, max_row_width: int = MAX_ROW_WIDTH):
        self._vocabulary = vocabulary
        self._widest_row = max_row_width
        keys, pieces, ranks = vocabulary.pairs.T
        self._pairs = pd.Index(keys)
        # Looking up an unknown pair returns index -1, which selects the appended sentinel.
        self._pieces = np.append(pieces, END_SENTINEL).astype(np.int32)
        self._ranks = np.append(ranks, NO_MERGE_RANK).astype(np.int32)

    def merge(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word."""
        is_long = np.fromiter(map(len, words), np.int64, len(words)) > self._widest_row
        short_words, long_words = (
            np.array(words, object)[mask].tolist() for mask in (~is_long, is_long)
        )
        token_ids = pa.concat_arrays(
            [
                self._merge_rows(short_words),
                pa.array(map(self._vocabulary.merge, long_words), ID_LIST_TYPE),
            ]
        )
        return token_ids.take(
            np.where(
                is_long, len(short_words) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )

    def _merge_rows(self, words: list[str]) -> pa.ListArray:
        """Merge words as matrix rows. A finished word's symbols overwrite its leading characters in the flat buffer."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.append(0, np.cumsum(lengths))
        symbols = self._characters("".join(words))
        is_final = np.zeros(len(symbols), bool)
        max_width = lengths.max(initial=0)
        starts, rows, pair_ranks = offsets[:0], *np.zeros(
            (2, 0, max_width + 1), np.int32
        )
        for width in range(max_width, 0, -1):
            new_starts = offsets[:-1][lengths == width]
            new_rows = np.pad(
                symbols[new_starts[:, None] + np.arange(width)],
                ((0, 0), (0, 1)),
                constant_values=END_SENTINEL,
            )
            starts = np.append(starts, new_starts)
            rows = np.vstack([rows, new_rows])
            pair_ranks = np.vstack(
                [
                    pair_ranks,
                    self._ranks[self._find(new_rows, np.roll(new_rows, -1, axis=1))],
                ]
            )

            best_cols = pair_ranks.argmin(axis=1)
            is_done = pair_ranks[np.arange(len(best_cols)), best_cols] == NO_MERGE_RANK
            positions = starts[is_done, None] + np.arange(width)
            symbols[positions], is_final[positions] = rows[is_done, :-1], True
            starts, (rows, pair_ranks) = starts[~is_done], self._step(
                rows[~is_done], pair_ranks[~is_done], best_cols[~is_done]
            )
        return concat_lists(
            self._spell(symbols[is_final]), np.append(0, np.cumsum(is_final))[offsets]
        )

    def _step(
        self, rows: np.ndarray, pair_ranks: np.ndarray, best_cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``best_cols`` in each row, and update the ranks of the two pairs with the new symbol."""
        row_indices = np.arange(len(rows))
        width = rows.shape[1]
        rows[row_indices, best_cols] = self._pieces[
            self._find(rows[row_indices, best_cols], rows[row_indices, best_cols + 1])
        ]
        keep_mask = np.arange(width) != best_cols[:, None] + 1
        rows, pair_ranks = (
            matrix[keep_mask].reshape(-1, width - 1) for matrix in (rows, pair_ranks)
        )
        # For the first symbol, index -1 wraps around to the row's END_SENTINEL.
        for left in (best_cols - 1, best_cols):
            pair_ranks[row_indices, left] = self._ranks[
                self._find(rows[row_indices, left], rows[row_indices, left + 1])
            ]
        return rows, pair_ranks

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            pair_key(left.astype(np.int64), right).ravel()
        ).reshape(left.shape)

    def _characters(self, text: str) -> np.ndarray:
        indices, code_points = pd.factorize(
            np.frombuffer(text.encode("utf-32-le"), np.int32)
        )
        return np.array(
            [self._vocabulary.symbol(chr(code_point)) for code_point in code_points],
            np.int32,
        )[indices]

    def _spell(self, symbols: np.ndarray) -> pa.ListArray:
        indices, unique_symbols = pd.factorize(symbols)
        return pa.array(
            map(self._vocabulary.spell, unique_symbols.tolist()), ID_LIST_TYPE
        ).take(indices)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
