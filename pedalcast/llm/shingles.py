"""Task-local steps of the Jaccard join: shingling and per-tile matrix multiplication."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pedalcast.llm.words import split_words

# Columns shared by more than this many rows of a block are multiplied in dense panels.
SPARSE_ROWS = 16
PANEL_COLUMNS = 2048

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word n-grams as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``n`` words has a single shingle, and a text with no words has none.
    """
    for words in split_words(pc.ascii_lower(texts)):
        vocab = words.distinct.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
            words.index
        ]
        shingle_hashes = _rolling_hashes(word_hashes, n)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < n:
                yield _rolling_hashes(word_hashes[start:end], max(1, end - start))
            else:
                sorted_hashes = np.sort(shingle_hashes[start : end - n + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length of a set for prefix filtering.

    Two sets that meet the threshold have overlapping prefixes under any common ordering.
    """
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    return size - min_overlap + 1


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute ``L @ R.T`` for two blocks of the incidence matrix, whose rows are given as sets."""
    left_entries = _sort_entries_by_column(left)
    right_entries = _sort_entries_by_column(right)
    (left_rows, left_columns), (right_rows, right_columns) = left_entries, right_entries
    cursor = np.searchsorted(right_columns, left_columns, "left")
    end = np.searchsorted(right_columns, left_columns, "right")
    is_dense = end - cursor > SPARSE_ROWS
    counts = np.zeros((len(left), len(right)), np.int64)

    dense_columns = np.unique(left_columns[is_dense])
    for start in range(0, len(dense_columns), PANEL_COLUMNS):
        panel_columns = dense_columns[start : start + PANEL_COLUMNS]
        left_panel = _build_dense_panel(*left_entries, len(left), panel_columns)
        counts += (
            left_panel @ _build_dense_panel(*right_entries, len(right), panel_columns).T
        ).astype(np.int64)

    # For each remaining sparse entry, iterate over the few right rows that contain its column.
    active = ~is_dense & (cursor < end)
    while active.any():
        left_rows = left_rows[active]
        cursor = cursor[active]
        end = end[active]
        np.add.at(counts.reshape(-1), left_rows * len(right) + right_rows[cursor], 1)
        cursor += 1
        active = cursor < end
    return counts


def find_min_reachable_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest id reachable from each row and column of a tile, by label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_ids = np.minimum(
            right_ids, np.where(adjacency, left_ids[:, None], sentinel).min(axis=0)
        )
        next_left_ids = np.minimum(
            left_ids, np.where(adjacency, right_ids, sentinel).min(axis=1)
        )
        if np.array_equal(next_left_ids, left_ids):
            return left_ids, right_ids
        left_ids = next_left_ids


def _sort_entries_by_column(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column of every nonzero entry, sorted by column."""
    columns = np.concatenate(sets)
    order = np.argsort(columns)
    return np.repeat(np.arange(len(sets)), list(map(len, sets)))[order], columns[order]


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, panel_columns: np.ndarray
) -> np.ndarray:
    """Build the block's dense 0/1 incidence matrix, restricted to ``panel_columns``."""
    span = slice(
        np.searchsorted(columns, panel_columns[0]),
        np.searchsorted(columns, panel_columns[-1], "right"),
    )
    positions = np.searchsorted(panel_columns, columns[span])
    in_panel = panel_columns[positions] == columns[span]
    matrix = np.zeros((num_rows, len(panel_columns)), np.float32)
    matrix[rows[span][in_panel], positions[in_panel]] = 1
    return matrix


def _rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    window_hashes = np.full(max(0, len(hashes) - n + 1), n, np.uint64)
    for offset in range(n):
        window_hashes *= _MULTIPLIER
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return window_hashes
