"""Direct-mapped cache of token ids per word, backed by fixed-size flat arrays.

Each word hashes to one slot and evicts its previous entry. The slot stores the word's bytes, so
there are no false hits. Lookups do not allocate a Python object per word.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The cache takes about 50 MB with 16-bit token ids.
SLOT_BITS = 20

# A slot fits a word shorter than KEY_BYTES with up to SLOT_IDS ids. Longer words rarely repeat.
KEY_BYTES = 24
SLOT_IDS = 12

# 2**64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordTokenIds(NamedTuple):
    """Flattened token ids: word ``i`` maps to ``ids[starts[i] : starts[i] + lengths[i]]``."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class WordCache:
    """Caches the token ids of recently seen words for a single tokenizer."""

    def __init__(self, largest_id: int):
        self._shift = np.uint64(64 - SLOT_BITS)
        self._keys = np.zeros((2**SLOT_BITS, KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((2**SLOT_BITS, SLOT_IDS), np.min_scalar_type(largest_id))
        self._lengths = np.zeros(2**SLOT_BITS, np.uint8)

    def spell(
        self,
        words: pa.LargeBinaryArray,
        encode: Callable[[pa.LargeBinaryArray], WordTokenIds],
    ) -> WordTokenIds:
        """Look up token ids, calling ``encode`` for cache misses. Words must not contain spaces."""
        keys = _as_keys(words)
        is_short = pc.binary_length(words).to_numpy() < KEY_BYTES
        slots = self._slots(keys)
        misses = np.flatnonzero(
            (self._keys.take(slots, axis=0) != keys).any(axis=1) | ~is_short
        )
        encoded = encode(words.take(misses))

        ids = np.concatenate([self._ids.take(slots, axis=0).ravel(), encoded.ids])
        starts = np.arange(len(words)) * SLOT_IDS
        lengths = self._lengths[slots].astype(np.int64)
        starts[misses], lengths[misses] = (
            len(words) * SLOT_IDS + encoded.starts,
            encoded.lengths,
        )

        cacheable = misses[is_short[misses] & (encoded.lengths <= SLOT_IDS)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_indices]
        self._keys[target_slots], self._lengths[target_slots] = (
            keys[to_insert],
            lengths[to_insert],
        )
        self._ids[target_slots] = ids.take(
            starts[to_insert, None] + np.arange(SLOT_IDS), mode="clip"
        )
        return WordTokenIds(ids, starts, lengths)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = (hashes ^ (hashes >> 32) ^ part) * _MULTIPLIER
        return (hashes >> self._shift).astype(np.int64)


def _as_keys(words: pa.LargeBinaryArray) -> np.ndarray:
    """Pack each word into a uint64 row, space-padded so that it cannot match an empty slot."""
    padded = pc.ascii_rpad(
        pc.binary_slice(words, 0, KEY_BYTES).view(pa.large_string()), KEY_BYTES
    )
    parts = KEY_BYTES // 8
    return np.frombuffer(padded.buffers()[2], np.uint64, len(words) * parts).reshape(
        -1, parts
    )
