"""Split batches of texts into words within a task, without allocating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text to split at a time. A chunk can exceed this by at most one text.
CHUNK_BYTES = 2**20


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[index[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.LargeBinaryArray
    index: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Iterator[Words]:
    """Split texts on ASCII whitespace, in chunks of whole texts. Nulls are treated as empty."""
    texts = texts.fill_null("")
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(texts)]):
        word_lists = pc.ascii_split_whitespace(texts[start:end])
        words = word_lists.flatten().cast(pa.large_binary())
        # Leading or trailing whitespace produces an empty string.
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        bounds = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        yield Words(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], bounds)
    # Arrow's memory pool would retain these pages, which count against executor memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets
