"""Harmonic bin packing of tokenized documents into training sequences.

A piece that fits ``k`` times into a sequence, but not ``k + 1`` times, belongs to size class ``k``,
and a sequence of that class holds exactly ``k`` pieces. Pieces are never compared with each other,
so every task packs its own partition in a single pass, with one open sequence per class.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pedalcast.llm.frames import text_or_empty
from pedalcast.llm.repeats import split_repeats
from pedalcast.llm.tokens import ID_TYPE, TokenEncoder
from pedalcast.llm.workers import prepare_workers

# Size class of sequences that hold small pieces or leftovers from the other classes.
MIXED_SIZE_CLASS = 0

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_TOKENS_PER_BATCH = 2**19


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPackingRules:
    """Rules for splitting documents into pieces and packing them into sequences.

    Small pieces, which fit more than ``classes`` times into ``capacity``, are packed next-fit into
    mixed sequences. A piece that would waste more than the fraction ``slack`` of a sequence is
    split to exactly fill a slot of the next size class. With a slack of 0.5, only documents longer
    than a sequence are split.
    """

    capacity: int = 2048
    classes: int = 16
    slack: float = 1 / 32

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and slack not negative"
            )

    def cut(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each piece of a document with ``length`` tokens."""
        start = 0
        while start < length:
            size = min(length - start, self.capacity)
            slots = self.capacity // size
            if (
                slots <= self.classes
                and self.capacity // slots - size > self.slack * self.capacity
            ):
                size = self.capacity // (slots + 1)
            yield start, start + size
            start += size

    def fill(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the size class and pieces of each sequence as soon as it is closed."""
        mixed_pieces, remaining = [], self.capacity
        for size_class, class_pieces in self._by_class(pieces):
            if size_class != MIXED_SIZE_CLASS:
                yield size_class, class_pieces
                continue
            for piece in class_pieces:
                if len(piece.ids) > remaining:
                    yield MIXED_SIZE_CLASS, mixed_pieces
                    mixed_pieces, remaining = [], self.capacity
                mixed_pieces.append(piece)
                remaining -= len(piece.ids)
        if mixed_pieces:
            yield MIXED_SIZE_CLASS, mixed_pieces

    def _by_class(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield full sequences by size class, and all other pieces as ``MIXED_SIZE_CLASS``."""
        open_sequences = defaultdict(list)
        for piece in pieces:
            size_class = self.capacity // len(piece.ids)
            if size_class > self.classes:
                yield MIXED_SIZE_CLASS, [piece]
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)
        for size_class in sorted(open_sequences):
            yield MIXED_SIZE_CLASS, open_sequences[size_class]


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    rules: HarmonicPackingRules = HarmonicPackingRules(),
    pad_id: int = 0,
    lane_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize and pack the ``text`` of each ``doc_id``, and return one row per sequence.

    The output columns are ``sequence_id``, ``size_class``, ``n_tokens`` (excluding padding),
    ``ids`` (as ``ID_TYPE`` bytes) and ``pieces``. Each piece has its ``doc_id``, its ``start`` in
    the document, its ``length``, the document's token count ``doc_tokens`` and its ``offset`` in
    the sequence. A sequence is padded to the capacity unless its length is a power of two.
    Sequence ids are unique but not consecutive.

    Documents are hash-partitioned into about ``lane_bytes`` of text per partition and sorted within
    partitions, so the result is independent of input partitioning and task retries. Even
    duplicates of a single row are spread across partitions.

    A null or empty text is encoded as just the end token id. A long text is split into as many
    pieces as needed. Every row is packed, including duplicates and rows with a null id. Other
    columns are ignored, and an empty input produces no sequences.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    texts, total_bytes = split_repeats(texts, lane_bytes)
    num_partitions = math.ceil((total_bytes or 1) / lane_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = first_batch["lane"][0].as_py()
        pieces = (
            Piece(doc_id, start, len(ids), ids[start:end])
            for batch in chain([first_batch], batches)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
            for start, end in rules.cut(len(ids))
        )
        sequences = (
            {
                "sequence_id": index * num_partitions + partition_id,
                "size_class": size_class,
            }
            | _build_sequence(sequence_pieces, rules.capacity, pad_id)
            for index, (size_class, sequence_pieces) in enumerate(rules.fill(pieces))
        )
        for batch_rows in batched(
            sequences, math.ceil(_TOKENS_PER_BATCH / rules.capacity)
        ):
            yield pa.RecordBatch.from_pylist(list(batch_rows), _SEQUENCES_SCHEMA)

    texts = texts.withColumn(
        "lane", F.pmod(F.xxhash64(*texts.columns), F.lit(num_partitions)).cast("int")
    )
    partitioned = texts.repartitionById(num_partitions, "lane").sortWithinPartitions(
        "doc_id", "text"
    )
    return partitioned.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA))


def _build_sequence(pieces: list[Piece], capacity: int, pad_id: int) -> dict:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, ID_TYPE
    )
    piece_metadata = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    ids = np.concatenate([*(piece.ids for piece in pieces), padding])
    return {"n_tokens": n_tokens, "ids": ids.tobytes(), "pieces": piece_metadata}
