"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

With one row per distinct text and one column per shingle, ``A @ A.T`` gives the overlap of every
pair of texts. Bounds derived from the set sizes prune nearly all of that product:

1. Column blocks aggregate each shingle's document frequency and return it to the row blocks.
2. Prefix filtering: matching texts must share a shingle in their *prefixes*, the rarest
   ``1 - threshold`` of each set. Texts whose prefix contains only unique shingles are pruned, as
   are columns with a single entry.
3. Texts of equal size that differ only in unique shingles, such as instances of a template, have
   the same overlap with any other text. They form an equivalence class, or *kind*, which is
   represented by a single row.
4. Representative rows are regrouped by their most frequent prefix column to co-locate near
   duplicates. Two blocks form a tile only if their prefixes overlap and their sizes allow a match.
5. Each task accumulates the overlap counts of a tile and keeps the pairs that meet the threshold.
   It emits one result per matched row rather than one per pair.

Shingle counts are pre-aggregated per block before the shuffle, and large near-duplicate clusters
are split across blocks, so no task holds an entire group. However, counting a cluster's links is
quadratic in its number of kinds. Deduplication does not need link counts, so it skips tiles whose
rows are already connected.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pedalcast.llm.frames import (
    ROW,
    nest_columns,
    text_digest,
    unnest_columns,
    text_or_empty,
)
from pedalcast.llm.products import all_links, connecting_links, find_roots
from pedalcast.llm.shingles import prefix_length, shingle_sets
from pedalcast.llm.words import lengths_to_offsets
from pedalcast.llm.workers import prepare_workers, task_count
from pedalcast.operators.joins import join_lookup
from pedalcast.operators.sizing import materialize, with_join_hint

# Target text size per row block when counting shingles. Each row adds ``_ROW_BYTES`` of overhead.
BLOCK_BYTES = 8 * 2**20
_ROW_BYTES = 128

# Ids whose rows exceed this fraction of a block are deduplicated before being shuffled into blocks.
_HOT_COLUMN_SHARE = 1 / 8

# Messages exchanged between row blocks and column blocks: 32-bit fingerprints and their counts.
_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "column_block": pa.int64(),
        "prints": pa.binary(),
        "counts": pa.binary(),
    }
)
_ROWS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "copies": pa.int64(),
        "size": pa.int64(),
        "kind": pa.binary(),
        "links_own_kind": pa.bool_(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)

# Takes the kinds, the matrix rows and the threshold, and returns the tile results.
_Product = Callable[[DataFrame, DataFrame, Fraction], DataFrame]


def jaccard_join(documents: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Two documents are linked if the
    Jaccard similarity of their ``n``-word shingle sets is greater than or equal to ``threshold``.
    The component id is the smallest id in the connected component. There are no false negatives;
    shingles are compared by 64-bit hash.

    A text with fewer than ``n`` words is a single shingle. Null or blank texts have no shingles and
    never match, even each other. Long texts are not truncated. Rows with a null id are dropped.
    Rows with the same id count as one document, represented by the text with the lowest SHA-256.
    Other columns are ignored, and empty input produces no rows.
    """
    joined = _similarity_join(documents, n, threshold, all_links)
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, unchanged.

    All documents with no words are kept. Null ids are dropped, and duplicate ids keep one row.
    """
    is_root = F.col("doc_id") == F.col("component_id")
    duplicates = _similarity_join(documents, n, threshold, connecting_links).where(
        ~is_root | (F.col("rows") > 1)
    )
    duplicates = materialize(
        duplicates.select("doc_id", F.when(is_root, F.col("digest")).alias("digest"))
    )
    nested = nest_columns(
        documents,
        doc_id=F.col("doc_id").cast("long"),
        digest=text_digest(text_or_empty()),
    )
    nested = nested.where(F.col("doc_id").isNotNull())

    unique_roots = nested.join(
        with_join_hint(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_roots = nested.join(
        with_join_hint(duplicates.dropna()), ["doc_id", "digest"], "left_semi"
    )
    deduplicated = repeated_roots.groupBy("doc_id").agg(
        F.min_by(ROW, F.to_json(ROW)).alias(ROW)
    )
    return unnest_columns(unique_roots).unionByName(unnest_columns(deduplicated))


def _similarity_join(
    documents: DataFrame, n: int, threshold: float, find_links: _Product
) -> DataFrame:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    prepare_workers(documents.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_digest(text_or_empty()).alias("digest"),
        "text",
    ).where(F.col("doc_id").isNotNull())
    doc_stats = materialize(
        texts.groupBy("doc_id").agg(
            F.min("digest").alias("digest"),
            F.count("*").alias("rows"),
            F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES).alias("bytes"),
        )
    )
    matrix = materialize(_build_matrix_rows(texts, doc_stats, n, min_similarity))
    match_summary = _summarize_matches(matrix, min_similarity, find_links)
    has_words = F.col("n_shingles") > 0
    return join_lookup(doc_stats, match_summary, ["digest"], ["doc_id"]).withColumns(
        {
            "component_id": F.when(has_words, F.col("root")).otherwise(F.col("doc_id")),
            "n_links": F.when(has_words, F.col("links")).otherwise(0),
        }
    )


def _summarize_matches(
    matrix: DataFrame, min_similarity: Fraction, find_links: _Product
) -> DataFrame:
    """Return ``n_shingles``, ``links`` per copy and the component ``root`` for each ``digest``."""
    candidates = matrix.where("prefix IS NOT NULL").groupBy("kind", "size", "prefix")
    kinds = materialize(
        candidates.agg(
            F.min("doc_id").alias("doc_id"), F.sum("copies").alias("documents")
        )
    )
    matches = find_links(kinds, matrix, min_similarity)
    # Combine the attributes of each kind with a union and one aggregation to avoid two joins.
    kind_attributes = (
        kinds.select("doc_id", "kind", "documents")
        .unionByName(matches.drop("reaches"), allowMissingColumns=True)
        .unionByName(find_roots(matches), allowMissingColumns=True)
    )
    kind_stats = kind_attributes.groupBy("doc_id").agg(
        F.max("kind").alias("kind"),
        F.max("documents").alias("documents"),
        F.sum("links").alias("outside"),
        F.min(F.coalesce("root", "doc_id")).alias("root"),
    )
    texts = join_lookup(matrix, kind_stats.drop("doc_id"), ["kind"], ["doc_id"])
    internal_links = (
        F.when(F.col("links_own_kind"), F.col("documents")).otherwise(F.col("copies"))
        - 1
    )
    is_connected = F.col("links_own_kind") | F.isnotnull("outside")
    return texts.select(
        "digest",
        F.col("size").alias("n_shingles"),
        (internal_links + F.zeroifnull("outside")).alias("links"),
        F.when(is_connected, F.col("root")).otherwise(F.col("doc_id")).alias("root"),
    )


def _build_matrix_rows(
    texts: DataFrame, doc_stats: DataFrame, n: int, min_similarity: Fraction
) -> DataFrame:
    """Build one matrix row per distinct text, keyed by the smallest id among its ``copies``.

    Match candidates also include their ``shared`` and ``prefix`` shingles.
    """
    is_hot_key = (F.col("rows") > 1) & (
        F.col("bytes") > BLOCK_BYTES * _HOT_COLUMN_SHARE
    )
    total_bytes, hot_key_count = doc_stats.agg(
        F.sum("bytes"), F.count_if(is_hot_key)
    ).first()
    if hot_key_count:
        texts = _keep_representatives(
            texts, doc_stats.where(is_hot_key).select("doc_id")
        )
    blocks = task_count(texts.sparkSession, total_bytes, BLOCK_BYTES)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    distinct_docs = doc_stats.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_docs = materialize(
        distinct_docs.select(block, "doc_id", "digest", "copies")
    )
    # Both passes reuse one shuffle of the texts, which are smaller than their shingle sets.
    text_blocks = texts.select(block, "*").groupBy("block")

    def count_block_shingles(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        doc_shingles = [shingles for _, shingles in _sets(rows, wanted, n)]
        return _count_local_shingles(rows["block"][0].as_py(), doc_shingles, blocks)

    def prune_block(rows: pa.Table, block_metadata: pa.Table) -> pa.Table:
        wanted = block_metadata.filter(pc.field("doc_id").is_valid())
        shared_counts = block_metadata.filter(pc.field("doc_id").is_null())
        return _build_pruned_rows(
            _sets(rows, wanted, n), shared_counts, blocks, min_similarity
        )

    schema = from_arrow_schema(_COUNTS_SCHEMA)
    local_counts = text_blocks.cogroup(distinct_docs.groupBy("block")).applyInArrow(
        count_block_shingles, schema
    )
    shared_counts = local_counts.groupBy("column_block").applyInArrow(
        _aggregate_shared_counts, schema
    )
    metadata = distinct_docs.unionByName(shared_counts, allowMissingColumns=True)
    return text_blocks.cogroup(metadata.groupBy("block")).applyInArrow(
        prune_block, from_arrow_schema(_ROWS_SCHEMA)
    )


def _keep_representatives(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate the given ids to their lowest-digest row, using map-side partial aggregation."""
    ids = with_join_hint(ids)
    aggregations = F.min("digest").alias("digest"), F.min_by("text", "digest").alias(
        "text"
    )
    deduplicated = (
        texts.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(*aggregations)
    )
    return texts.join(ids, "doc_id", "left_anti").unionByName(deduplicated)


def _sets(
    rows: pa.Table, wanted: pa.Table, n: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Pair each record in ``wanted`` with the shingle set of its text in ``rows``."""
    keys = zip(rows["doc_id"].to_pylist(), rows["digest"].to_pylist())
    index_by_key = {key: index for index, key in enumerate(keys)}
    records = wanted.select(["doc_id", "digest", "copies"]).to_pylist()
    indices = pa.array(
        [index_by_key[doc["doc_id"], doc["digest"]] for doc in records], pa.int64()
    )
    return zip(records, shingle_sets(rows["text"].take(indices).combine_chunks(), n))


def _count_keys(shingles: np.ndarray, blocks: int) -> np.ndarray:
    """Return compact shuffle keys: the column block in the high bits, a fingerprint in the low 32.

    Colliding shingles are counted together. This only overestimates their frequency, and does so
    consistently for all texts.
    """
    return shingles % np.uint64(blocks << 32)


def _count_local_shingles(
    block: int, doc_shingles: list[np.ndarray], blocks: int
) -> pa.Table:
    """Count shingle document frequencies in a row block, emitting one message per column block."""
    all_keys = _count_keys(
        np.concatenate([np.empty(0, np.uint64), *doc_shingles]), blocks
    )
    keys, counts = np.unique(all_keys, return_counts=True)
    column_blocks = (keys >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(column_blocks, prepend=-1))
    offsets = np.append(starts, len(keys))
    block_ids = [np.full(len(starts), block), column_blocks[starts]]
    return pa.table(
        [*block_ids, _pack_uint32(keys, offsets), _pack_uint32(counts, offsets)],
        schema=_COUNTS_SCHEMA,
    )


def _aggregate_shared_counts(messages: pa.Table) -> pa.Table:
    """Sum a column block's counts and return the totals of each row block's non-unique shingles."""
    fingerprints, offsets = _unpack_uint32(messages["prints"])
    column_indices = np.unique(fingerprints, return_inverse=True)[1]
    column_sums = np.bincount(column_indices, _unpack_uint32(messages["counts"])[0])
    doc_freqs = np.minimum(column_sums, np.iinfo(np.uint32).max)[column_indices]
    is_shared = doc_freqs > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    payload = [
        _pack_uint32(fingerprints[is_shared], offsets),
        _pack_uint32(doc_freqs[is_shared], offsets),
    ]
    shared_counts = pa.table(
        [messages["block"], messages["column_block"], *payload], schema=_COUNTS_SCHEMA
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _build_pruned_rows(
    shingled_docs: Iterator[tuple[dict, np.ndarray]],
    shared_counts: pa.Table,
    blocks: int,
    min_similarity: Fraction,
) -> pa.Table:
    shared_counts = shared_counts.sort_by("column_block")
    fingerprints, offsets = _unpack_uint32(shared_counts["prints"])
    column_blocks = np.repeat(
        shared_counts["column_block"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    # Append a sentinel larger than any key so searchsorted always returns a valid index.
    shared_keys = np.append(column_blocks << 32 | fingerprints, np.uint64(blocks << 32))
    doc_freqs = np.append(_unpack_uint32(shared_counts["counts"])[0], 1)

    rows = []
    for row, shingles in shingled_docs:
        keys = _count_keys(shingles, blocks)
        indices = np.searchsorted(shared_keys, keys)
        is_shared = shared_keys[indices] == keys
        size, shared = len(shingles), shingles[is_shared]
        # Shingles unique to this text are the rarest, so they fill the first prefix slots.
        remaining_slots = prefix_length(size, min_similarity) - (size - len(shared))
        row |= {"size": size, "kind": row["digest"], "links_own_kind": False}
        if remaining_slots > 0 and len(shared):
            prefix_indices = np.argsort(doc_freqs[indices[is_shared]], kind="stable")[
                :remaining_slots
            ]
            row |= {
                "kind": hashlib.blake2s(shared, salt=size.to_bytes(8)).digest(),
                "links_own_kind": len(shared)
                >= min_similarity * (2 * size - len(shared)),
                "shared": shared.tobytes(),
                "prefix": shared[prefix_indices].view(np.int64),
            }
        rows.append(row)
    return pa.Table.from_pylist(rows, _ROWS_SCHEMA)


def _pack_uint32(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each number into a binary array, split at ``offsets``."""
    buffers = map(
        pa.py_buffer, [(4 * offsets).astype(np.int32), numbers.astype(np.uint32)]
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack_uint32(messages: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the numbers and offsets encoded by ``_pack_uint32``."""
    numbers = np.frombuffer(b"".join(messages.to_numpy()), np.uint32)
    return numbers, lengths_to_offsets(pc.binary_length(messages).to_numpy()) // 4
