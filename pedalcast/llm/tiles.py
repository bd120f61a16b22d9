"""Shared vector search utilities: split the work into tiles and tree-merge their top-k results.

Queries are grouped into blocks and candidates into shards; a tile is one block against one shard.
Blocks are broadcast in waves of bounded size, so the corpus is read once per wave, not replicated.
A task emits only ``k`` hits per query, so heavily duplicated vectors add no extra cost.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.words import lengths_to_offsets
from pedalcast.llm.workers import prepare_workers
from pedalcast.operators.sizing import BROADCAST_BYTES, materialize

# Number of vector components per block or shard, and of scores a task holds in memory at once.
BLOCK_VALUES = 2**19
PANEL_SCORES = 2**20

# Number of query blocks that fit within the broadcast size limit, at eight bytes per component.
BLOCKS_PER_WAVE = BROADCAST_BYTES // (8 * BLOCK_VALUES)

# Number of top-k lists per query that are combined at each node of the merge tree.
FAN_IN = 32

# Per-row overhead in addition to the vector, measured in components.
_ROW_VALUES = 8

# Maps a shard to a function that returns a cost matrix with one row per query. Lower is better.
Scorer = Callable[[pa.StructArray], Callable[[np.ndarray], np.ndarray]]


class VectorBlocks(NamedTuple):
    """Vectors grouped into blocks, with the block count (``lists``) and maximum ``dimension``.

    Each row has a block's ``number`` and its ``members``: ``id`` and ``vector``, sorted by id.
    """

    rows: DataFrame
    lists: int
    dimension: int

    def stored(self) -> Self:
        """Return the same blocks, materialized to the shared folder."""
        return self._replace(rows=materialize(self.rows))


class _TopKLists(NamedTuple):
    """The ``costs`` and ``ids`` of the best hits so far, with one row per query in a block."""

    costs: np.ndarray
    ids: np.ndarray

    def merged(self, other: Self, k: int) -> Self:
        costs = np.hstack([self.costs, other.costs])
        ids = np.hstack([self.ids, other.ids])
        top_indices = np.lexsort((ids, costs))[:, :k]
        return _TopKLists(
            np.take_along_axis(costs, top_indices, 1),
            np.take_along_axis(ids, top_indices, 1),
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and an ``embedding`` of only finite values."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.filter(F.col("vec_id").isNotNull() & is_finite)


def build_vector_blocks(df: DataFrame) -> VectorBlocks:
    """Group valid vectors into blocks of about ``BLOCK_VALUES`` components.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    rows = filter_valid_vectors(df).select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    )
    num_rows, max_length = rows.agg(
        F.count("*"), F.max(F.array_size("embedding"))
    ).first()
    dimension = max_length or 1
    num_blocks = max(1, math.ceil(num_rows * (dimension + _ROW_VALUES) / BLOCK_VALUES))
    partitioned = rows.withColumn(
        "number", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    ).repartition("number")
    deduplicated = partitioned.groupBy("number", "id").agg(
        F.min("embedding").alias("vector")
    )
    members = F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("members")
    return VectorBlocks(
        deduplicated.groupBy("number").agg(members), num_blocks, dimension
    )


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of an int64 or float64 matrix, zero-padded to ``dimension``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros(
        (len(vectors), dimension), np.int64 if values.dtype.kind == "i" else float
    )
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def lowest(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` lowest costs, unsorted. Ties favour lower indices."""
    k = min(k, costs.shape[1])
    kth_cost = np.partition(costs, k - 1, axis=1)[:, [k - 1]]
    is_lower = costs < kth_cost
    is_tied = costs == kth_cost
    remaining = k - is_lower.sum(axis=1, keepdims=True)
    is_selected = is_lower | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    )
    return np.nonzero(is_selected)[1].reshape(-1, k)


def search_tiles(
    queries: VectorBlocks,
    corpus: VectorBlocks,
    scorer: Scorer,
    cost_type: str,
    k: int,
    skip_own: bool,
) -> DataFrame:
    """Return the ``k`` lowest-cost corpus vectors for each query.

    The output columns are ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``cost``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_workers(corpus.rows.sparkSession)
    dimension = max(queries.dimension, corpus.dimension)

    fetch_k = k + skip_own

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search one partition's tiles and merge their hits, forming the merge tree's leaves."""
        results_by_block = {}
        for batch in batches:
            for tile in batch.to_struct_array():
                block_id = tile["block"].as_py()
                block = tile["queries"].values
                top_k = _search_tile(
                    block, tile["candidates"].values, scorer, dimension, fetch_k
                )
                if block_id in results_by_block:
                    top_k = top_k.merged(results_by_block[block_id][0], fetch_k)
                results_by_block[block_id] = (
                    top_k,
                    np.array(block.field("id")),
                    tile["shard"].as_py(),
                )
        for top_k, query_ids, node in results_by_block.values():
            yield _as_batch(top_k, query_ids, node, skip_own)

    blocks = queries.rows.toDF("block", "queries")
    shards = corpus.rows.toDF("shard", "candidates")
    schema = (
        f"query_id long, node long, best array<struct<cost: {cost_type}, vec_id: long>>"
    )
    wave_results = []
    for block_ids in batched(range(queries.lists), BLOCKS_PER_WAVE):
        wave_blocks = F.broadcast(blocks.filter(F.col("block").isin(*block_ids)))
        tiles = shards.withColumn("block", F.explode(F.lit(list(block_ids)))).join(
            wave_blocks, "block"
        )
        wave_results.append(
            materialize(
                _tree_merge(tiles.mapInArrow(search_partition, schema), corpus.lists, k)
            )
        )
    hits = reduce(DataFrame.union, wave_results).select(
        "query_id", F.posexplode("best")
    )
    return hits.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.cost"
    )


def _search_tile(
    block: pa.StructArray, shard: pa.StructArray, scorer: Scorer, dimension: int, k: int
) -> _TopKLists:
    compute_costs = scorer(shard)
    ids = shard.field("id").to_numpy()
    queries = as_matrix(block.field("vector"), dimension)
    panel_rows = math.ceil(PANEL_SCORES / len(ids))
    panel_results = []
    for start in range(0, len(queries), panel_rows):
        costs = compute_costs(queries[start : start + panel_rows])
        top_indices = lowest(costs, k)
        panel_results.append(
            (np.take_along_axis(costs, top_indices, 1), ids[top_indices])
        )
    return _TopKLists(*map(np.vstack, zip(*panel_results)))


def _as_batch(
    lists: _TopKLists, query_ids: np.ndarray, node: int, skip_own: bool
) -> pa.RecordBatch:
    mask = (lists.ids != query_ids[:, None]) | (not skip_own)
    hits = pa.StructArray.from_arrays(
        [lists.costs[mask], lists.ids[mask]], ["cost", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(
        lengths_to_offsets(mask.sum(axis=1)).astype(np.int32), hits
    )
    return pa.record_batch(
        {"query_id": query_ids, "node": np.full(len(top_k), node), "best": top_k}
    )


def _tree_merge(lists: DataFrame, num_nodes: int, k: int) -> DataFrame:
    """Merge each query's top-k lists level by level, ``FAN_IN`` at a time, into one sorted list."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    merged = lists.groupBy("query_id", F.expr(f"node DIV {FAN_IN}").alias("node")).agg(
        top_k
    )
    return (
        merged
        if num_nodes <= FAN_IN
        else _tree_merge(merged, math.ceil(num_nodes / FAN_IN), k)
    )
