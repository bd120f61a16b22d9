"""Tiled matrix product for the Jaccard join: select candidate tiles and compute their links.

Each row of ``kinds`` represents a group of duplicate texts. It has a ``doc_id``, the number of
``documents`` in the group, the ``size`` of its shingle set and its ``prefix`` columns; its
``shared`` shingles are stored in ``matrix``. The blocking key is a row's hottest prefix column,
which co-locates near duplicates. Two blocks form a tile only if they pass the prefix and size
filters.

The output has one record per tile and linked row, with the smallest id reachable within the tile
(``reaches``) and the number of ``links``. Individual pairs never leave the task.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pedalcast.llm.components import find_connected_components
from pedalcast.llm.shingles import overlap_counts, find_min_reachable_ids
from pedalcast.operators.joins import join_lookup
from pedalcast.operators.sizing import materialize, with_join_hint

# Soft limits on the number of shingles and rows on one side of a tile.
TILE_SHINGLES = 2**19
TILE_ROWS = 1024

# A prefix column is hot if the rows that share it fill more than this many blocks.
HOT_COLUMN_BLOCKS = 4

# Rounds of random blocking for hot columns. Blocks from one round connect those from another.
_BLOCKING_ROUNDS = 2

_LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "reaches": pa.int64(), "links": pa.int64()}
)


def all_links(kinds: DataFrame, matrix: DataFrame, least: Fraction) -> DataFrame:
    """Compute every candidate tile, so that a row's ``links`` sum to its total link count.

    Rows are linked if their Jaccard similarity reaches the threshold ``least``. In a large cluster
    of near duplicates every block pair is a candidate, so the cost is quadratic in its rows.
    """
    return _find_cross_component_links(_find_anchored_candidates(kinds), matrix, least)


def connecting_links(kinds: DataFrame, matrix: DataFrame, least: Fraction) -> DataFrame:
    """Return links with the same components as ``all_links``, without valid ``links`` counts.

    Rows with hot columns are first assigned to random blocks, each multiplied only with itself.
    This takes linear time and connects nearly all near duplicates. A component that then fills a
    block is labelled in the ``clan`` column, and tiles within it are skipped because their rows
    are already connected. All other rows are still compared with every candidate block, so the
    components are exact. Rows that share a hot column but are not linked form no large component,
    so their cost remains quadratic.
    """
    candidates = _find_anchored_candidates(kinds)
    hot_rows = candidates.where(F.array_size("crowded") > 0)
    if hot_rows.isEmpty():
        return _find_cross_component_links(candidates, matrix, least)
    star_graph = _to_star_graph(
        materialize(_find_intra_block_links(hot_rows, matrix, least))
    )
    candidates = join_lookup(
        candidates.drop("clan"),
        _find_large_components(star_graph),
        ["doc_id"],
        ["doc_id"],
    )
    return star_graph.unionByName(
        _find_cross_component_links(materialize(candidates), matrix, least)
    )


def find_roots(tile_links: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``doc_id`` that is connected to a smaller id."""
    edges = tile_links.select(F.col("doc_id").alias("a"), F.col("reaches").alias("b"))
    return find_connected_components(edges).withColumnRenamed("node", "doc_id")


def _find_anchored_candidates(kinds: DataFrame) -> DataFrame:
    """Return the rows that share a prefix column with another row, with ``clan`` set to null.

    Each row has its shared prefix ``columns``, the hot ones among them (``crowded``), the hottest
    as its blocking key (``anchor``), and the ``load`` that it adds to a block.
    """
    load = F.greatest("size", F.lit(TILE_SHINGLES // TILE_ROWS)).alias("load")
    entries = kinds.select(
        "doc_id", "documents", load, F.explode("prefix").alias("column")
    )
    column_stats = entries.groupBy("column").agg(
        F.sum("load").alias("busy"), F.count("*").alias("rows")
    )
    shared_columns = column_stats.where("rows > 1").drop("rows")
    entries = join_lookup(entries, shared_columns, ["column"], ["doc_id"], "inner")
    is_hot = F.col("busy") > HOT_COLUMN_BLOCKS * TILE_SHINGLES
    candidates = entries.groupBy("doc_id", "documents", "load").agg(
        F.max(F.struct("busy", "column"))["column"].alias("anchor"),
        F.collect_list("column").alias("columns"),
        F.sort_array(F.collect_list(F.when(is_hot, F.col("column")))).alias("crowded"),
    )
    return materialize(candidates).withColumn("clan", F.lit(None).cast("long"))


def _find_intra_block_links(
    hot_rows: DataFrame, matrix: DataFrame, least: Fraction
) -> DataFrame:
    """Find links within blocks, using one of a row's hot columns as its blocking key per round."""
    replicated = hot_rows.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.lit(_BLOCKING_ROUNDS)))
    )
    key_index = F.pmod(F.xxhash64("deal", "doc_id"), F.array_size("crowded")).cast(
        "int"
    )
    assigned = _assign_blocks(
        replicated.withColumn("anchor", F.get("crowded", key_index)), "anchor", "deal"
    )
    return _multiply(_build_diagonal_tiles(_build_blocks(assigned, matrix)), least)


def _to_star_graph(tile_links: DataFrame) -> DataFrame:
    """Return one record per linked row, with ``reaches`` set to the root of its component."""
    endpoints = F.explode(F.array("doc_id", "root")).alias("doc_id")
    edges = find_roots(tile_links).select(endpoints, F.col("root").alias("reaches"))
    return materialize(
        edges.groupBy("doc_id", "reaches").agg(F.count("*").alias("links"))
    )


def _find_large_components(star_graph: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in a component that fills a block, with its root as ``clan``."""
    large_roots = star_graph.where(
        (F.col("doc_id") == F.col("reaches")) & (F.col("links") >= TILE_ROWS)
    )
    members = join_lookup(
        star_graph, large_roots.select("reaches"), ["reaches"], ["doc_id"], "inner"
    )
    return members.select("doc_id", F.col("reaches").alias("clan"))


def _find_cross_component_links(
    rows: DataFrame, matrix: DataFrame, least: Fraction
) -> DataFrame:
    """Compute the links of all candidate tiles, except those within one known large component."""
    assigned = materialize(_assign_blocks(rows.drop("crowded"), "anchor", "clan"))
    blocks = _build_blocks(assigned, matrix)
    left = blocks.select(F.col("block").alias("first"), F.col("rows").alias("left"))
    right = blocks.select(F.col("block").alias("second"), F.col("rows").alias("right"))
    pairs = _find_candidate_block_pairs(assigned).join(left.hint("merge"), "first")
    pairs = pairs.join(right.hint("merge"), "second")
    for size_col, other_size_col in (
        ("left.size", "right.size"),
        ("right.size", "left.size"),
    ):
        max_size = F.array_max(size_col)
        min_size = F.array_min(other_size_col)
        pairs = pairs.where(max_size * least.denominator >= min_size * least.numerator)
    tiles = _build_diagonal_tiles(blocks.where("clan IS NULL")).unionByName(
        pairs.select("left", "right")
    )
    return materialize(_multiply(tiles, least))


def _assign_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """Add a ``block`` id, salting rows with equal keys into as few blocks as their load needs."""
    rows = rows.withColumn("group", F.xxhash64(*keys))
    block_counts = rows.groupBy("group").agg(
        F.ceil(F.sum("load") / TILE_SHINGLES).alias("blocks")
    )
    rows = join_lookup(rows, block_counts.where("blocks > 1"), ["group"], ["doc_id"])
    salt = F.pmod(F.xxhash64("group", "doc_id"), F.col("blocks"))
    return rows.withColumn("block", F.xxhash64("group", salt)).drop("group", "blocks")


def _build_blocks(assigned: DataFrame, matrix: DataFrame) -> DataFrame:
    """Collect the matrix ``rows`` of each ``block``, along with its component label ``clan``."""
    assignments = with_join_hint(
        assigned.select("doc_id", "documents", "block", "clan")
    )
    rows = F.collect_list(F.struct("doc_id", "documents", "size", "shared")).alias(
        "rows"
    )
    return (
        matrix.join(assignments, "doc_id")
        .groupBy("block")
        .agg(F.max("clan").alias("clan"), rows)
    )


def _build_diagonal_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each multi-row block with itself, represented as a tile whose ``right`` side is null."""
    right = F.lit(None).cast(blocks.schema["rows"].dataType).alias("right")
    return blocks.where(F.array_size("rows") > 1).select(
        F.col("rows").alias("left"), right
    )


def _find_candidate_block_pairs(assigned: DataFrame) -> DataFrame:
    """Return distinct ``first``/``second`` block pairs sharing a prefix column but no ``clan``."""
    # A block outside any large component is treated as its own component.
    member = F.struct(
        F.coalesce("clan", "block").alias("party"), F.col("block").alias("first")
    )
    entries = assigned.select(
        member.alias("member"), F.explode("columns").alias("column")
    )
    postings = entries.groupBy("column").agg(
        F.sort_array(F.collect_set("member")).alias("members")
    )
    postings = postings.where(
        F.array_min("members.party") < F.array_max("members.party")
    )
    array_cols = {"parties": F.col("members.party"), "blocks": F.col("members.first")}
    exploded = (
        postings.select("members")
        .distinct()
        .withColumns(array_cols)
        .select(*array_cols, F.inline("members"))
    )
    preceding_blocks = F.slice(
        "blocks", 1, F.array_position("parties", F.col("party")).cast("int") - 1
    )
    return exploded.select(
        "first", F.explode(preceding_blocks).alias("second")
    ).distinct()


def _multiply(tiles: DataFrame, least: Fraction) -> DataFrame:
    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                row
                for tile in batch.to_pylist()
                for row in _compute_tile_links(least, **tile)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(links, pa.struct(_LINKS_SCHEMA))
            )

    return tiles.mapInArrow(multiply_tiles, from_arrow_schema(_LINKS_SCHEMA))


def _compute_tile_links(
    least: Fraction, left: list[dict], right: list[dict] | None
) -> Iterator[tuple]:
    left_ids, left_weights, left_sizes, left_sets = _unpack_block(left)
    right_ids, right_weights, right_sizes, right_sets = _unpack_block(right or left)
    overlaps = overlap_counts(left_sets, right_sets)
    union_sizes = left_sizes[:, None] + right_sizes - overlaps
    adjacency = overlaps * least.denominator >= union_sizes * least.numerator
    is_self_pair = left_ids[:, None] == right_ids
    left_roots, right_roots = find_min_reachable_ids(
        adjacency | is_self_pair, left_ids, right_ids
    )
    adjacency &= ~is_self_pair
    results = list(
        zip(
            left_ids.tolist(), left_roots.tolist(), (adjacency @ right_weights).tolist()
        )
    )
    if right:
        results += zip(
            right_ids.tolist(),
            right_roots.tolist(),
            (left_weights @ adjacency).tolist(),
        )
    return (
        (doc_id, root, link_count) for doc_id, root, link_count in results if link_count
    )


def _unpack_block(
    rows: list[dict],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the ids, document counts, set sizes and shared shingles of a block's rows."""
    metadata = np.array(
        [(row["doc_id"], row["documents"], row["size"]) for row in rows]
    )
    return *metadata.T, [np.frombuffer(row["shared"], np.uint64) for row in rows]
