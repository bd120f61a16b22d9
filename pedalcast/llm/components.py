"""Connected components implemented with DataFrame joins.

Each iteration hooks every node to its smallest neighbour, flattens the resulting trees by pointer
jumping, and contracts each tree into one node. The number of nodes with remaining edges at least
halves every two iterations, and each jump halves the tree depth, so long chains converge quickly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.joins import join_lookup
from pedalcast.operators.sizing import materialize

# Upper bound on the measured size of a parent pointer row: two ids and their column names.
_POINTER_BYTES = 64


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``root``, its component's smallest id.

    Root nodes are omitted from the result.
    """
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    while not (edges := _canonicalize_edges(edges)).isEmpty():
        parents = materialize(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        size_bytes = parents.count() * _POINTER_BYTES
        parents = _compress_paths(parents, size_bytes)
        roots = _replace_with_parents(roots, "root", parents, size_bytes).unionByName(
            parents
        )
        edges = _replace_with_parents(
            _replace_with_parents(edges, "a", parents, size_bytes),
            "b",
            parents,
            size_bytes,
        )
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger id to the smaller, and deduplicate them."""
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return materialize(edges.filter("a != b").select(*endpoints).distinct())


def _compress_paths(parents: DataFrame, size_bytes: int) -> DataFrame:
    """Apply pointer jumping until every node in the forest points directly to its root."""
    while True:
        updated = materialize(
            _replace_with_parents(
                parents.withColumn("was", F.col("root")), "root", parents, size_bytes
            )
        )
        if updated.filter("root != was").isEmpty():
            return parents
        parents = updated.drop("was")


def _replace_with_parents(
    df: DataFrame, column: str, parents: DataFrame, size_bytes: int
) -> DataFrame:
    """Replace each node id in ``column`` with its parent's id, if it has a parent."""
    lookup = parents.select(F.col("node").alias(column), F.col("root").alias("next"))
    joined = join_lookup(df, lookup, [column], df.columns, size=size_bytes)
    return joined.withColumn(column, F.coalesce("next", column)).select(*df.columns)
