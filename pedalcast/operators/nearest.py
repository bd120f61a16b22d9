"""Exact nearest-neighbor search on planar coordinates, without a cross join of points and sites.

A small set of sites is broadcast as a k-d tree and queried without shuffling the points. A large
set is partitioned into tiles using joins, and each point searches only the tiles that can contain
its nearest site. Both strategies return the same result at any distance; ties go to the lowest id.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pedalcast.functions.numeric import all_finite, euclidean_distance
from pedalcast.operators import kdtree
from pedalcast.operators.joins import SALT_COLUMN, join_lookup, salted
from pedalcast.operators.sizing import materialize, with_join_hint

# Pickle the k-d tree module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

# Maximum number of sites per k-d tree, broadcast or per tile. A tree of this size takes 36 MB.
MAX_SITES_PER_TREE = 2**18

# A tile queried by more points than this is salted across several tasks.
POINTS_PER_TASK = 100_000

# Maximum number of bins per axis in one split of an oversized tile.
_MAX_SPLITS = 16

_NEAREST_SCHEMA = StructType().add("distance", "double").add("site", "long")


class SiteIndex:
    """A reusable spatial index for nearest-site queries.

    ``sites`` has an integer ``site`` and coordinates ``x``, ``y``; rows missing any are ignored.
    With ``by``, a point only matches sites with the same values in those columns. ``offers`` is a
    bitmask of up to 63 bits per site, such as its sensors or its hours, that queries can filter on.
    """

    def __init__(
        self,
        sites: DataFrame,
        by: Sequence[str] = (),
        offers: Column | int = 1,
        sites_per_tree: int = MAX_SITES_PER_TREE,
        points_per_task: int = POINTS_PER_TASK,
    ):
        self._by = list(by)
        self._tile = [*by, "tile"]
        self._request = [*by, "x", "y", "needs"]
        self._points_per_task = points_per_task
        sites = sites.filter(all_finite("x", "y")).dropna(subset=[*by, "site"])
        sites = sites.select(*by, "site", "x", "y", _to_bitmask(offers).alias("offers"))
        self._tree = None if by else _broadcast_tree(sites, sites_per_tree)
        if self._tree is None:
            self._sites, self._levels = self._cut_into_tiles(sites, sites_per_tree)

    def with_nearest(
        self,
        points: DataFrame,
        output_col: str = "nearest",
        needs: Column | int = 1,
        other_spot: bool = False,
    ) -> DataFrame:
        """Add the nearest site to each row's ``x``, ``y`` as a struct of ``distance`` and ``site``.

        Only sites whose ``offers`` bitmask overlaps ``needs`` qualify, and ``other_spot`` excludes
        those at the row's own coordinates. The struct is null without coordinates or a match.
        """
        queries = points.withColumn("needs", _to_bitmask(needs))
        if self._tree is not None:
            result = self._search_tree(queries, output_col, other_spot)
        elif not self._levels:
            result = self._search_tiles(
                queries.withColumn("tile", F.lit("")), output_col, other_spot
            )
        else:
            neighbors = self._search_levels(queries, output_col, other_spot)
            result = join_lookup(
                queries, neighbors, self._request, spread_by=points.columns
            )
        return result.select(*points.columns, output_col)

    def _cut_into_tiles(
        self, sites: DataFrame, max_sites: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Split tiles until none is oversized. Return the tiled sites and each level's bounds.

        Each tile is split within its own bounding box, so an outlier coordinate costs one extra
        split and dense areas are split more often than sparse ones.
        """
        root_tile = {"parent": F.lit(""), "tile": F.lit("")}
        if (
            sites.groupBy(*self._by)
            .count()
            .filter(F.col("count") > max_sites)
            .isEmpty()
        ):
            return sites.withColumns(root_tile), []
        should_split = F.expr(
            f"sites > {max_sites} AND (`left` < `right` OR bottom < top)"
        )
        num_bins = F.least(
            F.ceil(F.sqrt(4 * F.col("sites") / max_sites)), F.lit(_MAX_SPLITS)
        )
        num_bins = F.when(should_split, num_bins).otherwise(1)
        x_bin = _bin_index("x", "left", "right", num_bins)
        y_bin = _bin_index("y", "bottom", "top", num_bins)
        child_tile = {
            "parent": F.col("tile"),
            "tile": F.concat_ws("/", "tile", x_bin, y_bin),
        }

        sites = materialize(self._contenders(sites).withColumns(root_tile))
        tile_bounds = with_join_hint(self._outlines(sites))
        levels = []
        while not tile_bounds.filter(should_split).isEmpty():
            retiled = (
                sites.drop("parent")
                .join(tile_bounds, self._tile)
                .withColumns(child_tile)
            )
            sites = materialize(retiled.select(*sites.columns))
            tile_bounds = with_join_hint(self._outlines(sites))
            levels.append(tile_bounds)
        return sites, levels

    def _contenders(self, sites: DataFrame) -> DataFrame:
        """Deduplicate co-located sites, keeping the lowest id for each bit of ``offers``.

        Splitting cannot separate these sites, and only the lowest id can win the tie-break.
        """
        set_bits = F.expr("filter(sequence(0, 62), bit -> bit_get(offers, bit) = 1)")
        return (
            sites.withColumn("bit", F.explode(set_bits))
            .groupBy(*self._by, "x", "y", "bit")
            .agg(F.min("site").alias("site"))
            .groupBy(*self._by, "x", "y", "site")
            .agg(F.expr("bit_or(shiftleft(1L, bit)) AS offers"))
        )

    def _outlines(self, sites: DataFrame) -> DataFrame:
        """Compute each tile's site count, bounding box and combined ``offers`` bitmask."""
        return sites.groupBy(*self._tile, "parent").agg(
            F.count("*").alias("sites"),
            F.min("x").alias("left"),
            F.max("x").alias("right"),
            F.min("y").alias("bottom"),
            F.max("y").alias("top"),
            F.bit_or("offers").alias("offered"),
        )

    def _search_levels(
        self, queries: DataFrame, output_col: str, other_spot: bool
    ) -> DataFrame:
        """Search the tile hierarchy, deduplicating queries so a hot location is searched once.

        Each query searches its closest tile first. It searches another tile only if that tile is
        no farther away than the site already found, which happens near tile boundaries.
        """
        closest_tiles = (
            queries.filter(all_finite("x", "y")).select(*self._request).distinct()
        )
        closest_tiles = closest_tiles.withColumn("tile", F.lit(""))
        for tile_bounds in self._levels:
            child_tiles = self._parts(closest_tiles, tile_bounds).groupBy(
                *self._request
            )
            closest_tiles = child_tiles.agg(
                F.min(F.struct("to_tile", "tile"))["tile"].alias("tile")
            )
        first_pass = materialize(
            self._search_tiles(materialize(closest_tiles), output_col, other_spot)
        )

        search_radius = F.coalesce(f"{output_col}.distance", F.lit(math.inf))
        other_tiles = first_pass.withColumns(
            {"searched": F.col("tile"), "tile": F.lit("")}
        )
        for tile_bounds in self._levels:
            other_tiles = (
                self._parts(other_tiles, tile_bounds)
                .filter(F.col("to_tile") <= search_radius)
                .drop("to_tile")
            )
        other_tiles = materialize(
            other_tiles.filter("tile != searched").select(*self._request, "tile")
        )
        candidates = first_pass.unionByName(
            self._search_tiles(other_tiles, output_col, other_spot)
        )
        return candidates.groupBy(*self._request).agg(
            F.min(output_col).alias(output_col)
        )

    def _parts(self, queries: DataFrame, tile_bounds: DataFrame) -> DataFrame:
        """Expand each query to its child tiles matching ``needs``, adding distance ``to_tile``."""
        child_tiles = queries.withColumnRenamed("tile", "parent").join(
            tile_bounds, [*self._by, "parent"]
        )
        tile_distance = euclidean_distance(
            _distance_to_interval("x", "left", "right"),
            _distance_to_interval("y", "bottom", "top"),
        )
        matching_tiles = child_tiles.filter("(offered & needs) != 0")
        return matching_tiles.select(*queries.columns, tile_distance.alias("to_tile"))

    def _search_tree(
        self, queries: DataFrame, output_col: str, other_spot: bool
    ) -> DataFrame:
        """Find each query's nearest site in the broadcast k-d tree."""
        tree = self._tree

        @F.arrow_udf(_NEAREST_SCHEMA)
        def nearest_site(x: pa.Array, y: pa.Array, needs: pa.Array) -> pa.Array:
            return kdtree.search(tree.value, x, y, needs, other_spot)

        return queries.withColumn(output_col, nearest_site("x", "y", "needs"))

    def _search_tiles(
        self, queries: DataFrame, output_col: str, other_spot: bool
    ) -> DataFrame:
        """Find each query's nearest site within its assigned tile."""

        def search_tile(points: pa.Table, sites: pa.Table) -> pa.Table:
            tree = kdtree.build_tree(sites if len(points) else sites[:0])
            nearest = kdtree.search(
                tree, points["x"], points["y"], points["needs"], other_spot
            )
            return points.append_column(output_col, nearest)

        sides = salted(
            queries, self._sites, self._tile, queries.columns, self._points_per_task
        )
        schema = StructType(
            [*sides[0].schema.fields, StructField(output_col, _NEAREST_SCHEMA)]
        )
        # The tile columns of both sides share a lineage. Re-alias them to avoid ambiguous columns.
        points, sites = (
            side.toDF(*side.columns).groupBy(*self._tile, SALT_COLUMN) for side in sides
        )
        return points.cogroup(sites).applyInArrow(search_tile, schema)


def join_sites_within_radius(
    points: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Join each point to the sites at most ``radius`` away, adding ``site`` and ``distance``.

    This is an equi-join on grid cells one radius wide. Each site is replicated to the cells its
    radius can overlap, so the number of candidate pairs stays proportional to the output.
    """
    # Pad the radius slightly so floating-point error cannot put a matching pair two cells apart.
    cell_width = radius * (1 + 1e-9)

    def cell_index(coordinate: str) -> Column:
        return F.rint(F.col(coordinate) / cell_width)

    def explode_neighbor_cells(coordinate: str) -> Column:
        cells = F.array(*[cell_index(coordinate) + offset for offset in (-1, 0, 1)])
        return F.explode(F.array_distinct(cells))

    site_cells = (
        sites.filter(all_finite("x", "y"))
        .withColumn("_column", explode_neighbor_cells("x"))
        .withColumn("_row", explode_neighbor_cells("y"))
        .select(
            "_column", "_row", "site", F.col("x").alias("_x"), F.col("y").alias("_y")
        )
    )
    point_cells = points.filter(all_finite("x", "y")).withColumns(
        {"_column": cell_index("x"), "_row": cell_index("y")}
    )
    distance = euclidean_distance(F.col("x") - F.col("_x"), F.col("y") - F.col("_y"))
    pairs = join_lookup(
        point_cells, site_cells, ["_column", "_row"], points.columns, how="inner"
    )
    return pairs.select(*points.columns, "site", distance.alias("distance")).filter(
        F.col("distance") <= radius
    )


def _to_bitmask(bits: Column | int) -> Column:
    return F.zeroifnull(F.lit(bits)).cast("long")


def _broadcast_tree(sites: DataFrame, max_sites: int) -> Broadcast | None:
    """Broadcast a k-d tree of all sites, or return None if there are more than ``max_sites``."""
    collected_sites = sites.limit(max_sites + 1).toArrow()
    if len(collected_sites) > max_sites:
        return None
    return sites.sparkSession.sparkContext.broadcast(kdtree.build_tree(collected_sites))


def _bin_index(coordinate: str, low: str, high: str, num_bins: Column) -> Column:
    """Return the index of the coordinate's equal-width bin between ``low`` and ``high``."""
    fraction = F.try_divide(
        F.col(coordinate) / 2 - F.col(low) / 2, F.col(high) / 2 - F.col(low) / 2
    )
    return F.least(F.floor(F.coalesce(fraction, F.lit(0.0)) * num_bins), num_bins - 1)


def _distance_to_interval(coordinate: str, low: str, high: str) -> Column:
    """Return the distance from the coordinate to ``[low, high]``, or 0 if it is inside."""
    return F.greatest(
        F.col(low) - F.col(coordinate), F.col(coordinate) - F.col(high), F.lit(0.0)
    )
