"""Match accidents with weather stations by distance."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import (
    CASE,
    CATEGORICAL_COLUMNS,
    LABEL,
    MAGNITUDE_CODES,
    MEASURES,
    OPTIONAL_CATEGORICAL_COLUMNS,
)
from pedalcast.operators.columns import get_existing_columns
from pedalcast.operators.nearest import SiteIndex, join_sites_within_radius
from pedalcast.operators.ranking import with_row_number
from pedalcast.operators.sizing import spread
from pedalcast.plans.accidents import clean_accidents, load_accidents
from pedalcast.plans.stations import as_sites, clean_stations, load_stations
from pedalcast.sources.raw import read_accidents, read_stations

# Tie-breaker columns, in priority order, for rows of one accident with equal distance and label.
TIE_BREAKERS = (
    "station",
    "fecha",
    "hora",
    *CATEGORICAL_COLUMNS,
    "x",
    "y",
    *OPTIONAL_CATEGORICAL_COLUMNS,
)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each accident to the row nearest to a station and return it with that station."""
    accidents = load_deduplicated_accidents(spark, data_dir)
    return accidents.select(CASE, "station", "distance", "fecha", "hora", LABEL)


def nearest_station_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each accident's nearest station per sensor type: temperature, wind and rain."""
    sensor_bits = {measure: 1 << position for position, measure in enumerate(MEASURES)}
    sensor_mask = sum(
        F.array_contains("magnitudes", MAGNITUDE_CODES[measure]).cast("int") * bit
        for measure, bit in sensor_bits.items()
    )
    index = SiteIndex(
        as_sites(clean_stations(read_stations(spark, data_dir))), offers=sensor_mask
    )
    points = as_points(load_accidents(spark, data_dir)).select(CASE, "x", "y")
    for measure, bit in sensor_bits.items():
        points = index.with_nearest(points, measure, needs=bit)
    nearest_aggs = [
        F.min(measure).alias(str(MAGNITUDE_CODES[measure])) for measure in MEASURES
    ]
    return (
        points.groupBy(CASE)
        .agg(*nearest_aggs)
        .unpivot(CASE, None, "magnitud", "nearest")
        .filter(F.isnotnull("nearest"))
        .selectExpr(
            CASE, "int(magnitud)", "nearest.site AS station", "nearest.distance"
        )
    )


def stations_within_radius(
    spark: SparkSession, data_dir: str, radius: float = 1000.0
) -> DataFrame:
    """List the stations within ``radius`` metres of each accident, ranked by distance from 1."""
    sites = as_sites(load_stations(spark, data_dir))
    points = (
        as_points(load_accidents(spark, data_dir)).select(CASE, "x", "y").distinct()
    )
    pairs = (
        join_sites_within_radius(points, sites, radius)
        .groupBy(CASE, F.col("site").alias("station"))
        .agg(F.min("distance").alias("distance"))
    )
    return with_row_number(
        pairs, [CASE], ["distance", "station"], largest_group=sites.count()
    )


def load_deduplicated_accidents(
    spark: SparkSession, data_dir: str, own_categories: bool = False
) -> DataFrame:
    """Load one row per accident from ``data_dir``; see ``choose_rows`` for the selection rules."""
    assigner = StationAssigner(load_stations(spark, data_dir))
    raw_accidents = spread(read_accidents(spark, data_dir))
    return choose_rows(
        assigner.candidates(
            clean_accidents(raw_accidents, own_categories=own_categories)
        )
    )


def as_points(accidents: DataFrame) -> DataFrame:
    """Rename the coordinates of cleaned accidents to ``x`` and ``y`` for the spatial operators."""
    return accidents.withColumnsRenamed(
        {"coordenada_x_utm": "x", "coordenada_y_utm": "y"}
    )


class StationAssigner:
    """Assigns accidents to their nearest station. Build once per registry; reuse across batches."""

    def __init__(self, stations: DataFrame):
        self._index = SiteIndex(as_sites(stations))
        self._lowest_station = stations.agg(F.min("station")).first()[0]

    def place(self, accidents: DataFrame) -> DataFrame:
        """Return the feature columns with the nearest ``station`` and its ``distance``, or nulls."""
        points = as_points(accidents)
        points = points.select(CASE, LABEL, *get_existing_columns(points, TIE_BREAKERS))
        station = F.col("nearest.site").alias("station")
        return self._index.with_nearest(points).select(
            *points.columns, station, "nearest.distance"
        )

    def candidates(self, accidents: DataFrame) -> DataFrame:
        """Return candidate rows for ``choose_rows``, each with a station and distance.

        Rows with no nearest station default to an infinite distance and the lowest station code.
        """
        has_station = F.col("distance") < math.inf
        return self.place(accidents).withColumns(
            {
                "station": F.when(has_station, F.col("station")).otherwise(
                    self._lowest_station
                ),
                "distance": F.coalesce("distance", F.lit(math.inf)),
            }
        )


def choose_rows(candidates: DataFrame) -> DataFrame:
    """Deduplicate accidents, preferring the shortest distance, then severe rows, then TIE_BREAKERS.

    Adds ``worst_label``, the maximum label over all rows of the accident. Rows are selected with
    ``min``, which allows partial aggregation before the shuffle and re-aggregation with new rows.
    """
    tie_breakers = get_existing_columns(candidates, TIE_BREAKERS)
    deduplicated = candidates.groupBy(CASE).agg(
        F.min(_dedup_sort_key(tie_breakers)).alias("row"),
        F.max(LABEL).alias("worst_label"),
    )
    fields = [f"row.`{name}`" for name in ("distance", LABEL, *tie_breakers)]
    return deduplicated.selectExpr(CASE, *fields, "worst_label")


def _dedup_sort_key(tie_breakers: list[str]) -> Column:
    """Build a struct that sorts the preferred row first, using flags to put null tie-breakers last."""
    nulls_last = [f"isnull(`{name}`), `{name}`" for name in tie_breakers]
    return F.expr(f"struct(distance, -{LABEL}, {', '.join(nulls_last)}, {LABEL})")
