"""The station registry: coordinates, declared sensors and nearest neighbours."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.functions.text import decimal_number, matches
from pedalcast.operators.joins import join_salted
from pedalcast.operators.nearest import SiteIndex
from pedalcast.sources.raw import read_stations
from pedalcast.sources.schemas import SENSOR_COLUMNS


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station codes and numeric grid coordinates from the station registry."""
    return clean_stations(read_stations(spark, data_dir)).drop("magnitudes")


def clean_stations(raw_stations: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return each station's codes, coordinates (null if invalid) and declared ``magnitudes``."""
    sensor_codes = [
        F.when(matches(name, "[Xx]"), code) for code, name in SENSOR_COLUMNS.items()
    ]
    return raw_stations.select(
        "codigo",
        F.col("codigo_corto").alias("station"),
        *extra_columns,
        decimal_number("coordenada_x_etrs89").alias("x"),
        decimal_number("coordenada_y_etrs89").alias("y"),
        F.array_compact(F.array(*sensor_codes)).alias("magnitudes"),
    )


def as_sites(stations: DataFrame) -> DataFrame:
    """Drop null station codes and rename ``station`` to ``site`` for the spatial operators."""
    return stations.filter(F.isnotnull("station")).withColumnRenamed("station", "site")


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's nearest neighbour and flag stations shadowed by a co-located one.

    A station is ``hidden`` if one with a lower code has the same coordinates. Distance ties go to
    the lower code, so the hidden station's readings are never joined to an accident.
    """
    stations = load_stations(spark, data_dir).dropna(subset=["x", "y"])
    # Spark limits each location to its two lowest station codes before the shuffle.
    station_rank = F.row_number().over(Window.partitionBy("x", "y").orderBy("station"))
    locations = (
        stations.withColumn("on_spot", station_rank)
        .filter(F.col("on_spot") <= 2)
        .groupBy("x", "y")
        .agg(
            F.min("station").alias("lowest"),
            F.when(F.count("*") > 1, F.max("station")).alias("second"),
        )
    )
    locations = SiteIndex(as_sites(stations)).with_nearest(locations, other_spot=True)
    is_hidden = F.col("station") > F.col("lowest")
    colocated_station = F.when(is_hidden, F.col("lowest")).otherwise(F.col("second"))
    return join_salted(stations, locations, ["x", "y"], spread_by=["station"]).select(
        "station",
        F.coalesce(colocated_station, "nearest.site").alias("neighbour"),
        F.when(colocated_station.isNotNull(), 0.0)
        .otherwise(F.col("nearest.distance"))
        .alias("distance"),
        is_hidden.alias("hidden"),
    )
