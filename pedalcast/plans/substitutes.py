"""Fill missing accident temperatures from another station or from an earlier reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import run_concurrently
from pedalcast.domain import CASE
from pedalcast.functions.clock import hour_bit, hour_bitmask, hours_since_day_start
from pedalcast.functions.numeric import is_finite
from pedalcast.operators import series
from pedalcast.operators.nearest import SiteIndex
from pedalcast.operators.sizing import materialize
from pedalcast.plans.features import accident_tick, join_station_days
from pedalcast.plans.placement import load_deduplicated_accidents
from pedalcast.plans.stations import as_sites, load_stations
from pedalcast.plans.weather import (
    STATION_DAY_KEY,
    build_station_days,
    build_partitioned_station_days,
)
from pedalcast.sources.raw import read_sheets


def nearest_reporting_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accident's temperature at the nearest station with a reading for that hour.

    ``fallback`` is true when that is not the nearest station overall. The search is grouped by
    date and filters stations by their bitmask of reported hours.
    """

    def load_reporting_days() -> DataFrame:
        station_days = build_station_days(read_sheets(spark, data_dir), ["temperature"])
        return materialize(
            station_days.withColumn("hours", hour_bitmask("readings")).drop("readings")
        )

    def load_assigned_accidents() -> DataFrame:
        accidents = _load_accidents_with_tick(spark, data_dir).filter(
            is_finite("distance")
        )
        return materialize(accidents.select(CASE, *STATION_DAY_KEY, "tick", "x", "y"))

    station_days, accidents = run_concurrently(
        spark, load_reporting_days, load_assigned_accidents
    )
    reporting_sites = as_sites(
        station_days.join(load_stations(spark, data_dir), "station")
    )
    matched = (
        SiteIndex(reporting_sites, by=["fecha"], offers=F.col("hours"))
        .with_nearest(
            accidents, needs=hour_bit(hours_since_day_start("fecha", F.col("tick")))
        )
        .filter(F.isnotnull("nearest"))
        .selectExpr(
            CASE, "fecha", "tick", "nearest.*", "nearest.site != station AS fallback"
        )
        .withColumnRenamed("site", "station")
    )
    temperature = F.get(series.entries_at_tick(F.col("tick")), 0)["temperature"]
    return join_station_days(materialize(matched), station_days).select(
        CASE, "station", "distance", temperature.alias("temperature"), "fallback"
    )


def weather_as_of_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station's latest temperature as of each accident's hour, and the reading's age."""
    accidents = materialize(
        _load_accidents_with_tick(spark, data_dir).select(
            CASE, *STATION_DAY_KEY, "tick"
        )
    )
    station_days = build_partitioned_station_days(
        read_sheets(spark, data_dir), ["temperature"]
    )
    return series.join_as_of(
        accidents, station_days, ["station"], "fecha", F.col("tick")
    ).selectExpr(
        CASE, "station", "latest.temperature", "tick - latest.tick AS age_hours"
    )


def _load_accidents_with_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    accidents = load_deduplicated_accidents(spark, data_dir).withColumn(
        "tick", accident_tick()
    )
    return accidents.filter(F.isnotnull("tick"))
