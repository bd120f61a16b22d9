"""Reports on the accident-weather join: unmatched rows and sanity checks on the matched rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import CASE, LABEL, MAGNITUDE_CODES, MEASURES, UNKNOWN
from pedalcast.functions.clock import labelled_hour
from pedalcast.functions.numeric import TOLERANCE, is_finite
from pedalcast.operators.joins import join_lookup
from pedalcast.operators.sizing import materialize
from pedalcast.operators.statistics import exact_quantiles
from pedalcast.plans.features import (
    accident_tick,
    load_accidents_with_weather,
    join_station_days,
)
from pedalcast.plans.placement import load_deduplicated_accidents
from pedalcast.plans.stations import load_stations
from pedalcast.plans.weather import STATION_DAY_KEY, build_station_days
from pedalcast.plans.weather_reports import aggregate_reported_hours
from pedalcast.sources.raw import read_accidents, read_sheets


def weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts from the raw accident rows to the feature table.

    Joined rows and distinct accidents are counted separately to detect join fan-out.
    """
    accidents = (
        load_accidents_with_weather(spark, data_dir)
        .groupBy(CASE, "distance")
        .agg(F.count_if("has_weather").alias("feature_rows"))
    )
    counts = accidents.agg(
        F.count("*").alias("accidents"),
        F.count_if(~is_finite("distance")).alias("unplaced"),
        F.count_if(F.col("feature_rows") > 0).alias("matched"),
        F.count_if(F.col("feature_rows") == 0).alias("unmatched"),
        F.zeroifnull(F.sum("feature_rows")).alias("feature_rows"),
    )
    person_row_count = read_accidents(spark, data_dir).agg(F.count("*")).scalar()
    return counts.select(person_row_count.alias("person_rows"), "*").selectExpr(
        "*",
        "feature_rows - matched AS duplicated",
        "feature_rows != accidents AS warning",
    )


def unmatched_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accidents dropped by the weather join, each with the first reason that applies."""
    reporting_days = materialize(_load_reporting_days(spark, data_dir))
    reporting_stations = reporting_days.select(
        "station", F.lit(True).alias("sends")
    ).distinct()
    reason = (
        F.when(F.isnull("fecha"), "no_date")
        .when(F.zeroifnull(labelled_hour(F.col("hora"))) == 0, "bad_hour")
        .when(F.isnull("sends"), "silent_station")
        .when(F.isnull("hours"), "missing_day")
        .otherwise("missing_hour")
    )
    unmatched = _with_coverage(
        load_deduplicated_accidents(spark, data_dir), reporting_days
    ).filter("NOT has_weather")
    return join_lookup(
        unmatched, reporting_stations, ["station"], spread_by=[CASE]
    ).select(CASE, *STATION_DAY_KEY, "hora", LABEL, reason.alias("reason"))


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the accidents assigned to each station: counts, distances and weather coverage."""
    assigned_accidents = load_deduplicated_accidents(spark, data_dir).filter(
        is_finite("distance")
    )
    with_coverage = _with_coverage(
        assigned_accidents, _load_reporting_days(spark, data_dir)
    )
    accidents = materialize(
        with_coverage.select("station", "distance", LABEL, "has_weather")
    )
    totals = accidents.groupBy("station").agg(
        F.count("*").alias("accidents"),
        F.sum(LABEL).alias("severe"),
        F.count_if("has_weather").alias("with_weather"),
        F.max("distance").alias("max_distance"),
    )
    medians = exact_quantiles(
        accidents, ["station"], "distance", {"median_distance": 0.5}
    )
    count_columns = ["accidents", "severe", "with_weather"]
    return (
        load_stations(spark, data_dir)
        .join(totals.join(medians, "station"), "station", "left")
        .select("station", *count_columns, "median_distance", "max_distance")
        .fillna(0, count_columns)
    )


def accident_rate_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accident rates in wet and dry station hours, including hours without accidents."""
    station_days = build_station_days(
        read_sheets(spark, data_dir), list(MAGNITUDE_CODES)
    )
    # Pre-aggregate to one row per station day (at most 25 ticks) so hotspots cannot skew the join.
    accidents = (
        load_deduplicated_accidents(spark, data_dir)
        .filter(is_finite("distance") & accident_tick().isNotNull())
        .groupBy(*STATION_DAY_KEY, accident_tick().alias("tick"))
        .agg(
            F.struct(
                F.count("*").alias("accidents"), F.sum(LABEL).alias("severe")
            ).alias("tally")
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tick", "tally"))).alias(
                "tallies"
            )
        )
    )
    station_hours = station_days.join(accidents, STATION_DAY_KEY, "left").select(
        "tallies", F.inline_outer("entries")
    )
    rain = F.col("rain")
    rain_class = (
        F.when(rain.isNull(), "unmeasured").when(_is_wet(rain), "wet").otherwise("dry")
    )
    hourly_counts = F.try_element_at("tallies", "tick")
    return (
        station_hours.groupBy(rain_class.alias("rain_class"))
        .agg(
            F.count("*").alias("station_hours"),
            F.zeroifnull(F.sum(hourly_counts["accidents"])).alias("accidents"),
            F.zeroifnull(F.sum(hourly_counts["severe"])).alias("severe"),
        )
        .withColumn(
            "per_1000_hours", 1000 * F.col("accidents") / F.col("station_hours")
        )
    )


def reported_vs_measured_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather reported at the accident scene with the station's measurements."""
    reported_weather = F.coalesce("estado_meteorologico", F.lit(UNKNOWN)).alias(
        "estado_meteorologico"
    )
    rain = F.col("current.rain")
    return (
        load_accidents_with_weather(spark, data_dir)
        .filter("has_weather")
        .groupBy(reported_weather)
        .agg(
            F.count("*").alias("accidents"),
            F.count(rain).alias("rain_measured"),
            F.count_if(_is_wet(rain)).alias("wet"),
            F.avg(_is_wet(rain).cast("int")).alias("wet_share"),
            F.avg("current.temperature").alias("mean_temperature"),
        )
    )


def _is_wet(rain: Column) -> Column:
    return rain > TOLERANCE


def _load_reporting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a bitmask per station day of the hours with a temperature, wind or rain reading."""
    return aggregate_reported_hours(
        read_sheets(spark, data_dir), STATION_DAY_KEY, MEASURES
    )


def _with_coverage(accidents: DataFrame, reporting_days: DataFrame) -> DataFrame:
    """Add ``has_weather`` from the reported-hours bitmask, without parsing the readings."""
    hour_bit = F.bit_get("hours", labelled_hour(F.col("hora")))
    return join_station_days(accidents, reporting_days).withColumn(
        "has_weather", hour_bit.eqNullSafe(1)
    )
