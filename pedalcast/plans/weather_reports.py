"""Data quality reports for the weather sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.domain import MEASURES
from pedalcast.functions.clock import (
    HOURS_PER_DAY,
    hour_bitmask,
    to_hour_index,
    hour_index_to_timestamp,
)
from pedalcast.functions.text import is_decimal
from pedalcast.operators import series
from pedalcast.operators.joins import apply_bloom_filter
from pedalcast.operators.sizing import repartition_by_row_count, materialize
from pedalcast.plans.stations import clean_stations
from pedalcast.plans.weather import (
    SENSOR_DAY_KEY,
    is_valid_flag,
    filter_keyed_sheets,
    map_hourly_cells,
    with_hour_values,
    sheet_date,
    explode_readings,
    build_station_days_with_history,
)
from pedalcast.sources.raw import read_sheets, read_stations

SENSOR_KEY = ["station", "magnitud"]


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, flagged and unparseable sheet cells per station and magnitude."""
    sheets = read_sheets(spark, data_dir).select(
        F.col("estacion").alias("station"),
        "magnitud",
        F.when(sheet_date().isNotNull(), _hourly_numeric_flags()).alias("cells"),
    )
    valid_count, unreadable_count = (
        F.zeroifnull(
            F.sum(HOURS_PER_DAY - F.array_size(F.array_remove("cells", is_numeric)))
        )
        for is_numeric in (True, False)
    )
    return sheets.groupBy(*SENSOR_KEY).agg(
        F.count("*").alias("sheets"),
        F.count_if(F.isnull("cells")).alias("undated_sheets"),
        valid_count.alias("valid_cells"),
        (HOURS_PER_DAY * F.count("cells") - valid_count - unreadable_count).alias(
            "flagged_cells"
        ),
        unreadable_count.alias("unreadable_cells"),
    )


def station_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sensors declared in the station registry with the readings actually reported."""
    stations = clean_stations(read_stations(spark, data_dir))
    declared_sensors = stations.select(
        "station", F.explode("magnitudes").alias("magnitud")
    ).distinct()
    registered_stations = stations.select("station").distinct()
    reporting_sensors = (
        aggregate_reported_hours(read_sheets(spark, data_dir), SENSOR_DAY_KEY)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.sum(F.bit_count("hours")).alias("hours"),
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
        )
    )
    return (
        reporting_sensors.join(
            declared_sensors.withColumn("declared", F.lit(True)), SENSOR_KEY, "full"
        )
        .join(
            registered_stations.withColumn("registered", F.lit(True)), "station", "left"
        )
        .select(*SENSOR_KEY, "registered", "declared", "hours", "first_day", "last_day")
        .fillna({"registered": False, "declared": False, "hours": 0})
    )


def weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every gap of missing hours between two valid readings of a sensor."""
    # A run of readings starts at a set bit whose previous bit is unset. Adding that bit to the mask
    # carries through the whole run, so the number of cleared bits is the run length.
    runs = (
        aggregate_reported_hours(read_sheets(spark, data_dir), SENSOR_DAY_KEY)
        .withColumn("hour", F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_DAY))))
        .filter("bit_get(hours, hour) > bit_get(hours, hour - 1)")
        .withColumn("first", to_hour_index("fecha", F.col("hour")))
        .selectExpr(
            *SENSOR_KEY,
            "first",
            "bit_count(hours & ~(hours + shiftleft(1, hour))) AS length",
        )
    )
    # Window partitions are bounded: at most twelve runs per sensor day, regardless of sheet count.
    sensor_window = Window.partitionBy(*SENSOR_KEY).orderBy("first")
    gap_hours = F.col("first") - F.lag(F.col("first") + F.col("length")).over(
        sensor_window
    )
    gaps = runs.withColumn("hours", gap_hours).filter("hours > 0")
    return gaps.select(
        *SENSOR_KEY,
        hour_index_to_timestamp(F.col("first") - F.col("hours")).alias("first_missing"),
        hour_index_to_timestamp(F.col("first") - 1).alias("last_missing"),
        "hours",
    )


def weather_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zero-filled features and the lags that span a gap, per station."""
    hours = series.unpack(build_station_days_with_history(read_sheets(spark, data_dir)))
    filled_counts = [
        F.count_if(F.isnull(f"current.{name}")).alias(f"filled_{name}")
        for name in MEASURES
    ]
    stale_counts = [
        F.count_if(F.col("current.tick") - F.col(f"{step}.tick") > lag).alias(
            f"stale_lag{lag}"
        )
        for lag, step in enumerate(series.LAG_STEPS[1:], start=1)
    ]
    return hours.groupBy("station").agg(
        F.count("*").alias("hours"), *filled_counts, *stale_counts
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensor hours with conflicting values across sheets, which averaging would hide."""
    sheets = filter_keyed_sheets(read_sheets(spark, data_dir))
    # Only duplicate sensor-day keys can conflict, and finding them only reads the key columns.
    duplicate_counts = materialize(
        sheets.groupBy(*SENSOR_DAY_KEY).count().filter("count > 1")
    )
    duplicate_keys = duplicate_counts.drop("count")
    row_count = duplicate_counts.agg(F.sum("count")).first()[0] or 0
    # Repartition before exploding, so the join and the hourly aggregation share a single shuffle.
    candidates = repartition_by_row_count(
        with_hour_values(apply_bloom_filter(sheets, duplicate_keys)),
        row_count,
        *SENSOR_DAY_KEY,
    )
    readings = explode_readings(
        candidates.join(duplicate_keys.hint("merge"), SENSOR_DAY_KEY)
    )
    hourly_stats = readings.groupBy(*SENSOR_DAY_KEY, "hora").agg(
        F.count("*").alias("readings"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    return hourly_stats.filter(F.col("distinct_values") > 1)


def aggregate_reported_hours(
    sheets: DataFrame, group_by: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Build an ``hours`` bitmask per group with readings: bit N is set if hour N has a reading."""
    validated = filter_keyed_sheets(sheets, measures).withColumn(
        "cells", _hourly_numeric_flags()
    )
    return (
        validated.groupBy(*group_by)
        .agg(F.bit_or(hour_bitmask("cells")).alias("hours"))
        .filter("hours != 0")
    )


def _hourly_numeric_flags() -> Column:
    """Return whether each hourly value of a raw sheet is numeric, or null if its flag is invalid."""
    return map_hourly_cells(
        lambda value, flag: F.when(
            is_valid_flag(flag), F.isnotnull(value) & is_decimal(value)
        )
    )
