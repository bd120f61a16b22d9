"""Transform daily weather sheets into hourly measures and lag features.

A sheet is a row of 24 value/flag pairs for one station, magnitude and day. Sheets are aggregated
in wide format and only exploded in the last step. A station with many instruments is therefore
reduced to daily rows before the first shuffle, and hourly rows are never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import LAG_SUFFIXES, MAGNITUDE_CODES, MEASURES
from pedalcast.functions.clock import (
    HOURS_PER_DAY,
    date_from_parts,
    hour_label,
    hours_since_day_start,
    to_hour_index,
)
from pedalcast.functions.text import decimal_number, matches
from pedalcast.operators import series, sizing
from pedalcast.operators.ranking import with_running_totals
from pedalcast.sources.folders import resolve_output_folder
from pedalcast.sources.raw import read_sheets
from pedalcast.sources.schemas import FLAG_COLUMNS, VALUE_COLUMNS
from pedalcast.sources.tables import read_partitions, replace_partitions

# The flag of a reading that passed the provider's checks.
VALID_FLAG = "V"

STATION_DAY_KEY = ["station", "fecha"]
SENSOR_DAY_KEY = ["station", "magnitud", "fecha"]
STATION_HOUR_KEY = ["station", "fecha", "hora"]

# Name and schema of the stored readings table.
READINGS_TABLE = "readings"
READING_SCHEMA = {
    "station": "bigint",
    "magnitud": "int",
    "fecha": "date",
    "hora": "string",
    "value": "double",
}


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the sheets into one row per valid reading, for every magnitude."""
    return explode_readings(parse_sheets(read_sheets(spark, data_dir)))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load temperature, wind and rain per station hour, with lags from the two previous rows.

    Missing measures are filled with 0. Lags are row-based, so they can span gaps of any length.
    """
    return explode_hourly_features(
        build_station_days_with_history(read_sheets(spark, data_dir))
    )


def weather_clock_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather per station hour with lags of exactly one and two hours, null if missing."""
    hours = series.align_lags_to_ticks(
        series.unpack(build_station_days_with_history(read_sheets(spark, data_dir)))
    )
    return hours.select(
        *STATION_DAY_KEY,
        entry_hour_label("current.tick"),
        *weather_feature_columns(missing=None),
    )


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the means of all seven magnitudes to one row per station hour, null where missing."""
    measures = list(MAGNITUDE_CODES)
    return explode_hourly_measures(
        build_station_days(read_sheets(spark, data_dir), measures), measures
    )


def store_readings_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid readings partitioned by date and return a summary of the stored table.

    Partitions for the dates in the sheets are overwritten; others in ``output`` are preserved.
    """
    sheets = partition_sheets_by_day(read_sheets(spark, data_dir))
    output_dir = resolve_output_folder(spark, output, "readings")
    replace_partitions(explode_readings(sheets), output_dir, READINGS_TABLE, "fecha")
    grouped_readings = read_stored_readings(spark, output_dir).groupBy(
        "fecha", "magnitud"
    )
    return grouped_readings.agg(
        F.count("*").alias("readings"),
        F.count_distinct("station").alias("stations"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def read_stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``store_readings_by_day``. Filters on ``fecha`` prune partitions."""
    return read_partitions(spark, folder, READINGS_TABLE, "fecha", READING_SCHEMA)


def sheet_date() -> Column:
    """Return the date of a raw sheet, or null if it is invalid."""
    return date_from_parts(F.col("ano"), "mes", "dia")


def is_valid_flag(flag: Column) -> Column:
    """Check whether a flag marks its value as valid. The regex only runs if equality fails (rare)."""
    return (flag == VALID_FLAG) | matches(flag, VALID_FLAG)


def map_hourly_cells(func: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``func(value, flag)`` for the 24 hours of a raw sheet."""
    values, flags = (
        f"array({', '.join(names)})" for names in (VALUE_COLUMNS, FLAG_COLUMNS)
    )
    return F.zip_with(F.expr(values), F.expr(flags), func)


def aggregate_per_hour(agg_func: str, array_column: str) -> Column:
    """Aggregate a column of 24-element arrays element-wise."""
    elements = ", ".join(
        f"{agg_func}({array_column}[{index}])" for index in range(HOURS_PER_DAY)
    )
    return F.expr(f"array({elements})")


def filter_sheets_by_measure(sheets: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the raw sheets whose magnitude is one of ``measures``."""
    return sheets.filter(
        F.col("magnitud").isin([MAGNITUDE_CODES[name] for name in measures])
    )


def filter_keyed_sheets(
    sheets: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Derive ``station`` and ``fecha``, drop null keys and optionally filter by ``measures``."""
    if measures:
        sheets = filter_sheets_by_measure(sheets, measures)
    keyed_sheets = sheets.withColumnRenamed("estacion", "station").withColumn(
        "fecha", sheet_date()
    )
    return keyed_sheets.filter(
        "station IS NOT NULL AND magnitud IS NOT NULL AND fecha IS NOT NULL"
    )


def with_hour_values(sheets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the 24 ``hour_values`` of keyed sheets, null where the flag or number is invalid."""
    readings = map_hourly_cells(
        lambda value, flag: F.when(is_valid_flag(flag), decimal_number(value))
    )
    return sheets.select(*SENSOR_DAY_KEY, *keep, readings.alias("hour_values"))


def parse_sheets(sheets: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Apply ``filter_keyed_sheets`` and parse the hourly values."""
    return with_hour_values(filter_keyed_sheets(sheets, measures))


def partition_sheets_by_day(sheets: DataFrame) -> DataFrame:
    """Parse sheets like ``parse_sheets`` and range-partition them by date with bounded size.

    This keeps the file count per day low. Large days are split so each task can sort in memory.
    """
    keyed_sheets = filter_keyed_sheets(sheets)
    # One row per calendar date, so this stays small enough to broadcast.
    daily_counts = sizing.materialize(keyed_sheets.groupBy("fecha").count())
    num_partitions = (
        daily_counts.agg(F.sum("count")).first()[0] or 0
    ) // sizing.DAYS_PER_TASK + 1
    running_counts = F.broadcast(
        with_running_totals(daily_counts, [], ["fecha"], ["count"])
    )
    row_offset = (
        F.col("count_so_far")
        - 1
        - F.pmod(F.xxhash64(*SENSOR_DAY_KEY, *VALUE_COLUMNS), "count")
    )
    partition_id = F.floor(row_offset / sizing.DAYS_PER_TASK).cast("int")
    parsed = with_hour_values(
        keyed_sheets.join(running_counts, "fecha").withColumn("task", partition_id),
        keep=["task"],
    )
    return parsed.repartitionById(num_partitions, "task").drop("task")


def explode_readings(sheets: DataFrame) -> DataFrame:
    """Explode parsed sheets into one row per reading, with its ``hora`` and ``value``."""
    # posexplode_outer avoids the empty-array check that would make Spark parse each sheet twice.
    exploded = sheets.select(
        *SENSOR_DAY_KEY, F.posexplode_outer("hour_values").alias("index", "value")
    )
    hora = hour_label(F.col("index") + 1).alias("hora")
    return exploded.filter(F.isnotnull("value")).select(*SENSOR_DAY_KEY, hora, "value")


def aggregate_sensor_totals(sheets: DataFrame) -> DataFrame:
    """Compute hourly ``sums`` and ``counts`` of readings per sensor and day. Both are additive."""
    return sheets.groupBy(*SENSOR_DAY_KEY).agg(
        aggregate_per_hour("sum", "hour_values").alias("sums"),
        aggregate_per_hour("count", "hour_values").alias("counts"),
    )


def pivot_to_station_days(
    totals: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot sensor totals to one row per station and day that has a reading.

    ``entries`` has one struct per hour with a reading: its ``tick`` and each measure's mean or
    null. ``readings`` holds the reading count for each of the 24 hours.
    """
    mean_exprs = (
        f"try_divide(sums[{index}], counts[{index}])" for index in range(HOURS_PER_DAY)
    )
    sensor_means = totals.withColumn("means", F.expr(f"array({', '.join(mean_exprs)})"))

    def pivot_measure(measure: str) -> Column:
        hourly_means = F.expr(
            f"first(means) FILTER (WHERE magnitud = {MAGNITUDE_CODES[measure]})"
        )
        return F.coalesce(hourly_means, F.array()).alias(measure)

    station_days = (
        sensor_means.filter(F.array_max("counts") > 0)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            *map(pivot_measure, measures),
            aggregate_per_hour("sum", "counts").alias("readings"),
        )
    )
    ticks = F.sequence(to_hour_index("fecha", 1), to_hour_index("fecha", HOURS_PER_DAY))
    entries = F.filter(
        F.arrays_zip(ticks.alias("tick"), *measures),
        lambda entry: F.coalesce(*(entry[name] for name in measures)).isNotNull(),
    )
    return station_days.select(*STATION_DAY_KEY, entries.alias("entries"), "readings")


def build_station_days(sheets: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate raw sheets to one row per station and day; see ``pivot_to_station_days``."""
    return pivot_to_station_days(
        aggregate_sensor_totals(parse_sheets(sheets, measures)), measures
    )


def build_partitioned_station_days(
    sheets: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Like ``build_station_days``, but repartition the daily sensor totals by station.

    The pivot and a later window over each station's days then share a single shuffle.
    """
    totals = aggregate_sensor_totals(parse_sheets(sheets, measures))
    return pivot_to_station_days(totals.repartition("station"), measures)


def build_station_days_with_history(sheets: DataFrame) -> DataFrame:
    """Build station days of temperature, wind and rain, with the history needed for lags."""
    return series.with_history(
        build_partitioned_station_days(sheets), ["station"], "fecha"
    )


def explode_hourly_measures(
    station_days: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Explode station days into hourly rows with the measures and the reading count."""
    hours = station_days.select(*STATION_DAY_KEY, "readings", F.inline_outer("entries"))
    reading_count = F.element_at(
        "readings", hours_since_day_start("fecha", F.col("tick"))
    ).alias("readings")
    return hours.select(
        *STATION_DAY_KEY, entry_hour_label("tick"), *measures, reading_count
    )


def explode_hourly_features(station_days: DataFrame) -> DataFrame:
    """Explode station days with history into hourly rows with the nine weather features."""
    return series.unpack(station_days).select(
        *STATION_DAY_KEY, entry_hour_label("current.tick"), *weather_feature_columns()
    )


def weather_feature_columns(missing: float | None = 0.0) -> list[Column]:
    """Return the nine weather feature columns: each measure's current value and two lags."""
    fill_value = "NULL" if missing is None else f"{missing}D"
    return [
        F.expr(f"coalesce(`{step}`.{measure}, {fill_value}) AS {measure}{suffix}")
        for step, suffix in zip(series.LAG_STEPS, LAG_SUFFIXES)
        for measure in MEASURES
    ]


def entry_hour_label(tick_column: str) -> Column:
    """Return the hour label (``H01`` to ``H24``) of a tick relative to the row's ``fecha``."""
    return hour_label(hours_since_day_start("fecha", F.col(tick_column))).alias("hora")
