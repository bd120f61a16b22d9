"""Validate and parse source files line by line, keeping each row's file name and line number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import run_concurrently
from pedalcast.functions.text import decimal_number
from pedalcast.operators.sizing import materialize
from pedalcast.plans.accidents import clean_accidents
from pedalcast.plans.features import join_sources
from pedalcast.plans.stations import clean_stations
from pedalcast.plans.weather import map_hourly_cells
from pedalcast.sources import delimited, schemas
from pedalcast.sources.folders import resolve_output_folder
from pedalcast.sources.raw import read_source_lines
from pedalcast.sources.schemas import Schema
from pedalcast.sources.tables import replace_table

LINE_KEY = ("file_name", "line_no")

# Name of the table that stores rejected lines.
QUARANTINE = "quarantine"


def validate_source_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each line against its file's header, and quarantine rejected lines in ``output``."""
    is_rejected = ~F.col("verdict").isin(delimited.HEADER, delimited.OK)
    validated = materialize(
        delimited.validate_lines(read_source_lines(spark, data_dir)).select(
            *LINE_KEY,
            F.when(is_rejected, F.col("line")).alias("line"),
            "verdict",
            F.col("cell_count").alias("cells"),
        )
    )
    quarantine = validated.filter(is_rejected).select(
        *LINE_KEY, "line", F.col("verdict").alias("reason")
    )
    replace_table(
        quarantine, resolve_output_folder(spark, output, "validation"), QUARANTINE
    )
    return validated.drop("line")


def parse_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of accident files into typed rows, regardless of column order."""
    schema = {**schemas.NEW_ACCIDENT_SCHEMA, **schemas.OLD_ACCIDENT_SCHEMA}
    return clean_accidents(
        _read_valid_rows(spark, data_dir, "accidents", schema), keep=LINE_KEY
    )


def parse_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of weather files into rows with arrays of 24 values and flags."""
    return _read_valid_rows(spark, data_dir, "weather", schemas.SHEET_SCHEMA).select(
        *LINE_KEY,
        F.col("estacion").alias("station"),
        "magnitud",
        "ano",
        "mes",
        "dia",
        map_hourly_cells(lambda value, flag: decimal_number(value)).alias(
            "hour_values"
        ),
        F.array(*schemas.FLAG_COLUMNS).alias("hour_flags"),
    )


def parse_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of station files. Quoted fields may contain quotes and semicolons."""
    station_name = F.col("estacion").alias("station_name")
    raw_stations = _read_valid_rows(spark, data_dir, "stations", schemas.STATION_SCHEMA)
    stations = clean_stations(
        raw_stations,
        *LINE_KEY,
        station_name,
        "direccion",
        "longitud_etrs89",
        "latitud_etrs89",
    )
    return stations.select(*LINE_KEY, *stations.drop(*LINE_KEY).columns)


def features_from_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview one delivery's feature rows by building them directly from its valid lines."""
    accidents, stations, raw_weather = run_concurrently(
        spark,
        lambda: parse_accident_files(spark, data_dir),
        lambda: materialize(
            parse_station_files(spark, data_dir).select("station", "x", "y")
        ),
        lambda: _read_valid_rows(spark, data_dir, "weather", schemas.SHEET_SCHEMA),
    )
    return join_sources(accidents, stations, raw_weather)


def accident_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in accident files: missing, extra and reordered columns."""
    headers = delimited.extract_file_headers(
        read_source_lines(spark, data_dir, "accidents")
    )
    raw_names = F.col("names")
    layout = (
        F.when(F.array_contains(raw_names, "lesividad"), "new")
        .when(F.array_contains(raw_names, schemas.OLD_INJURY_COLUMN), "old")
        .otherwise("unknown")
    )

    def normalize_column_name(name: Column) -> Column:
        weather_col = "estado_meteorologico"
        renamed = F.when(name == schemas.OLD_INJURY_COLUMN, "lesividad")
        return renamed.when(
            name.isin(*schemas.HEADER_ALIASES[weather_col]), weather_col
        ).otherwise(name)

    actual = F.array_distinct(F.transform(raw_names, normalize_column_name))
    expected = F.lit(list(schemas.ACCIDENT_COLUMNS))
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    return headers.select(
        "file_name",
        layout.alias("layout"),
        F.array_except(expected, actual).alias("missing_columns"),
        F.array_except(actual, expected).alias("extra_columns"),
        is_reordered.alias("reordered"),
        (F.col("lines") - 1).alias("data_lines"),
    )


def _read_valid_rows(
    spark: SparkSession, data_dir: str, source: str, schema: Schema
) -> DataFrame:
    return delimited.parse_lines(read_source_lines(spark, data_dir, source), schema)
