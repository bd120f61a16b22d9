"""The feature table: one row per accident, with the weather at its station and hour."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import run_concurrently
from pedalcast.domain import (
    CASE,
    CATEGORICAL_COLUMNS,
    LABEL,
    OPTIONAL_CATEGORICAL_COLUMNS,
    UNKNOWN,
)
from pedalcast.functions.clock import (
    HOURS_PER_DAY,
    hour_label,
    labelled_hour,
    leading_hour,
    to_hour_index,
)
from pedalcast.functions.numeric import is_finite
from pedalcast.operators import series
from pedalcast.operators.columns import get_existing_columns
from pedalcast.operators.joins import join_salted
from pedalcast.operators.sizing import materialize
from pedalcast.plans.placement import (
    StationAssigner,
    choose_rows,
    load_deduplicated_accidents,
)
from pedalcast.plans.weather import (
    STATION_DAY_KEY,
    STATION_HOUR_KEY,
    build_station_days_with_history,
    weather_feature_columns,
)
from pedalcast.sources.folders import resolve_output_folder
from pedalcast.sources.raw import read_sheets
from pedalcast.sources.study import STUDY_TABLE
from pedalcast.sources.tables import replace_table

logger = logging.getLogger(__name__)


def build_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table from the raw sources, write it to ``output`` and return it.

    An accident is kept only if its nearest station has a reading for the accident's date and
    hour label. ``output`` becomes a data folder that the exploration and study jobs can read.
    """
    output_dir = resolve_output_folder(spark, output, "features")
    return replace_table(
        build_features_with_logging(spark, data_dir), output_dir, STUDY_TABLE
    )


def build_features_with_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table rows, with only the categorical columns present in the sources.

    Logs the accident counts before and after the weather join, the schema and five rows.
    """
    all_features = materialize(
        feature_rows(load_accidents_with_weather(spark, data_dir, own_categories=True))
    )
    total_count, matched_count = all_features.agg(
        F.count("*"), F.count_if("has_weather")
    ).first()
    logger.info(
        "%d accidents before the weather match, %d after it", total_count, matched_count
    )
    if matched_count != total_count:
        logger.warning(
            "%d of %d accidents have no weather",
            total_count - matched_count,
            total_count,
        )
    features = filter_weather_matched(all_features)
    log_preview(features)
    return features


def log_preview(features: DataFrame) -> None:
    """Log the schema of a feature table and five of its rows, if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("Schema of the feature table:\n%s", features.schema.treeString())
        logger.info("Five rows:\n%s", "\n".join(map(str, features.take(5))))


def features_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature rows for all accidents; those without weather are zero-filled and flagged."""
    return feature_rows(load_accidents_with_weather(spark, data_dir))


def features_clock_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weather features aligned to clock time, labelled by the accident's worst injury.

    Unlike the feature table, this matches unpadded hours, reads the hour after midnight from the
    previous day's ``H24``, never lags across a gap and leaves missing measurements null.
    """
    hour = leading_hour(F.col("hora"))
    aligned_cols = {
        "fecha": F.when(hour == 0, F.date_sub("fecha", 1)).otherwise(F.col("fecha")),
        "hora": hour_label(F.when(hour == 0, HOURS_PER_DAY).otherwise(hour)),
    }
    deduplicated = (
        load_deduplicated_accidents(spark, data_dir)
        .filter(is_finite("distance"))
        .withColumns(aligned_cols)
    )
    accidents = materialize(deduplicated.select(CASE, "worst_label", *STATION_HOUR_KEY))
    joined = match_weather(
        accidents, build_station_days_with_history(read_sheets(spark, data_dir))
    )
    return series.align_lags_to_ticks(joined.filter("has_weather")).select(
        CASE,
        F.col("worst_label").alias(LABEL),
        *STATION_HOUR_KEY,
        *weather_feature_columns(missing=None),
    )


def build_matched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table rows without writing the table."""
    return filter_weather_matched(features_keep_unmatched(spark, data_dir))


def join_sources(
    accidents: DataFrame, stations: DataFrame, raw_weather: DataFrame
) -> DataFrame:
    """Build the feature table from cleaned accidents, cleaned stations and raw weather rows."""
    deduplicated = choose_rows(StationAssigner(stations).candidates(accidents))
    return filter_weather_matched(
        feature_rows(
            match_weather(deduplicated, build_station_days_with_history(raw_weather))
        )
    )


def load_accidents_with_weather(
    spark: SparkSession, data_dir: str, own_categories: bool = False
) -> DataFrame:
    """Load deduplicated accidents and weather from ``data_dir`` and apply ``match_weather``."""
    accidents, station_days = run_concurrently(
        spark,
        lambda: load_deduplicated_accidents(spark, data_dir, own_categories),
        lambda: build_station_days_with_history(read_sheets(spark, data_dir)),
    )
    return match_weather(accidents, _prefilter_station_days(station_days, accidents))


def accident_tick() -> Column:
    """Return the hour index of an accident's date and hour label, or null if either is invalid."""
    return to_hour_index("fecha", labelled_hour(F.col("hora")))


def join_station_days(
    accidents: DataFrame, station_days: DataFrame, accident_count: int | None = None
) -> DataFrame:
    """Left join each accident to the weather row for its assigned station and day.

    The join is salted to handle skew from busy junctions and from accidents without coordinates,
    which are all assigned the lowest station code. ``accident_count``, if given, bounds its tasks.
    """
    return join_salted(
        accidents, station_days, STATION_DAY_KEY, spread_by=[CASE], count=accident_count
    )


def match_weather(
    accidents: DataFrame, station_days: DataFrame, accident_count: int | None = None
) -> DataFrame:
    """Add the weather entry for each accident's assigned station and hour, and its two lags.

    ``has_day`` and ``has_weather`` flag whether the station reported on that day and in that hour.
    """
    joined = join_station_days(
        accidents, station_days.withColumn("has_day", F.lit(True)), accident_count
    )
    unpacked = series.unpack_at_tick(joined, accident_tick())
    return unpacked.withColumns(
        {"has_day": F.isnotnull("has_day"), "has_weather": F.isnotnull("current")}
    )


def feature_rows(df: DataFrame) -> DataFrame:
    """Select the feature table columns and ``has_weather``, skipping absent categorical columns."""
    categorical_cols = get_existing_columns(
        df, CATEGORICAL_COLUMNS + OPTIONAL_CATEGORICAL_COLUMNS
    )
    features = df.select(
        CASE,
        LABEL,
        *weather_feature_columns(),
        "hora",
        *categorical_cols,
        "has_weather",
    )
    return features.fillna(UNKNOWN, categorical_cols)


def filter_weather_matched(features: DataFrame) -> DataFrame:
    """Keep the ``feature_rows`` that have a weather match, and drop ``has_weather``."""
    return features.filter("has_weather").drop("has_weather")


def _prefilter_station_days(station_days: DataFrame, accidents: DataFrame) -> DataFrame:
    """Drop station days with no matching accident before their arrays are shuffled again.

    ``station_days`` is already partitioned by station, so only the accident dates are shuffled,
    and each station's set is bounded by the number of calendar days.
    """
    accident_dates = accidents.groupBy("station").agg(
        F.collect_set("fecha").alias("dates")
    )
    joined = station_days.join(accident_dates.hint("merge"), "station")
    return joined.filter(F.array_contains("dates", F.col("fecha"))).drop("dates")
