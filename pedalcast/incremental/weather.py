"""Incrementally update hourly weather, with no limit on how late a sheet may arrive.

Three tables build on each other: running totals that late sheets can be added to, station days
with the history needed for lag features, and the user-facing hourly rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.domain import MEASURES, WEATHER_FEATURES
from pedalcast.incremental.arrivals import CUTOFF, apply_pending_batches
from pedalcast.operators import series
from pedalcast.operators.changes import CHANGE_TYPE_COLUMN
from pedalcast.operators.sizing import repartition_by_row_count, materialize
from pedalcast.plans.weather import (
    SENSOR_DAY_KEY,
    STATION_DAY_KEY,
    STATION_HOUR_KEY,
    explode_hourly_features,
    aggregate_per_hour,
    aggregate_sensor_totals,
    filter_sheets_by_measure,
    pivot_to_station_days,
    parse_sheets,
)
from pedalcast.sources.folders import join_path, resolve_output_folder
from pedalcast.sources.keyed_table import KeyedTable
from pedalcast.sources.raw import read_sheets

_ENTRIES_TYPE = (
    "array<struct<tick bigint, temperature double, wind double, rain double>>"
)

# Up to this many monthly partitions, a full scan is faster than working out which ones to prune.
_FEW_MONTHS = 3

TOTALS_SCHEMA = {
    "station": "bigint",
    "magnitud": "int",
    "fecha": "date",
    "sums": "array<double>",
    "counts": "array<bigint>",
}
DAILY_SCHEMA = {
    "station": "bigint",
    "fecha": "date",
    "entries": _ENTRIES_TYPE,
    "history": _ENTRIES_TYPE,
}
HOURLY_SCHEMA = {
    "station": "bigint",
    "fecha": "date",
    "hora": "string",
    **dict.fromkeys(WEATHER_FEATURES, "double"),
}


def refresh_weather_lags(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Build the hourly weather table as of ``cutoff``, apply later sheets, and return the changes.

    Rerunning with the same ``output`` applies the sheets added since the last run. The returned
    changes always belong to the latest batch.
    """
    folder = resolve_output_folder(spark, output, "hourly-weather")
    store = HourlyWeatherStore(spark, folder)
    batch = apply_pending_batches(store, folder, [read_sheets(spark, data_dir)], cutoff)
    return store.table.changes(batch)


class WeatherTotalsStore:
    """Running sums and counts of all temperature, wind and rain readings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, join_path(folder, "totals"), TOTALS_SCHEMA, SENSOR_DAY_KEY, "fecha"
        )

    def apply(self, batch: int, sheets: DataFrame) -> None:
        """Add raw sheets to the totals, writing all sensors of each affected station day."""
        if self.table.has(batch):
            return
        row_count = filter_sheets_by_measure(sheets, MEASURES).count()
        totals = aggregate_sensor_totals(
            repartition_by_row_count(
                parse_sheets(sheets, MEASURES), row_count, *SENSOR_DAY_KEY
            )
        )
        if not self.table.is_new():
            incoming = materialize(totals)
            combined = incoming.unionByName(
                self.table.lookup(incoming.select(*STATION_DAY_KEY))
            )
            sum_exprs = [
                aggregate_per_hour("sum", name).alias(name)
                for name in ("sums", "counts")
            ]
            totals = combined.groupBy(*SENSOR_DAY_KEY).agg(*sum_exprs)
        self.table.merge(batch, totals)

    def touched_days(self, batch: int) -> DataFrame:
        """Return the station days that received a sheet in ``batch``, as of the end of that batch."""
        totals = self.table.changes(batch)
        # Partition by station so the pivot and the per-station window share one shuffle.
        return pivot_to_station_days(
            repartition_by_row_count(totals, totals.count(), "station")
        )

    def days(self, keys: DataFrame) -> DataFrame:
        """Look up the current station days matching ``keys``."""
        return pivot_to_station_days(self.table.lookup(keys.select(*STATION_DAY_KEY)))


class DailyWeatherStore:
    """Station days with history, equivalent to ``build_station_days_with_history`` over all applied sheets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, join_path(folder, "days"), DAILY_SCHEMA, STATION_DAY_KEY, "fecha"
        )
        self._totals = WeatherTotalsStore(spark, folder)

    def apply(self, batch: int, sheets: DataFrame) -> None:
        """Recompute each affected day and the next two stored days, regardless of date gaps."""
        if self.table.has(batch):
            return
        self._totals.apply(batch, sheets)
        days = (
            self._totals.touched_days(batch)
            .drop("readings")
            .withColumn("renew", F.lit(True))
        )
        if not self.table.is_new():
            days = materialize(days)
            days = days.unionByName(self._neighbours(days))
        self.table.merge(
            batch, series.with_history(days, ["station"], "fecha").filter("renew")
        )

    def _neighbours(self, affected_days: DataFrame) -> DataFrame:
        """Return the two stored days on each side of every affected day.

        The following days are flagged for recomputation. Two days always contain at least two
        entries, so no history needs a longer lookback. The search reads only the key columns of
        the required monthly partitions.
        """
        stations = affected_days.select("station").distinct()
        months = self._months_around(affected_days)
        existing = self.table.read(months).join(stations, "station", "left_semi")
        day_keys = (
            existing.select(*STATION_DAY_KEY, F.lit(False).alias("touched"))
            .union(affected_days.select(*STATION_DAY_KEY, F.lit(True)))
            .repartition("station")
            .groupBy(*STATION_DAY_KEY)
            .agg(F.bool_or("touched").alias("touched"))
        )
        station_window = Window.partitionBy("station").orderBy("fecha")
        flagged = day_keys.withColumns(
            {
                "near": F.bool_or("touched").over(station_window.rowsBetween(-2, 2)),
                "renew": F.bool_or("touched").over(station_window.rowsBetween(-2, 0)),
            }
        )
        neighbour_keys = materialize(
            flagged.filter("near AND NOT touched").select(*STATION_DAY_KEY, "renew")
        )
        return (
            self.table.lookup(neighbour_keys.drop("renew"))
            .drop("history")
            .join(neighbour_keys, STATION_DAY_KEY)
        )

    def _months_around(self, affected_days: DataFrame) -> list[str]:
        """Return the monthly partitions that contain all neighbours of the affected days.

        One month on each side is usually enough. All earlier or later months are included only if
        some station has fewer than two days on that side.
        """
        months = self.table.parts()
        if len(months) <= _FEW_MONTHS:
            return list(months)
        bounds = F.add_months(F.min("fecha"), -1), F.add_months(F.max("fecha"), 1)
        min_month, max_month = affected_days.agg(
            *[_month_key(bound) for bound in bounds]
        ).first()
        nearby_months = [month for month in months if min_month <= month <= max_month]
        date_ranges = affected_days.groupBy("station").agg(
            F.min("fecha").alias("a"), F.max("fecha").alias("z")
        )
        by_station = date_ranges.join(
            self.table.read(nearby_months), "station", "left"
        ).groupBy("station")
        side_filters = {"earlier": "fecha < a", "later": "fecha > z"}
        missing_flags = by_station.agg(
            *[
                F.expr(f"count_if({condition}) < 2 AS {side}")
                for side, condition in side_filters.items()
            ]
        )
        needs_earlier, needs_later = missing_flags.agg(
            *map(F.bool_or, side_filters)
        ).first()
        return [
            month
            for month in months
            if (needs_earlier or min_month <= month)
            and (needs_later or month <= max_month)
        ]


class HourlyWeatherStore:
    """One row per station hour, equivalent to ``load_weather`` over all applied sheets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, join_path(folder, "hours"), HOURLY_SCHEMA, STATION_HOUR_KEY, "fecha"
        )
        self._days = DailyWeatherStore(spark, folder)

    def apply(self, batch: int, sheets: DataFrame) -> None:
        """Upsert the hourly rows added or changed by raw sheets, including their lag features."""
        if self.table.has(batch):
            return
        self._days.apply(batch, sheets)
        updated_days = self._days.table.changes(batch).drop(CHANGE_TYPE_COLUMN)
        # One split of the compact daily files would explode into more hourly rows than a task can sort.
        hourly_features = explode_hourly_features(
            repartition_by_row_count(updated_days, updated_days.count(), "station")
        )
        self.table.renew(batch, updated_days.select(*STATION_DAY_KEY), hourly_features)


def _month_key(day: Column) -> Column:
    """Return the month's first day as a string, capped at year 9999 so keys sort chronologically."""
    return F.trunc(F.least(day, F.lit("9999-12-31").cast("date")), "month").cast(
        "string"
    )
