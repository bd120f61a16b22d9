"""Streaming jobs that aggregate weather sheets and join them with accidents.

A sheet may revise any past hour, so totals are stored in tables partitioned by month rather than
in the executors' state stores, where they would grow without bound.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import run_concurrently
from pedalcast.domain import CASE, MEASURES
from pedalcast.incremental.weather import WeatherTotalsStore
from pedalcast.operators import series
from pedalcast.operators.changes import CHANGE_TYPE_COLUMN
from pedalcast.operators.sizing import materialize
from pedalcast.plans.accidents import clean_accidents
from pedalcast.plans.features import accident_tick, join_station_days
from pedalcast.plans.placement import StationAssigner
from pedalcast.plans.stations import load_stations
from pedalcast.plans.weather import (
    STATION_DAY_KEY,
    STATION_HOUR_KEY,
    explode_hourly_measures,
    filter_sheets_by_measure,
)
from pedalcast.sources.folders import join_path, resolve_output_folder
from pedalcast.sources.keyed_table import KeyedTable
from pedalcast.sources.raw import stream_accidents, stream_sheets
from pedalcast.streaming.runner import AVAILABLE_NOW, Pace, run_batches, rebalance_batch

_STATION_HOUR_SCHEMA = {"station": "bigint", "fecha": "date", "hora": "string"}
_MEASURE_SCHEMA = dict.fromkeys(MEASURES, "double")

HOURLY_SCHEMA = {**_STATION_HOUR_SCHEMA, **_MEASURE_SCHEMA, "readings": "bigint"}
REQUEST_SCHEMA = {CASE: "string", **_STATION_HOUR_SCHEMA}
MATCH_SCHEMA = {**REQUEST_SCHEMA, **_MEASURE_SCHEMA}

_REQUEST_COLUMNS = (CASE, "fecha", "hora", "coordenada_x_utm", "coordenada_y_utm")


def stream_hourly_weather(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert hourly temperature, wind and rain as weather sheets arrive, including late data."""
    output_dir = resolve_output_folder(spark, output, "hourly-stream")
    totals = WeatherTotalsStore(spark, output_dir)
    table = KeyedTable(
        spark,
        join_path(output_dir, "hours"),
        HOURLY_SCHEMA,
        STATION_HOUR_KEY,
        day="fecha",
    )

    def upsert_batch(batch_id: int, sheets: DataFrame) -> None:
        totals.apply(batch_id, rebalance_batch(sheets))
        table.merge(
            batch_id,
            explode_hourly_measures(totals.touched_days(batch_id)).fillna(
                0.0, MEASURES
            ),
        )

    run_batches(
        _stream_measure_sheets(spark, data_dir, trigger),
        upsert_batch,
        output_dir,
        trigger,
    )
    return table.read()


def stream_accident_weather(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join the accident and weather streams, regardless of which side arrives first.

    Both streams are unioned into one query, so each micro-batch sees a consistent state of both.
    """
    output_dir = resolve_output_folder(spark, output, "accident-weather")
    store = MatchStore(spark, output_dir, load_stations(spark, data_dir))
    accidents = stream_accidents(spark, data_dir, trigger.files_per_batch).select(
        *_REQUEST_COLUMNS
    )
    sheets = _stream_measure_sheets(spark, data_dir, trigger)
    combined_df = accidents.withColumn("is_sheet", F.lit(False)).unionByName(
        sheets.withColumn("is_sheet", F.lit(True)), allowMissingColumns=True
    )

    def join_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Materialize the batch to avoid rereading both sources on every use.
        batch_df = materialize(rebalance_batch(batch_df))
        store.apply(
            batch_id, batch_df.filter("NOT is_sheet"), batch_df.filter("is_sheet")
        )

    run_batches(combined_df, join_batch, output_dir, trigger)
    return store.table.read()


class MatchStore:
    """An incremental join of accidents to weather by station and hour, updated as sheets arrive."""

    def __init__(self, spark: SparkSession, output_dir: str, stations: DataFrame):
        key_columns = list(REQUEST_SCHEMA)
        self.table = KeyedTable(
            spark, join_path(output_dir, "matches"), MATCH_SCHEMA, key_columns, "fecha"
        )
        self._requests = KeyedTable(
            spark,
            join_path(output_dir, "requests"),
            REQUEST_SCHEMA,
            key_columns,
            "fecha",
        )
        self._totals = WeatherTotalsStore(spark, output_dir)
        self._placer = StationAssigner(stations)

    def apply(self, batch_id: int, accidents: DataFrame, sheets: DataFrame) -> None:
        """Join new accidents to weather, and rejoin earlier ones on the updated station-days."""
        if self.table.has(batch_id):
            return
        run_concurrently(
            accidents.sparkSession,
            lambda: self._totals.apply(batch_id, sheets),
            lambda: self._request_weather(batch_id, accidents),
        )
        requests = self._requests.changes(batch_id).drop(CHANGE_TYPE_COLUMN)
        if not self.table.is_new():
            updated_station_days = self._totals.table.changes(batch_id).select(
                *STATION_DAY_KEY
            )
            requests = materialize(
                requests.union(self._requests.lookup(updated_station_days)).distinct()
            )
        matches = (
            join_station_days(requests, self._totals.days(requests))
            .select(*REQUEST_SCHEMA, F.inline(series.entries_at_tick(accident_tick())))
            .fillna(0.0, MEASURES)
        )
        self.table.merge(batch_id, matches)

    def _request_weather(self, batch_id: int, accidents: DataFrame) -> None:
        valid_df = clean_accidents(accidents).filter(accident_tick().isNotNull())
        self._requests.merge(
            batch_id, self._placer.place(valid_df).select(*REQUEST_SCHEMA).distinct()
        )


def _stream_measure_sheets(
    spark: SparkSession, data_dir: str, trigger: Pace
) -> DataFrame:
    """Stream the sheets for ``MEASURES``. Predicate pushdown only works on the stream itself."""
    return filter_sheets_by_measure(
        stream_sheets(spark, data_dir, trigger.files_per_batch), MEASURES
    )
