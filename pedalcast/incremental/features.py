"""Incrementally update the feature table as accident rows and weather sheets arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pedalcast.concurrency import run_concurrently
from pedalcast.domain import CASE, CATEGORICAL_COLUMNS, LABEL
from pedalcast.incremental.arrivals import CUTOFF, apply_pending_batches
from pedalcast.incremental.weather import DailyWeatherStore
from pedalcast.operators.changes import CHANGE_TYPE_COLUMN
from pedalcast.operators.sizing import repartition_by_row_count, materialize, spread
from pedalcast.plans.accidents import clean_accidents
from pedalcast.plans.features import feature_rows, match_weather, filter_weather_matched
from pedalcast.plans.placement import StationAssigner, choose_rows
from pedalcast.plans.stations import load_stations
from pedalcast.plans.weather import STATION_DAY_KEY
from pedalcast.sources import schemas
from pedalcast.sources.folders import join_path, resolve_output_folder
from pedalcast.sources.keyed_table import KeyedTable
from pedalcast.sources.raw import read_accidents, read_sheets

SELECTED_ROWS_SCHEMA = {
    CASE: "string",
    "distance": "double",
    LABEL: "int",
    "station": "bigint",
    "fecha": "date",
    "hora": "string",
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
    "x": "double",
    "y": "double",
}
_CASES_SCHEMA = {"station": "bigint", "fecha": "date", CASE: "string"}

# Number of accident rows that use about as much memory as one row holding a day's hourly values.
_ROWS_PER_DAY = 4


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Build the feature table as of ``cutoff``, apply later rows, and return the changes.

    Rerunning with the same ``output`` applies the rows added since the last run. The returned
    changes always belong to the latest batch.
    """
    folder = resolve_output_folder(spark, output, "feature-store")
    store = FeatureStore(spark, folder, load_stations(spark, data_dir))
    sources = [spread(read_accidents(spark, data_dir)), read_sheets(spark, data_dir)]
    return store.table.changes(apply_pending_batches(store, folder, sources, cutoff))


class FeatureStore:
    """Incremental feature table, equivalent to ``build_feature_table`` over all applied batches.

    A second table holds the selected row of every accident, even those without weather, because
    later rows must be ranked against it and a late sheet may still supply its weather. Both tables
    are partitioned by case number. A third, partitioned by month, indexes every case ever assigned
    to each station day.
    """

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        self._spark = spark
        self.table = KeyedTable(
            spark, join_path(folder, "features"), schemas.FEATURE_SCHEMA, [CASE]
        )
        self._chosen = KeyedTable(
            spark, join_path(folder, "chosen"), SELECTED_ROWS_SCHEMA, [CASE]
        )
        self._cases = KeyedTable(
            spark,
            join_path(folder, "cases"),
            _CASES_SCHEMA,
            list(_CASES_SCHEMA),
            "fecha",
        )
        self._weather = DailyWeatherStore(spark, folder)
        self._placer = StationAssigner(stations)

    def apply(
        self,
        batch: int,
        accidents: DataFrame | None = None,
        sheets: DataFrame | None = None,
    ) -> None:
        """Merge the inserts, updates and deletes resulting from raw accident rows and sheets."""
        if self.table.has(batch):
            return
        inputs = ((self._weather.apply, sheets), (self._choose_again, accidents))
        steps = [
            partial(handler, batch, df) for handler, df in inputs if df is not None
        ]
        run_concurrently(self._spark, *steps)
        affected = self._affected_accidents(batch)
        if affected is None:
            return
        station_days = self._weather.table.lookup(
            affected.select(*STATION_DAY_KEY), exact=False
        )
        features = filter_weather_matched(
            feature_rows(match_weather(affected, station_days, affected.count()))
        )
        self.table.renew(batch, affected.select(CASE), features)

    def _choose_again(self, batch: int, accidents: DataFrame) -> None:
        if not self._chosen.has(batch):
            candidates = self._placer.candidates(clean_accidents(accidents))
            # Row selection sorts within each task, and one split of a compact file holds millions of rows.
            scaled_row_count = accidents.count() // _ROWS_PER_DAY
            selected = choose_rows(
                repartition_by_row_count(candidates, scaled_row_count, CASE)
            )
            if not self._chosen.is_new():
                incoming = materialize(selected.select(*SELECTED_ROWS_SCHEMA))
                selected = choose_rows(
                    incoming.unionByName(self._chosen.lookup(incoming.select(CASE)))
                )
            self._chosen.merge(batch, selected)
        self._cases.merge(batch, self._chosen.changes(batch).select(*_CASES_SCHEMA))

    def _affected_accidents(self, batch: int) -> DataFrame | None:
        """Return the selected rows of accidents with new rows or recomputed weather in this batch."""
        incoming = (
            self._chosen.changes(batch).drop(CHANGE_TYPE_COLUMN)
            if self._chosen.has(batch)
            else None
        )
        if self.table.is_new() or not self._weather.table.has(batch):
            return incoming
        cases = self._cases.lookup(
            self._weather.table.changes(batch).select(*STATION_DAY_KEY)
        )
        weather_affected = self._chosen.lookup(materialize(cases.select(CASE)))
        return materialize(
            weather_affected
            if incoming is None
            else weather_affected.union(incoming).distinct()
        )
