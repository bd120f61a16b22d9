"""Upsert weather sheets so that each revision replaces the previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.incremental.arrivals import CUTOFF, apply_pending_batches
from pedalcast.operators.changes import CHANGE_TYPE_COLUMN, INSERTED
from pedalcast.plans.weather import (
    SENSOR_DAY_KEY,
    filter_keyed_sheets,
    aggregate_per_hour,
    with_hour_values,
)
from pedalcast.sources.folders import resolve_output_folder
from pedalcast.sources.keyed_table import KeyedTable
from pedalcast.sources.raw import read_sheets

SHEET_SCHEMA = {
    "station": "bigint",
    "magnitud": "int",
    "fecha": "date",
    "received_at": "timestamp_ntz",
    "hour_values": "array<double>",
}


def upsert_weather_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Load the sheets received before ``cutoff``, upsert the rest, and return the table.

    Rerunning with the same ``output`` upserts the sheets added since the last run. The ``change``
    column shows whether the latest batch ``inserted``, ``replaced`` or ``kept`` each sheet.
    """
    folder = resolve_output_folder(spark, output, "sheets")
    store = SheetStore(spark, folder)
    batch = apply_pending_batches(store, folder, [read_sheets(spark, data_dir)], cutoff)
    changes = store.table.changes(batch).select(*SENSOR_DAY_KEY, CHANGE_TYPE_COLUMN)
    return (
        store.table.read()
        .join(changes, SENSOR_DAY_KEY, "left")
        .fillna("kept", [CHANGE_TYPE_COLUMN])
    )


class SheetStore:
    """Table of the latest sheet for each station, magnitude and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, SHEET_SCHEMA, SENSOR_DAY_KEY, day="fecha")

    def apply(self, batch: int, sheets: DataFrame) -> None:
        """Upsert raw sheets. An existing sheet is replaced only by one with a later ``received_at``."""
        if self.table.has(batch):
            return
        sheets = with_hour_values(filter_keyed_sheets(sheets), keep=["received_at"])
        existing = self.table.lookup(sheets.select(*SENSOR_DAY_KEY))
        existing = existing.select(
            *SENSOR_DAY_KEY, F.col("received_at").alias("stored_at")
        )
        change_type = F.when(F.isnull("stored_at"), INSERTED).when(
            F.col("received_at") > F.col("stored_at"), "replaced"
        )
        classified = (
            get_latest_sheets(sheets)
            .join(existing, SENSOR_DAY_KEY, "left")
            .withColumn(CHANGE_TYPE_COLUMN, change_type)
        )
        self.table.merge(batch, classified.filter(F.isnotnull(CHANGE_TYPE_COLUMN)))


def get_latest_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest valid sheet per sensor day, averaging sheets tied on ``received_at``."""
    hourly_means = aggregate_per_hour("avg", "hour_values").alias("hour_values")
    versions = sheets.groupBy(*SENSOR_DAY_KEY, "received_at").agg(hourly_means)
    return versions.groupBy(*SENSOR_DAY_KEY).agg(
        F.max("received_at").alias("received_at"),
        F.max_by("hour_values", "received_at").alias("hour_values"),
    )
