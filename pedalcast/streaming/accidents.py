"""Streaming jobs for accident records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import CASE, LABEL, UNKNOWN
from pedalcast.incremental.features import FeatureStore
from pedalcast.plans.accidents import clean_accidents
from pedalcast.plans.placement import StationAssigner
from pedalcast.plans.stations import load_stations
from pedalcast.sources.batches import BatchTable
from pedalcast.sources.folders import join_path, resolve_output_folder
from pedalcast.sources.keyed_table import KeyedTable
from pedalcast.sources.raw import read_sheets, stream_accidents
from pedalcast.streaming.runner import AVAILABLE_NOW, Pace, run_batches

ACCIDENT_STATION_SCHEMA = {
    CASE: "string",
    "fecha": "date",
    "hora": "string",
    LABEL: "int",
    "station": "bigint",
    "distance": "double",
}
SEEN_ACCIDENT_SCHEMA = {
    "fecha": "date",
    "distrito": "string",
    CASE: "string",
    LABEL: "int",
}
DAILY_SEVERITY_SCHEMA = {
    "fecha": "date",
    "distrito": "string",
    "accidents": "bigint",
    "severe": "bigint",
}


def stream_accident_stations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean and label incoming accident rows, assign stations, and append them to a table."""
    output_dir = resolve_output_folder(spark, output, "accident-stations")
    table = BatchTable(spark, join_path(output_dir, "placed"), ACCIDENT_STATION_SCHEMA)
    assigner = StationAssigner(load_stations(spark, data_dir))

    def append_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.append(batch_id, assigner.place(batch_df))

    run_batches(
        _stream_clean_accidents(spark, data_dir, trigger),
        append_batch,
        output_dir,
        trigger,
    )
    return table.read().drop("batch")


def stream_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the feature table as accident rows arrive.

    A superseding row replaces its accident's stored row, or deletes it if no weather data matches.
    Weather sheets are read only on the first run, although ``FeatureStore`` supports later ones.
    """
    output_dir = resolve_output_folder(spark, output, "feature-stream")
    store = FeatureStore(spark, output_dir, load_stations(spark, data_dir))
    if store.table.is_new():
        store.apply(0, sheets=read_sheets(spark, data_dir))
    accidents = stream_accidents(spark, data_dir, trigger.files_per_batch)
    run_batches(
        accidents,
        lambda batch_id, batch_df: store.apply(batch_id + 1, batch_df),
        output_dir,
        trigger,
    )
    return store.table.read()


def stream_daily_severity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running counts of accidents and severe accidents per day and district.

    Data can arrive arbitrarily late, so previously seen accidents are kept in a table partitioned
    by month, not in a state store. Each batch recomputes only the affected days and districts.
    """
    output_dir = resolve_output_folder(spark, output, "daily-severity")
    group_columns = ["fecha", "distrito"]
    seen_table = KeyedTable(
        spark,
        join_path(output_dir, "seen"),
        SEEN_ACCIDENT_SCHEMA,
        list(SEEN_ACCIDENT_SCHEMA),
        "fecha",
    )
    counts_table = KeyedTable(
        spark,
        join_path(output_dir, "counts"),
        DAILY_SEVERITY_SCHEMA,
        group_columns,
        "fecha",
    )

    def update_counts(batch_id: int, batch_df: DataFrame) -> None:
        seen_table.merge(batch_id, batch_df.distinct())
        affected_groups = seen_table.lookup(
            seen_table.changes(batch_id).select(*group_columns)
        ).groupBy(*group_columns)
        count_exprs = F.count_distinct(CASE).alias("accidents"), F.sum(LABEL).alias(
            "severe"
        )
        counts_table.merge(batch_id, affected_groups.agg(*count_exprs))

    valid_df = _stream_clean_accidents(spark, data_dir, trigger).dropna(
        subset=[CASE, "fecha"]
    )
    run_batches(
        valid_df.fillna(UNKNOWN, ["distrito"]).select(*SEEN_ACCIDENT_SCHEMA),
        update_counts,
        output_dir,
        trigger,
    )
    return counts_table.read()


def _stream_clean_accidents(
    spark: SparkSession, data_dir: str, trigger: Pace
) -> DataFrame:
    return clean_accidents(stream_accidents(spark, data_dir, trigger.files_per_batch))
