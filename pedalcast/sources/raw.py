"""Readers for the three raw sources, stored as Parquet tables or delimited files.

The Parquet table is used if it exists. Otherwise the semicolon-separated files in the source's
subdirectory are read into the same columns, so every batch job supports both formats.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import CATEGORICAL_COLUMNS, OPTIONAL_CATEGORICAL_COLUMNS
from pedalcast.operators.sizing import spread
from pedalcast.sources import schemas
from pedalcast.sources.delimited import read_delimited, read_lines
from pedalcast.sources.folders import join_path, exists
from pedalcast.sources.tables import has_table, read_table, stream_table

# Accepted subdirectory names for each source.
SUBFOLDERS = {
    "accidents": ("accidents", "accidentes"),
    "stations": ("stations", "estaciones"),
    "weather": ("weather", "meteo"),
}


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read person-level accident rows as strings, with ``layout`` set to ``old`` or ``new``.

    Categorical feature columns are included only if present in the source.
    """
    dfs = [
        read_table(spark, data_dir, f"accidents_{layout}").withColumn(
            "layout", F.lit(layout)
        )
        for layout in ("old", "new")
        if has_table(spark, data_dir, f"accidents_{layout}")
    ]
    if dfs:
        return _union_by_name(dfs)
    schema = {
        **schemas.NEW_ACCIDENT_SCHEMA,
        **schemas.OLD_ACCIDENT_SCHEMA,
        **dict.fromkeys(OPTIONAL_CATEGORICAL_COLUMNS, "string"),
    }
    folder = _get_source_folder(spark, data_dir, "accidents")
    df = read_delimited(
        spark,
        folder,
        schema,
        optional=CATEGORICAL_COLUMNS + OPTIONAL_CATEGORICAL_COLUMNS,
    )
    is_new_layout = F.array_contains("names", "lesividad")
    return df.withColumn("layout", F.when(is_new_layout, "new").otherwise("old")).drop(
        "names"
    )


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather station registry."""
    if has_table(spark, data_dir, "stations"):
        return read_table(spark, data_dir, "stations")
    folder = _get_source_folder(spark, data_dir, "stations")
    return read_delimited(spark, folder, schemas.STATION_SCHEMA).drop("names")


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather sheets: one row per reported station, measurement type and day."""
    if has_table(spark, data_dir, "weather_sheets"):
        return spread(read_table(spark, data_dir, "weather_sheets"))
    folder = _get_source_folder(spark, data_dir, "weather")
    return read_delimited(spark, folder, schemas.SHEET_SCHEMA).drop("names")


def read_source_lines(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read unparsed lines from one or all sources, with ``file_name`` prefixed by ``<source>/``."""
    if has_table(spark, data_dir, "source_lines"):
        lines = spread(read_table(spark, data_dir, "source_lines"))
        return (
            lines.filter(F.col("file_name").startswith(f"{source}/"))
            if source
            else lines
        )
    available_sources = [
        name for name in SUBFOLDERS if _find_source_folders(spark, data_dir, name)
    ]
    return _union_by_name(
        [
            read_lines(spark, _get_source_folder(spark, data_dir, name)).withColumn(
                "file_name", F.concat(F.lit(f"{name}/"), "file_name")
            )
            for name in ([source] if source else available_sources or SUBFOLDERS)
        ]
    )


def stream_accidents(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read person-level rows from both accident tables as a single stream."""
    old_df = stream_table(
        spark, data_dir, "accidents_old", schemas.OLD_ACCIDENT_SCHEMA, files_per_batch
    )
    new_df = stream_table(
        spark, data_dir, "accidents_new", schemas.NEW_ACCIDENT_SCHEMA, files_per_batch
    )
    return _union_by_name([old_df, new_df])


def stream_sheets(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the weather sheets as a stream."""
    return stream_table(
        spark, data_dir, "weather_sheets", schemas.SHEET_SCHEMA, files_per_batch
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _find_source_folders(spark: SparkSession, data_dir: str, source: str) -> list[str]:
    candidates = (join_path(data_dir, name) for name in SUBFOLDERS[source])
    return [folder for folder in candidates if exists(spark, folder)]


def _get_source_folder(spark: SparkSession, data_dir: str, source: str) -> str:
    folders = _find_source_folders(spark, data_dir, source)
    if not folders:
        raise FileNotFoundError(
            f"{data_dir} has neither a table nor a folder of {source}"
        )
    return folders[0]
