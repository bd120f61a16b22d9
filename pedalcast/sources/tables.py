"""Read and write Parquet tables stored as ``<name>.parquet`` in a data directory.

A table is a single file, a directory of files, or a versioned directory from ``replace_table``.
"""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcast.sources.folders import join_path, exists, glob
from pedalcast.sources.schemas import Schema, to_ddl
from pedalcast.sources.versions import (
    current_version,
    list_committed_versions,
    folder_number,
    new_version,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    path = table_path(data_dir, name)
    return spark.read.parquet(_find_current_version(spark, path) or path)


def table_version(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the table's current version number, or 0 if it is unversioned."""
    version_dir = _find_current_version(spark, table_path(data_dir, name))
    return folder_number(version_dir) if version_dir else 0


def read_append_table(
    spark: SparkSession, data_dir: str, name: str, schema: Schema
) -> DataFrame:
    """Read an append-only table, returning an empty DataFrame if it does not exist yet."""
    if not has_table(spark, data_dir, name):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only when its path is a glob pattern.
    pattern = table_path(data_dir, f"{{{name}}}")
    return reader.parquet(
        _find_current_version(spark, table_path(data_dir, name)) or pattern
    )


def replace_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite the table by writing a new version, and return the stored data."""
    with new_version(df.sparkSession, table_path(data_dir, name)) as version_dir:
        df.write.parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def replace_partitions(
    df: DataFrame, data_dir: str, name: str, partition_column: str
) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions unchanged."""
    with new_version(df.sparkSession, table_path(data_dir, name)) as version_dir:
        df.write.partitionBy(partition_column).parquet(version_dir)


def read_partitions(
    spark: SparkSession, data_dir: str, name: str, partition_column: str, schema: Schema
) -> DataFrame:
    """Read a table written by ``replace_partitions``, with support for partition pruning."""
    path = table_path(data_dir, name)
    latest_partitions = {
        partition_dir.removeprefix(version_dir): partition_dir
        for version_dir in list_committed_versions(spark, path)
        for partition_dir in glob(
            spark, join_path(version_dir, f"{partition_column}=*")
        )
    }
    return read_partition_folders(spark, path, latest_partitions.values(), schema)


def read_partition_folders(
    spark: SparkSession, base_path: str, partition_dirs: Iterable[str], schema: Schema
) -> DataFrame:
    """Read directories under ``base_path``, including their ``name=value`` partition columns."""
    if not (partition_dirs := list(partition_dirs)):
        return create_empty_df(spark, schema)
    reader = spark.read.schema(to_ddl(schema)).option("basePath", base_path)
    return reader.parquet(*partition_dirs).select(*schema)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding Python workers. Missing keys become null."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that lets Spark optimize away downstream joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the table's current version directory, or None if it is unversioned."""
    version_dir = current_version(spark, path)
    if version_dir is None and glob(spark, join_path(path, "version=*")):
        raise FileNotFoundError(f"no write of {path} has run to its end")
    return version_dir
