"""Checkpointing, and join hints and partitioning based on DataFrame size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.sources.folders import file_size, shared_folder

# Broadcast join threshold, measured as JSON text.
BROADCAST_BYTES = 16 * 2**20

# Minimum compressed input size that justifies a separate task.
MIN_BYTES_PER_TASK = 2**17

# Number of daily rows that a task can sort in memory, even after exploding them into hourly rows.
DAYS_PER_TASK = 40_000


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def total_bytes() -> Column:
    """Return an aggregate expression for the uncompressed size of all rows as JSON."""
    return F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its ``total_bytes``."""
    df = materialize(df)
    return df, df.agg(total_bytes()).first()[0]


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a size measured by ``total_bytes`` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the threshold, otherwise a sort-merge join.

    Unless ``size_bytes`` gives its ``total_bytes``, ``df`` is materialized and measured first.
    """
    if size_bytes is None:
        df, size_bytes = materialize_with_size(df)
    return df.hint("broadcast" if fits_broadcast(size_bytes) else "merge")


def repartition_by_row_count(
    daily_df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Repartition ``row_count`` daily rows by key, with at most about ``DAYS_PER_TASK`` per task.

    Spark would size partitions by compressed bytes, but these rows are many times larger in memory.
    """
    if row_count <= DAYS_PER_TASK:
        return daily_df.repartition(*keys)
    cores = daily_df.sparkSession.sparkContext.defaultParallelism
    return daily_df.repartition(max(cores, math.ceil(row_count / DAYS_PER_TASK)), *keys)


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a file scan if its input splits would leave most cores idle.

    This helps when rows are expensive to parse. Large inputs already have enough splits and tiny
    ones are not worth a shuffle, so both are returned unchanged.
    """
    spark = scan.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_splits = scan.select().rdd.getNumPartitions()
    if 2 * num_splits >= cores:
        return scan
    size_bytes = sum(file_size(spark, file) for file in scan.inputFiles())
    num_partitions = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    return scan.repartition(num_partitions) if num_partitions > 2 * num_splits else scan
