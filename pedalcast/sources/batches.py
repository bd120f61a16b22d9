"""An append-only Parquet table of numbered batches, each written exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalcast.sources.folders import join_path, glob, parent
from pedalcast.sources.schemas import Schema
from pedalcast.sources.tables import read_partition_folders
from pedalcast.sources.versions import (
    list_committed_versions,
    folder_number,
    new_version,
)


class BatchTable:
    """A table with one folder per batch, optionally partitioned by the ``partition`` column.

    A batch is visible only once committed and is immutable afterwards, so a job can fail at any
    point and safely retry its last batch. Only one writer at a time is supported: an instance
    lists the committed batches on creation and then tracks only its own appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema,
        partition: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._layout = layout
        self._partition = partition
        versions = list_committed_versions(spark, join_path(path, "batch=*"))
        self._folders = {
            folder_number(parent(version)): version for version in versions
        }
        self._partitions: dict[int, set[str]] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._folders)

    def partitions(self, batch_id: int) -> set[str]:
        """Return a batch's partition values as they appear in the folder names."""
        if batch_id not in self._partitions:
            folders = glob(
                self._spark, join_path(self._folders[batch_id], f"{self._partition}=*")
            )
            self._partitions[batch_id] = {
                folder.rpartition("=")[2] for folder in folders
            }
        return self._partitions[batch_id]

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch idempotently, skipping it if it is already committed."""
        if batch_id in self._folders:
            return
        with new_version(
            self._spark, join_path(self.path, f"batch={batch_id}")
        ) as folder:
            df.select(*self._layout).write.parquet(folder, partitionBy=self._partition)
        self._folders[batch_id] = folder

    def read(self, batch_ids: Sequence[int] = ()) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        folders = [self._folders[batch_id] for batch_id in batch_ids or self._folders]
        return read_partition_folders(
            self._spark, self.path, folders, {**self._layout, "batch": "bigint"}
        )
