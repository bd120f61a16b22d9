"""Merge-on-read upserts and deletes on plain Parquet, without rewriting the table.

Each batch appends only its changed rows, and reads return the latest row for each key.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELETED,
    INSERTED,
    diff_snapshots,
)
from pedalcast.operators.columns import get_existing_columns
from pedalcast.operators.joins import join_null_safe, apply_bloom_filter
from pedalcast.operators.sizing import fits_broadcast, with_join_hint, total_bytes
from pedalcast.sources.batches import BatchTable
from pedalcast.sources.folders import join_path
from pedalcast.sources.schemas import Schema
from pedalcast.sources.tables import create_empty_df

SNAPSHOT_INTERVAL = 50

# Default number of hash buckets for tables whose key has no date column.
NUM_BUCKETS = 32

# Partition directory value for a null month.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class KeyedTable:
    """A table with one row per ``key``, partitioned so a batch's cost scales with its changes.

    If ``day`` names a date column in the key, the table is partitioned by month. Otherwise the key
    is hashed into ``buckets`` partitions; this number must not change for an existing table.
    Lookups read only the partitions they need. Every ``snapshot_every`` batches, the modified
    partitions are compacted into a snapshot, so reads never merge more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema,
        key: Sequence[str],
        day: str | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
        buckets: int = NUM_BUCKETS,
    ):
        self._spark = spark
        self._layout = layout
        self._key = key
        self._day = day
        self._snapshot_every = snapshot_every
        if day:
            self._part = "month"
            partition_type = "date"
            self._part_of = F.trunc(day, "month")
        else:
            self._part = "bucket"
            partition_type = "int"
            self._part_of = F.pmod(F.hash(*key), F.lit(buckets))
        storage_schema = {
            **layout,
            CHANGE_TYPE_COLUMN: "string",
            self._part: partition_type,
        }
        self._changes = BatchTable(
            spark, join_path(path, "changes"), storage_schema, self._part
        )
        self._snapshots = BatchTable(
            spark, join_path(path, "snapshots"), storage_schema, self._part
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been merged."""
        return batch_id in self._changes.batches()

    def is_new(self) -> bool:
        """Return True if no batch has been merged yet."""
        return not self._changes.batches()

    def merge(self, batch_id: int, df: DataFrame) -> None:
        """Upsert rows by key, and delete those whose ``change`` is ``deleted``.

        Merging the same batch again is a no-op. New batch IDs must be increasing.
        """
        merged_ids = self._changes.batches()
        if batch_id in merged_ids:
            return
        if merged_ids and batch_id < merged_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot follow {merged_ids[-1]} in {self._changes.path}"
            )
        self._changes.append(batch_id, self._as_stored(df))
        if (len(merged_ids) + 1) % self._snapshot_every == 0:
            modified_partitions = set().union(
                *map(self._changes.partitions, self._since_snapshot())
            )
            self._snapshots.append(
                batch_id, self._as_stored(self._latest(modified_partitions))
            )

    def renew(self, batch_id: int, scope_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows in ``lookup(scope_df)`` with ``df``, merging only the differences."""
        if self.is_new():
            self.merge(batch_id, df.withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERTED)))
        else:
            self.merge(batch_id, diff_snapshots(self.lookup(scope_df), df, self._key))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows merged by a batch, including their ``change`` column."""
        return self._changes.read([batch_id]).select(*self._layout, CHANGE_TYPE_COLUMN)

    def parts(self) -> set[str]:
        """Return all written partition values: ISO month start dates or bucket numbers."""
        batch_ids = self._changes.batches()[:1] + self._since_snapshot()
        return set(self._newest_snapshots()).union(
            *map(self._changes.partitions, batch_ids)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given ``partitions``."""
        if self.is_new():
            return create_empty_df(self._spark, self._layout)
        return self._latest(partitions).filter(_is_not_deleted()).select(*self._layout)

    def lookup(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the current rows that match a row of ``keys_df`` on all of its columns.

        The lookup keys drive partition pruning, and their ranges let Parquet skip row groups.
        ``keys_df`` is evaluated more than once, so it should be materialized.

        Callers that join the result anyway can pass ``exact=False`` to avoid a shuffle, in which
        case the result may include non-matching rows.
        """
        if self.is_new():
            return create_empty_df(self._spark, self._layout)
        # Collect the statistics as strings: PySpark cannot round-trip dates before the year 1000.
        stat_exprs = {
            name: F.array(F.min(name), F.max(name)) for name in keys_df.columns
        }
        if set([self._day] if self._day else self._key) <= set(keys_df.columns):
            # The collected set is bounded by the number of months or buckets.
            stat_exprs["parts"] = F.collect_set(_partition_name(self._part_of))
        string_exprs = [
            expr.cast("array<string>").alias(name) for name, expr in stat_exprs.items()
        ]
        stats = (
            keys_df.agg(*string_exprs, total_bytes().alias("bytes")).first().asDict()
        )
        if fits_broadcast(stats["bytes"]):
            df = self.read(stats.get("parts"))
        else:
            df = self._latest(stats.get("parts"), keys_df).filter(_is_not_deleted())
            df, keys_df = df.select(*self._layout), keys_df.distinct()
        for name in keys_df.columns:
            df = df.filter(F.isnull(name) | self._between(name, *stats[name]))
        if not exact and not fits_broadcast(stats["bytes"]):
            return df
        keys_df = with_join_hint(keys_df, stats["bytes"])
        return join_null_safe(df, keys_df, keys_df.columns, "left_semi")

    def _between(self, name: str, low: str | None, high: str | None) -> Column:
        data_type = self._layout[name]
        if data_type == "date" and low and low.startswith("1582-10"):
            # Bounds are pushed down as java.sql.Date, whose calendar skips ten days of this month.
            low = "1582-10-01"
        return F.col(name).between(
            F.lit(low).cast(data_type), F.lit(high).cast(data_type)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if CHANGE_TYPE_COLUMN not in df.columns:
            df = df.withColumn(CHANGE_TYPE_COLUMN, F.lit(None).cast("string"))
        df = df.withColumn(self._part, self._part_of)
        # Rebalance by bucket, or every task would write a small file for each bucket.
        return df if self._day else df.hint("rebalance", self._part)

    def _since_snapshot(self) -> list[int]:
        """Return the batch IDs not yet compacted. The first batch acts as the initial snapshot."""
        batch_ids = self._changes.batches()
        last_snapshot_id = max(self._snapshots.batches() + batch_ids[:1], default=0)
        return [batch_id for batch_id in batch_ids if batch_id > last_snapshot_id]

    def _newest_snapshots(self) -> dict[str, int]:
        batch_ids = self._snapshots.batches()
        return {
            partition: batch_id
            for batch_id in batch_ids
            for partition in self._snapshots.partitions(batch_id)
        }

    def _latest(
        self, partitions: Collection[str] | None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, keeping new tombstones so emptied partitions get written.

        If ``keys_df`` is given, a Bloom filter drops most non-matching keys before any shuffle.
        """
        key_columns = (
            get_existing_columns(keys_df, self._key) if keys_df is not None else []
        )

        def prefilter(df: DataFrame) -> DataFrame:
            return (
                apply_bloom_filter(df, keys_df.select(*key_columns))
                if key_columns
                else df
            )

        partition_name = _partition_name(F.col(self._part))
        partition_filter = (
            F.lit(True) if partitions is None else partition_name.isin(list(partitions))
        )
        df = self._changes.read(self._changes.batches()[:1])
        if latest_snapshots := self._newest_snapshots():
            snapshot_keys = [
                f"{batch_id}/{partition}"
                for partition, batch_id in latest_snapshots.items()
            ]
            snapshot_df = self._snapshots.read(sorted(set(latest_snapshots.values())))
            snapshot_df = snapshot_df.filter(
                F.concat_ws("/", "batch", partition_name).isin(snapshot_keys)
            )
            df = df.filter(~partition_name.isin(list(latest_snapshots))).unionByName(
                snapshot_df
            )
        df = prefilter(df.filter(partition_filter & _is_not_deleted()))
        if uncompacted_ids := self._since_snapshot():
            changes_df = prefilter(
                self._changes.read(uncompacted_ids).filter(partition_filter)
            )
            unchanged_df = join_null_safe(
                df, changes_df.select(*self._key), self._key, "left_anti"
            )
            if len(uncompacted_ids) > 1:
                latest_row = F.max_by(F.struct(*changes_df.columns), "batch").alias(
                    "row"
                )
                changes_df = (
                    changes_df.groupBy(*self._key).agg(latest_row).select("row.*")
                )
            df = unchanged_df.unionByName(changes_df)
        return df


def _partition_name(partition: Column) -> Column:
    return F.coalesce(partition.cast("string"), F.lit(_NULL_PARTITION))


def _is_not_deleted() -> Column:
    return ~F.col(CHANGE_TYPE_COLUMN).eqNullSafe(DELETED)
