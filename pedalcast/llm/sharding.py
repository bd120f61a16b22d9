"""Assign document groups to fixed-capacity shards using best-fit-decreasing bin packing.

Spark aggregates and sorts the groups. The packing is planned on a histogram of group sizes and
applied as runs over the sorted order, so no group or document is ever collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.best_fit import best_fit_decreasing, find_min_capacity
from pedalcast.llm.frames import (
    null_safe_key,
    add_global_row_number,
    nest_columns,
    text_digest,
    unnest_columns,
    text_or_empty,
)
from pedalcast.llm.workers import prepare_workers
from pedalcast.operators.joins import join_lookup
from pedalcast.sources.versions import new_version

# Rounding up to this many significant bits adds at most 0.2% and leaves under 30,000 unique sizes.
SIZE_PRECISION_BITS = 10


def stored_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one terminator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both consecutive from 0.

    Pass either the ``capacity`` of a shard or the number of ``shards``. Given a shard count, the
    minimum sufficient capacity is used, which makes the shards nearly equal in size. Rows with the
    same ``group`` (the text by default) are contiguous in one shard and ordered by ``doc_id``.
    ``size`` defaults to ``stored_bytes``. No shard exceeds the capacity, except that an oversized
    group gets its own shard. With few groups, the last shards may be unused.

    Large groups are partially aggregated per task, joined by broadcast or with salting, and
    numbered by range partitioning, so they never end up in a single task. Rows that also share
    their id are distinguished by their input partition.

    A null text is treated as empty, and null group keys form one group. Every group has a size of
    at least 1. Groups of equal size are ordered by hash. Every row gets its own slot, including
    duplicates. Existing ``shard`` and ``slot`` columns are replaced, and an empty input produces
    no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    rows = nest_columns(
        documents,
        group=text_digest(null_safe_key(text_or_empty() if group is None else group)),
        size=stored_bytes() if size is None else size.cast("long"),
        doc_id=F.col("doc_id"),
    )
    group_shards = _assign_groups_to_shards(rows, capacity, shards)
    # Unlike a row's position, its input partition id is stable across task retries.
    rows = rows.withColumn("split", F.spark_partition_id())
    tiebreakers = ["doc_id", "split"]
    assigned = join_lookup(rows, group_shards, ["group"], tiebreakers)
    numbered = add_global_row_number(
        assigned.drop("group", "size"), ["shard", "turn", *tiebreakers], "position"
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    with_offsets = join_lookup(numbered, shard_offsets, ["shard"], ["position"])
    return unnest_columns(
        with_offsets, shard=F.col("shard"), slot=F.col("position") - F.col("first")
    )


def write_shards(assigned: DataFrame, folder: str) -> str:
    """Write the result of ``assign_shards`` as a new version of ``folder`` and return its path.

    Each shard is a Parquet partition ``shard=N``. Reading its files in name order yields its rows
    in slot order.
    """
    with new_version(assigned.sparkSession, folder) as version_path:
        assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(
            version_path
        )
    return version_path


def _assign_groups_to_shards(
    rows: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Return each ``group`` with its rank by descending size (``turn``) and its ``shard``."""
    spark = rows.sparkSession
    prepare_workers(spark)
    group_sizes = rows.groupBy("group").agg(
        F.greatest(F.sum("size"), F.lit(1)).alias("size")
    )
    granularity = F.expr(
        f"shiftleft(1L, greatest(length(bin(size)) - {SIZE_PRECISION_BITS}, 0))"
    )
    rounded = group_sizes.withColumn(
        "size", F.col("size") + F.pmod(-F.col("size"), granularity)
    )
    groups = add_global_row_number(rounded, [F.desc("size"), "group"], "turn")

    histogram = [tuple(row) for row in groups.groupBy("size").count().collect()]
    runs = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    # Each run exhausts a size or halves a shard's free capacity, which bounds the number of runs.
    plan = spark.sparkContext.broadcast(
        (
            np.cumsum([run.items for run in runs]),
            np.array([run.bin for run in runs], np.int32),
        )
    )

    @F.arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        run_ends, shard_ids = plan.value
        return pa.array(shard_ids[np.searchsorted(run_ends, ranks.to_numpy(), "right")])

    return groups.select("group", "turn", lookup_shard("turn").alias("shard"))
