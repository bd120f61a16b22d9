"""Running totals and ranks within groups of any size.

A window function processes a whole group in one task. To handle skew, rows are first
range-partitioned by sort order, so a large group spans many partitions. Each partition is summed
independently and then offset by the group's totals from the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.operators.joins import join_null_safe
from pedalcast.operators.sizing import materialize

# Maximum number of rows of one group to rank in a single task.
ROWS_PER_WINDOW = 1_000_000

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<name>_so_far`` and the group total ``<name>_total``.

    Both are added for each of ``value_cols``. ``order_by`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled. Both uses below, and any retried task, must see the same ones.
    partitioned = materialize(partitioned)
    window = Window.partitionBy(_SLICE_COLUMN, *by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    totals = []
    for name in value_cols:
        running_total = F.sum(name).over(running_window) + F.coalesce(
            f"_{name}_before", F.lit(0)
        )
        group_total = F.coalesce(f"_{name}_all", F.sum(name).over(full_window))
        totals += [
            running_total.alias(f"{name}_so_far"),
            group_total.alias(f"{name}_total"),
        ]
    # Only a partition's first and last groups can span partitions, so the broadcast holds at most
    # two rows per partition.
    offsets = F.broadcast(_compute_slice_offsets(partitioned, by, value_cols))
    return join_null_safe(partitioned, offsets, [_SLICE_COLUMN, *by], "left").select(
        *df.columns, *totals
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group.

    ``largest_group`` is an optional upper bound on the rows per group. Groups that are known to
    be small use a plain window function.
    """
    if largest_group is not None and largest_group <= ROWS_PER_WINDOW:
        window = Window.partitionBy(*by).orderBy(*order_by)
        return df.withColumn("place", F.row_number().over(window))
    running_counts = with_running_totals(
        df.withColumn("_rows", F.lit(1)), by, order_by, ["_rows"]
    )
    return running_counts.select(
        *df.columns, F.col("_rows_so_far").cast("int").alias("place")
    )


def _compute_slice_offsets(
    partitioned: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and overall totals for groups that span several partitions."""
    subtotals = partitioned.groupBy(_SLICE_COLUMN, *by).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    window = Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        _SLICE_COLUMN,
        *by,
        F.count("*").over(full_window).alias("_slices"),
        *[
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in value_cols
        ],
        *[F.sum(name).over(full_window).alias(f"_{name}_all") for name in value_cols],
    )
    return offsets.filter(F.col("_slices") > 1).drop("_slices")
