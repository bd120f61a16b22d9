"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.sizing import materialize

ROW = "row"

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def nest_columns(df: DataFrame, **derived: Column) -> DataFrame:
    """Nest all input columns in the ``ROW`` struct and add ``derived`` as top-level columns.

    This prevents name collisions between an operator's working columns and the caller's columns.
    """
    return df.select(
        F.struct("*").alias(ROW),
        *[column.alias(name) for name, column in derived.items()]
    )


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``ROW`` struct and add ``results``, replacing any columns with the same name."""
    field_names = df.schema[ROW].dataType.names
    columns = {
        name.lower(): F.col(ROW).getField(name).alias(name) for name in field_names
    }
    columns |= {name.lower(): column.alias(name) for name, column in results.items()}
    return df.select(*columns.values())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def null_safe_key(value: Column) -> Column:
    """Build a string join key in which nulls match only other nulls."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global row number, with one shuffle and no single-partition stage.

    Sorted rows are numbered within each partition, then offset by the row counts of the preceding
    partitions. Only one count per partition is collected to the driver.
    """
    # Range partition boundaries are sampled, so materialize the rows before counting them.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<long>"), partition_id
    )
    return sorted_df.withColumn(name, offset + F.col(name) % 2**_ROW_BITS)
