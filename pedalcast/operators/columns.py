"""Select and add columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the requested column names that exist in the DataFrame, in the requested order."""
    available = set(df.columns)
    return [name for name in names if name in available]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    does not do this for the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
