"""Detect changes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.numeric import TOLERANCE

CHANGE_TYPE_COLUMN = "change"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed rows, labeled ``inserted``, ``updated`` or ``deleted`` in ``change``.

    Deleted rows keep their old values. Doubles within ``TOLERANCE`` are considered equal.
    """
    before = old.withColumn("_present", F.lit(True)).alias("old")
    after = new.withColumn("_present", F.lit(True)).alias("new")
    join_condition = F.expr(
        " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in keys)
    )
    unchanged = F.expr(
        " AND ".join(_values_equal_sql(*column) for column in new.dtypes)
    )
    change_type = (
        F.when(F.isnull("old._present"), INSERTED)
        .when(F.isnull("new._present"), DELETED)
        .when(~unchanged, UPDATED)
    )
    values = [
        f"IF(new._present, new.`{name}`, old.`{name}`) AS `{name}`"
        for name in new.columns
    ]
    joined = before.join(after, join_condition, "full").withColumn(
        CHANGE_TYPE_COLUMN, change_type
    )
    return joined.filter(F.isnotnull(CHANGE_TYPE_COLUMN)).selectExpr(
        *values, CHANGE_TYPE_COLUMN
    )


def _values_equal_sql(name: str, data_type: str) -> str:
    equal = f"old.`{name}` <=> new.`{name}`"
    if data_type != "double":
        return equal
    return f"({equal} OR (abs(old.`{name}` - new.`{name}`) <= {TOLERANCE}) IS TRUE)"
