"""Salt heavily duplicated rows to avoid data skew.

Rows that are equal in every column have the same hash and the same sort key, so both hash and
range partitioning would send them all to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.sizing import with_join_hint

# Approximate number of runs (chunks of duplicate rows) that fit in one task.
RUNS_PER_TASK = 8


def split_repeats(texts: DataFrame, task_bytes: int) -> tuple[DataFrame, int]:
    """Return all rows with a ``run`` salt column added, and the total text size in bytes.

    The input has ``doc_id`` and non-null ``text``. Heavily duplicated rows are split into runs that
    each take a small fraction of ``task_bytes``, so the three columns together never form a hot
    key. All other rows get run 0 and are not shuffled. Runs are derived from the duplicate count
    rather than row order, so they are deterministic across task retries.
    """
    run_bytes = task_bytes // RUNS_PER_TASK
    row_bytes = F.octet_length("text") + 1
    zero = F.lit(0).cast("long")
    keyed = texts.withColumns({"run": zero, "key": F.xxhash64("doc_id", "text")})
    key_stats = keyed.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    is_hot = (F.col("rows") > 1) & (F.col("bytes") > run_bytes)
    total_bytes, hot_bytes = key_stats.agg(
        F.sum("bytes"), F.sum(F.when(is_hot, F.col("bytes")))
    ).first()
    if not hot_bytes:
        return keyed.drop("key"), total_bytes or 0

    hot_keys = with_join_hint(key_stats.filter(is_hot).select("key"))
    duplicate_counts = (
        keyed.join(hot_keys, "key", "left_semi").groupBy("doc_id", "text").count()
    )
    rows_per_run = F.greatest(F.floor(run_bytes / row_bytes), F.lit(1))
    runs = duplicate_counts.withColumn(
        "run", F.explode(F.sequence(zero, F.col("count") - 1, rows_per_run))
    )
    partitioned = runs.repartition(hot_bytes // task_bytes + 1, "doc_id", "text", "run")
    run_length = F.least(rows_per_run, F.col("count") - F.col("run")).cast("int")
    salted = partitioned.select(
        "doc_id", "text", F.explode(F.array_repeat("run", run_length)).alias("run")
    )
    return (
        keyed.join(hot_keys, "key", "left_anti").drop("key").unionByName(salted),
        total_bytes,
    )
