"""Equi-joins that handle data skew and null keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.sizing import (
    fits_broadcast,
    repartition_by_row_count,
    materialize_with_size,
)

# Target rows per salt bucket. A key with more rows than this is treated as a hot key.
ROWS_PER_SALT = 10_000
MAX_SALT_BUCKETS = 2**14

# Only the most frequent keys are salted, which bounds the size of the hot key broadcast. Any other
# key has less than 1 / MOST_HOT_KEYS of the rows and is joined without salting.
MOST_HOT_KEYS = 10_000

SALT_COLUMN = "_salt"

# Size in 64-bit words of the Bloom filter used for key sets that are too large to broadcast.
BLOOM_FILTER_WORDS = 2**20


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Broadcast join a lookup table if it is small enough, otherwise use ``join_salted``.

    Unless its ``size`` in bytes is given, the lookup is materialized and measured first.
    """
    if size is None:
        lookup, size = materialize_with_size(lookup)
    if fits_broadcast(size):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, spread_by, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    count: int | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to distribute them across tasks.

    If a row ``count`` is given, both sides are repartitioned with ``repartition_by_row_count``.
    """
    rows, lookup = salted(rows, lookup, keys, spread_by, ROWS_PER_SALT)
    if count is not None:
        rows, lookup = (
            repartition_by_row_count(df, count, *keys, SALT_COLUMN)
            for df in (rows, lookup)
        )
    # Force a sort-merge join: Spark estimates the lookup's size from its compressed source and
    # might broadcast a table that is far too large.
    return rows.join(lookup.hint("merge"), [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides so that keys plus salt split ``rows`` into small groups.

    Rows with a hot key are salted by a hash of their ``spread_by`` columns, which is deterministic
    across task retries. Only lookup rows with a hot key are replicated, once per salt bucket.
    Detecting hot keys requires a second scan of the key columns of ``rows``.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    hot_keys = (
        rows.groupBy(key_hash)
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), "_key")
        .limit(MOST_HOT_KEYS)
        .selectExpr(
            "_key",
            f"least(ceil(count / {rows_per_salt}), {MAX_SALT_BUCKETS}) AS _salts",
        )
    )
    num_buckets = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        return joined.withColumn(SALT_COLUMN, salt).drop("_key", "_salts")

    return (
        with_salt(rows, F.pmod(F.xxhash64(*spread_by), num_buckets)),
        with_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``rows`` to those whose key may be in ``keys_df``, without shuffling them.

    This is only an optimization. The keys are broadcast as a Bloom filter of bounded size, with a
    false positive rate of about 1% at three million keys. Key matching is null-safe.
    """
    types = dict(rows.dtypes)
    digest = F.xxhash64(*[F.col(name).cast(types[name]) for name in keys_df.columns])
    word_index = F.pmod(digest, F.lit(BLOOM_FILTER_WORDS))
    positions = (
        F.shiftrightunsigned(digest, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    )
    bit_a, bit_b = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join without duplicating the key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
