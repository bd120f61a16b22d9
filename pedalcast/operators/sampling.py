"""Deterministic samples, splits and folds. Each is a projection or filter and needs no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.draws import uniform

TRAIN = "train"
TEST = "test"


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample rows by key, keeping each key with probability ``fraction``."""
    return df.filter(uniform("sample", seed, key) < fraction)


def with_split(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Add ``split``: ``test`` with probability ``test_fraction``, otherwise ``train``."""
    is_test = uniform("split", seed, key) < test_fraction
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def with_fold(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Add ``fold``, uniformly distributed from 0 to ``num_folds`` - 1."""
    return df.withColumn(
        "fold", F.floor(uniform("fold", seed, *keys) * num_folds).cast("int")
    )
