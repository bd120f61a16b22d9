"""Train/test splitting, fold assignment and class balancing shared by all jobs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import CASE, NUM_FOLDS, LABEL, SEED, TEST_FRACTION
from pedalcast.learning.recipes import OVERSAMPLING, UNDERSAMPLING, WEIGHTS
from pedalcast.operators.balancing import (
    ClassCounts,
    class_weight,
    count_classes,
    oversample,
    oversampled_copies,
    undersample,
    undersampled_copies,
)
from pedalcast.operators.sampling import TEST, TRAIN, with_fold, with_split
from pedalcast.sources.study import read_study

logger = logging.getLogger(__name__)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the accidents 80/20 into training and test rows by a hash of the case number."""
    return split(read_study(spark, data_dir)).select(CASE, LABEL, "split")


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a cross-validation fold; test rows get a null fold."""
    fold = F.when(F.col("split") == TRAIN, F.col("fold")).alias("fold")
    return assign_folds(split(read_study(spark, data_dir))).select(CASE, LABEL, fold)


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by keeping all severe accidents and a random sample of the mild ones."""
    accidents = read_study(spark, data_dir)
    sampled_df = undersample(
        accidents, LABEL, CASE, SEED, count_classes(accidents, LABEL)
    )
    return _log_row_count(sampled_df, "Undersampling")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by sampling severe accidents with replacement."""
    accidents = read_study(spark, data_dir)
    sampled_df = oversample(
        accidents, LABEL, CASE, SEED, count_classes(accidents, LABEL)
    )
    sampled_df = sampled_df.select(CASE, "copy_no", *accidents.drop(CASE).columns)
    return _log_row_count(sampled_df, "Oversampling")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accident a numeric label and a weight that balances the two classes."""
    accidents = read_study(spark, data_dir)
    weight = class_weight(LABEL, count_classes(accidents, LABEL)).alias("class_weight")
    return accidents.select(CASE, F.col(LABEL).cast("double").alias("label"), weight)


def split(accidents: DataFrame) -> DataFrame:
    """Add the study's train/test ``split`` column."""
    return with_split(accidents, CASE, TEST_FRACTION, SEED)


def get_training_rows(accidents: DataFrame) -> DataFrame:
    """Return the accidents in the training split."""
    return split(accidents).filter(F.col("split") == TRAIN).drop("split")


def unseen_rows(accidents: DataFrame) -> DataFrame:
    """Return the accidents in the held-out test split."""
    return split(accidents).filter(F.col("split") == TEST).drop("split")


def assign_folds(accidents: DataFrame) -> DataFrame:
    """Add the study's ``fold`` column. Oversampled copies are assigned folds independently."""
    return with_fold(accidents, get_key_columns(accidents), NUM_FOLDS, SEED)


def get_key_columns(accidents: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a row, including after oversampling."""
    return [CASE, "copy_no"] if "copy_no" in accidents.columns else [CASE]


def resample(
    accidents: DataFrame, strategy: str | None, counts: ClassCounts
) -> DataFrame:
    """Undersample or oversample the rows. Any other strategy returns them unchanged."""
    sampler = {UNDERSAMPLING: undersample, OVERSAMPLING: oversample}.get(strategy)
    return sampler(accidents, LABEL, CASE, SEED, counts) if sampler else accidents


def total_weight(
    strategy: str | None, counts: ClassCounts, condition: Column | bool = True
) -> Column:
    """Build an aggregate that sums training weights within one class under a balancing strategy.

    Resampled accidents are weighted by their copy count, which avoids materializing the copies.
    """
    count_copies = {
        UNDERSAMPLING: undersampled_copies,
        OVERSAMPLING: oversampled_copies,
    }.get(strategy)
    num_copies = count_copies(LABEL, CASE, SEED, counts) if count_copies else 1
    weight = class_weight(LABEL, counts) if strategy == WEIGHTS else 1.0
    return F.sum(F.when(F.lit(condition), num_copies).otherwise(0)) * weight


def _log_row_count(df: DataFrame, strategy: str) -> DataFrame:
    """Log the row count. Counting scans two columns, so it only runs if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s leaves %d rows", strategy, df.count())
    return df
