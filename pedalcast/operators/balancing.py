"""Balance a minority positive class (label 1) against the negative class (label 0)."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.draws import poisson, uniform

logger = logging.getLogger(__name__)

# Undersampling keeps about this many negative rows per positive row.
NEGATIVES_PER_POSITIVE = 1.1

# A row with more copies than this is replicated across multiple tasks.
COPIES_PER_TASK = 100_000


class ClassCounts(NamedTuple):
    """Row counts per class."""

    negative: int
    positive: int

    @property
    def total(self) -> int:
        return self.negative + self.positive

    @property
    def both_present(self) -> bool:
        return self.negative > 0 and self.positive > 0


def count_classes(frame: DataFrame, label: str) -> ClassCounts:
    """Count both classes in one pass."""
    return ClassCounts(
        *frame.agg(*[F.count_if(F.col(label) == value) for value in (0, 1)]).first()
    )


def class_weight(label: str, counts: ClassCounts) -> Column:
    """Return row weights that give each class half the total weight, or 1 if a class is empty."""
    if not counts.both_present:
        logger.warning("Class weights are all 1: a class is empty in %s", counts)
        return F.lit(1.0)
    negative_weight, positive_weight = (counts.total / (2 * size) for size in counts)
    return F.when(F.col(label) == 1, positive_weight).otherwise(negative_weight)


def undersampled_copies(label: str, key: str, seed: int, counts: ClassCounts) -> Column:
    """Return 1 for all positive rows and a random sample of negative rows, otherwise 0."""
    if not counts.both_present:
        logger.warning("Undersampling skipped: a class is empty in %s", counts)
        return F.lit(1)
    fraction = min(1.0, NEGATIVES_PER_POSITIVE * counts.positive / counts.negative)
    return ((F.col(label) == 1) | (uniform("undersample", seed, key) < fraction)).cast(
        "int"
    )


def oversampled_copies(label: str, key: str, seed: int, counts: ClassCounts) -> Column:
    """Return each row's copy count, Poisson-sampling positives to roughly balance the classes."""
    if not counts.negative > counts.positive > 0:
        reason = (
            "positive rows are no minority"
            if counts.both_present
            else "a class is empty"
        )
        logger.warning("Oversampling skipped: %s in %s", reason, counts)
        return F.lit(1)
    copies = poisson(
        uniform("oversample", seed, key), counts.negative / counts.positive
    )
    return F.when(F.col(label) == 1, copies).otherwise(1)


def undersample(
    frame: DataFrame, label: str, key: str, seed: int, counts: ClassCounts
) -> DataFrame:
    """Return the rows selected by ``undersampled_copies``."""
    return frame.filter(undersampled_copies(label, key, seed, counts) == 1)


def oversample(
    frame: DataFrame,
    label: str,
    key: str,
    seed: int,
    counts: ClassCounts,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Replicate each row ``oversampled_copies`` times, numbering copies from 1 in ``copy_no``."""
    copies = F.col("_copies")
    batch_starts = F.when(
        copies > 0, F.sequence(F.lit(1), copies, F.lit(copies_per_task))
    )
    batches = frame.withColumn("_copies", oversampled_copies(label, key, seed, counts))
    batches = batches.withColumn("_first", F.explode(batch_starts))
    if counts.negative > copies_per_task * counts.positive > 0:
        batches = batches.repartition(counts.negative // copies_per_task, key, "_first")
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (copies_per_task - 1), copies)
    )
    return batches.select(*frame.columns, F.explode(copy_numbers).alias("copy_no"))
