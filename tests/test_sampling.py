"""Tests for sampling, train/test splits, fold assignment and class balancing."""

import logging
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pedalcast.domain import CASE, LABEL
from pedalcast.learning import preparation
from pedalcast.operators.balancing import ClassCounts, count_classes, oversample
from pedalcast.sources.study import read_study
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted


@pytest.fixture(scope="module")
def classes(spark, medium_data) -> ClassCounts:
    return count_classes(read_study(spark, medium_data), LABEL)


def approx_binomial_count(trials: int, prob: float):
    """Return the expected binomial count with a tolerance of four standard deviations."""
    return pytest.approx(trials * prob, abs=4 * math.sqrt(trials * prob * (1 - prob)))


def test_folds_cover_exactly_the_training_rows(spark, medium_data, classes):
    split_df = preparation.train_test_split(spark, medium_data)
    joined_df = split_df.join(
        preparation.fold_assignment(spark, medium_data), [CASE, LABEL]
    )
    expected = {}
    for label, size in enumerate(classes):
        expected[label, "test", None] = approx_binomial_count(size, 0.2)
        expected |= {
            (label, "train", fold): approx_binomial_count(size, 0.8 / 3)
            for fold in range(3)
        }
    assert dict(Counter(collect_sorted(joined_df, LABEL, "split", "fold"))) == expected


def test_undersampling_keeps_all_severe_rows(spark, medium_data, classes, caplog):
    with caplog.at_level(logging.INFO, "pedalcast"):
        sampled_df = preparation.undersample_majority(spark, medium_data)
    mild_count, severe_count = count_classes(sampled_df, LABEL)
    assert severe_count == classes.positive
    assert mild_count == approx_binomial_count(
        classes.negative, 1.1 * classes.positive / classes.negative
    )
    assert sampled_df.exceptAll(read_study(spark, medium_data)).isEmpty()
    assert f"leaves {mild_count + severe_count} rows" in caplog.text


def test_oversampling_balances_classes_with_numbered_copies(
    spark, medium_data, classes
):
    rows = collect_sorted(
        preparation.oversample_minority(spark, medium_data), CASE, "copy_no", LABEL
    )
    class_counts = Counter(label for *_, label in rows)
    assert class_counts[0] == classes.negative
    assert class_counts[1] == pytest.approx(
        classes.negative, abs=4 * math.sqrt(classes.negative)
    )
    copy_counts = Counter(case_id for case_id, *_ in rows)
    expected = [
        (case_id, i + 1)
        for case_id in sorted(copy_counts)
        for i in range(copy_counts[case_id])
    ]
    assert [row[:2] for row in rows] == expected


def test_oversampling_distributes_copies_of_one_row_across_tasks(spark):
    df = spark.range(1001).selectExpr("id", "int(id = 0) AS label")
    args = (df, "label", "id", 1, ClassCounts(1000, 1))
    distributed_df = oversample(*args, copies_per_task=100)
    assert "Exchange" in get_physical_plan(distributed_df)
    assert_same_rows(distributed_df, oversample(*args))
