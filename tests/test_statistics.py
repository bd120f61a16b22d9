"""Test descriptive statistics and classifier metrics against NumPy and Spark ML."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pedalcast.operators import metrics
from tests.compare import assert_same_rows, collect_sorted

SCORE_SCHEMA = "model string, label int, score double"


@pytest.fixture(scope="module")
def measures(spark):
    rng = np.random.default_rng(5)
    skewed = rng.exponential(3, 400).round(1)
    noisy = skewed + rng.normal(0, 2, 400)
    rows = [(a, b, 0.1, None) for a, b in zip(skewed.tolist(), noisy.tolist())]
    rows += [(math.nan, None, 0.1, math.inf), (None, -math.inf, 0.1, None)]
    schema = "skewed double, noisy double, constant double, empty double"
    return spark.createDataFrame(rows, schema), skewed, noisy


@pytest.fixture(scope="module")
def scores(spark):
    rng = np.random.default_rng(6)
    labels = rng.random(600) < 0.2
    probs = (rng.random(600) * 0.7 + labels * 0.3).round(2)
    return spark.createDataFrame(
        [("a", int(y), float(p)) for y, p in zip(labels, probs)], SCORE_SCHEMA
    )


def test_pr_auc_matches_spark_ml(scores):
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName="areaUnderPR", numBins=0
    )
    result = metrics.area_under_pr(scores, ["model"], "label").first()
    assert result.auc_pr == pytest.approx(evaluator.evaluate(scores), abs=1e-12)


def test_pr_auc_with_frequency_weights_matches_repeated_rows(scores):
    counts_df = scores.groupBy(*scores.columns).count()
    assert_same_rows(
        metrics.area_under_pr(counts_df, ["model"], "label", times="count"),
        metrics.area_under_pr(scores, ["model"], "label"),
    )


def test_score_at_threshold_predicts_negative_class(spark):
    rows = [("a", 1, 0.5), ("a", 1, 0.51), ("a", 0, 0.9), ("a", 0, math.nan)]
    matrix_df = metrics.confusion_matrix(
        spark.createDataFrame(rows, SCORE_SCHEMA), ["model"], "label"
    )
    assert collect_sorted(matrix_df, "tn", "fp", "fn", "tp", "recall") == [
        (0, 1, 1, 1, 0.5)
    ]
