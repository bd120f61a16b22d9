"""Tests for models and cross-validation: held-out accuracy and parity with reference fits."""

import math
import random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from pedalcast.domain import CASE, LABEL, MEASURES
from pedalcast.learning import scoring
from pedalcast.learning.encoding import scaled_feature_vectors
from pedalcast.learning.models import fit_model, score, load_or_fit_model
from pedalcast.learning.recipes import Recipe, sample_hyperparameters
from pedalcast.operators.metrics import area_under_pr
from pedalcast.sources.study import read_study
from pedalcast.streaming.scoring import stream_severity_scores
from tests.compare import assert_same_rows, compute_lift, collect_sorted


@pytest.mark.parametrize("job", [scoring.logistic_scores, scoring.boosted_tree_scores])
def test_models_outperform_random_baseline_on_test_split(spark, medium_data, job):
    scores_df = job(spark, medium_data)
    assert (
        scores_df.count()
        == read_study(spark, medium_data).dropna(subset=list(MEASURES)).count()
    )
    assert scores_df.where(
        "prediction != int(score > 0.5) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert compute_lift(scores_df.where("split = 'test'")) > 2


def test_model_with_high_cardinality_feature_saves_and_scores(
    spark, output, no_broadcast
):
    accidents_df = spark.range(70_000).selectExpr(
        f"string(id) AS {CASE}",
        f"int(id % 2) AS {LABEL}",
        *[f"0D AS {name}" for name in MEASURES],
        "'district ' || id AS distrito",
    )
    fitted_model = fit_model(accidents_df, Recipe("LR"), {"reg_param": 1})
    model = load_or_fit_model(spark, output, lambda: fitted_model)
    assert model.classifier.numFeatures == 3 + 70_000
    districts = ["district 69998", "district 69999", "unheard of", None]
    inference_df = accidents_df.limit(1).withColumn(
        "distrito", F.explode(F.lit(districts))
    )
    vectors = dict(
        model.encoder.transform(inference_df).select("distrito", "features").collect()
    )
    assert [vectors[name].numNonzeros() for name in districts] == [1, 1, 0, 0]
    scores = dict(collect_sorted(score(model, inference_df), "distrito", "score"))
    assert (
        scores[districts[0]]
        < scores[None]
        == scores["unheard of"]
        < scores[districts[1]]
    )


def test_gbt_scores_are_independent_of_parallelism(spark, monkeypatch):
    def fit_and_score(num_cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        accidents_df = spark.range(52_000, numPartitions=num_cores).selectExpr(
            f"string(id) AS {CASE}",
            *[f"pmod(hash(id, '{name}'), 9973) / 9973 AS {name}" for name in MEASURES],
            f"int(rain * wind + pmod(hash(id), 100) / 100 > 1) AS {LABEL}",
        )
        model = fit_model(accidents_df, Recipe("GBT"), {"max_depth": 3, "max_iter": 2})
        return score(model, accidents_df.where(f"length({CASE}) < 4")).toArrow()

    assert_same_rows(fit_and_score(1), fit_and_score(5))


def test_coefficients_match_newtons_method(spark, odd_data):
    rows = (
        read_study(spark, odd_data).select(LABEL, *MEASURES).toPandas().to_numpy(float)
    )
    rows = rows[np.isfinite(rows).all(axis=1)]
    y = rows[:, 0]
    x = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    weight = np.where(y == 1, 1 / y.mean(), 1 / (1 - y.mean()))
    beta = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(
            (x.T * weight * p * (1 - p)) @ x, x.T @ (weight * (y - p))
        )
    actual = scoring.logistic_coefficients(spark, odd_data).collect()
    assert [row.term for row in actual] == ["intercept", *MEASURES]
    assert [row.coefficient for row in actual] == pytest.approx(beta, abs=1e-5)
    assert [row.odds_ratio for row in actual] == pytest.approx(np.exp(beta), rel=1e-4)


def test_sampled_hyperparameters_are_deterministic_and_cover_their_ranges():
    gbt_params = sample_hyperparameters("GBT", 500)
    lr_params = sample_hyperparameters("LR", 500)
    assert gbt_params[:10] == sample_hyperparameters("GBT", 10)
    assert {params["max_depth"] for params in gbt_params} == set(range(2, 8))
    assert {params["max_iter"] for params in gbt_params} == set(range(10, 26))
    assert {math.floor(math.log10(params["reg_param"])) for params in lr_params} == {
        -4,
        -3,
        -2,
        -1,
    }
    assert all(0 <= params["elastic_net_param"] <= 1 for params in lr_params)
