"""Test that training with shared data passes, used for large inputs, matches Spark ML."""

import pytest
from pyspark.ml import Estimator

from pedalcast.domain import CASE, LABEL
from pedalcast.learning import (
    boosting,
    encoding,
    logistic,
    models,
)
from pedalcast.learning.models import fit_model, score, load_or_fit_model
from pedalcast.learning.recipes import Recipe
from tests.compare import collect_sorted
from tests.rows import run


@pytest.fixture
def share_passes(monkeypatch):
    """Return a function that forces shared-pass training regardless of row count.

    Once it is called, using ``Estimator.fit`` or building sparse vectors fails the test.
    """

    def enable_shared_passes() -> None:
        monkeypatch.setattr(models, "FEWEST_ROWS_TO_SHARE", 0)
        monkeypatch.setattr(
            Estimator, "fit", lambda *_: pytest.fail("a fit has its own passes")
        )
        monkeypatch.setattr(
            encoding, "_sparse_vector", lambda *_: pytest.fail("vectors are made")
        )

    return enable_shared_passes


@pytest.fixture
def accidents(spark, monkeypatch):
    """Return synthetic accidents in several partitions, enough that binning uses a sample."""
    monkeypatch.setattr(models, "FEWEST_ROWS_PER_TASK", 4_000)
    return spark.range(24_000).selectExpr(
        f"string(id) AS {CASE}",
        "pmod(hash(id, 1), 400) / 10 - 10 AS temperature",
        "pmod(hash(id, 2), 9) * 1D AS wind",
        "greatest(0, pmod(hash(id, 3), 200) / 10 - 12) AS rain",
        "nullif(string(pmod(hash(id, 4), 3)), '0') AS sexo",
        "string(pmod(hash(id, 5), 11)) AS distrito",
        "2 * rain + temperature / 3 + int(distrito) + 9 * int(sexo <=> '1') AS risk",
        f"int(pmod(hash(id), 90) < risk) AS {LABEL}",
    )


def collect_scores(model, accidents_df) -> list[float]:
    inference_df = accidents_df.filter(f"length({CASE}) < 4")
    return [
        prob for _, prob in collect_sorted(score(model, inference_df), CASE, "score")
    ]


@pytest.mark.parametrize(
    ("modelo", "settings", "tolerance"),
    [("GBT", {"max_depth": 4, "max_iter": 3}, 1e-9), ("LR", {}, 1e-3)],
)
def test_shared_pass_scores_match_spark_ml(
    accidents, share_passes, modelo, settings, tolerance
):
    expected = collect_scores(fit_model(accidents, Recipe(modelo), settings), accidents)
    share_passes()
    actual = collect_scores(fit_model(accidents, Recipe(modelo), settings), accidents)
    assert actual == pytest.approx(expected, abs=tolerance)


@pytest.mark.parametrize("modelo", ["LR", "GBT"])
def test_shared_pass_model_scores_match_after_save_and_load(
    spark, accidents, output, share_passes, short_boosting, modelo
):
    share_passes()
    fitted_model = fit_model(accidents, Recipe(modelo, "RUS"))
    loaded_model = load_or_fit_model(spark, output, lambda: fitted_model)
    assert loaded_model.classifier == fitted_model.classifier
    assert collect_scores(loaded_model, accidents) == collect_scores(
        fitted_model, accidents
    )


@pytest.mark.parametrize("modelo", ["LR", "GBT"])
def test_scores_match_spark_ml_without_positive_labels(
    accidents, share_passes, short_boosting, modelo
):
    mild_df = accidents.filter(f"{LABEL} = 0 AND rain = 0 AND length({CASE}) < 4")
    expected = collect_scores(fit_model(mild_df, Recipe(modelo)), mild_df)
    share_passes()
    assert collect_scores(fit_model(mild_df, Recipe(modelo)), mild_df) == pytest.approx(
        expected, abs=1e-9
    )


def spy_on(monkeypatch, module, name: str, measure) -> list:
    """Patch a function and return a list recording ``measure(first_arg)`` for each call."""
    recorded, original_fn = [], getattr(module, name)

    def wrapper(first_arg, *args, **kwargs):
        recorded.append(measure(first_arg))
        return original_fn(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, name, wrapper)
    return recorded


def test_gbt_iterates_over_binned_aggregates_instead_of_rows(
    accidents, share_passes, monkeypatch
):
    def count_entries(state_rdd) -> int:
        return state_rdd.map(
            lambda pair: sum(len(arrays[-1]) for arrays in pair[0])
        ).sum()

    no_rain_df = accidents.withColumn("rain", accidents.rain * 0)
    recipe = Recipe("GBT", "ROS", "Drop")
    params = {"max_depth": 3, "max_iter": 2}
    expected = collect_scores(fit_model(no_rain_df, recipe, params), no_rain_df)
    share_passes()
    monkeypatch.setattr("pedalcast.learning.passes._FEWEST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 30)
    entry_counts = spy_on(monkeypatch, boosting, "summed", count_entries)
    assert collect_scores(
        fit_model(no_rain_df, recipe, params), no_rain_df
    ) == pytest.approx(expected, abs=1e-9)
    assert max(entry_counts) <= 9 * boosting.MAX_BINS


def test_regression_blocks_have_few_distinct_row_types(
    accidents, share_passes, monkeypatch
):
    def get_max_row_types(blocks_rdd) -> int:
        return blocks_rdd.map(lambda block: block[0][1].shape[1]).max()

    share_passes()
    expected = collect_scores(fit_model(accidents, Recipe("LR")), accidents)
    monkeypatch.setattr("pedalcast.learning.passes.ROWS_PER_BLOCK", 2_000)
    row_type_counts = spy_on(monkeypatch, logistic, "summed", get_max_row_types)
    actual = collect_scores(fit_model(accidents, Recipe("LR")), accidents)
    assert actual == pytest.approx(expected, abs=1e-9)
    assert max(row_type_counts) <= 5


def test_rows_dropped_by_undersampling_are_not_materialized(
    accidents, share_passes, monkeypatch
):
    share_passes()
    recorded = spy_on(
        monkeypatch, models, "fit_regressions", lambda df: collect_sorted(df, "weight")
    )
    fit_model(accidents, Recipe("LR", "RUS"))
    weights = [weight for (weight,) in recorded[0]]
    assert min(weights) > 0
    assert sum(weights) == pytest.approx(
        2.1 * accidents.filter(f"{LABEL} = 1").count(), rel=0.05
    )
