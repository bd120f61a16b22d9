"""Jobs that compare models, hyperparameters and features by cross-validating on training data."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import map_concurrently
from pedalcast.domain import CASE, WEATHER_FEATURES
from pedalcast.functions.numeric import all_finite, signal_to_noise
from pedalcast.learning import recipes
from pedalcast.learning.preparation import get_training_rows
from pedalcast.learning.recipes import Recipe
from pedalcast.learning.validation import CrossValidation, best_trial
from pedalcast.sources.study import read_study
from pedalcast.sources.tables import create_small_df

TUNING_TRIALS = 10

_METRICS_SCHEMA = {"fold_metrics": "array<double>", "mean_auc_pr": "double"}

FOLD_SCHEMA = {
    "modelo": "string",
    "fold": "int",
    "fitted_rows": "bigint",
    "held_out_rows": "bigint",
    "held_out_severe": "bigint",
    "auc_pr": "double",
    "fold_metrics": "array<double>",
}
LEAKAGE_SCHEMA = {
    "desbalanceo": "string",
    "stage": "string",
    "mean_auc_pr": "double",
    "held_out_severe_share": "double",
    "leaked_accidents": "bigint",
}
HORIZON_SCHEMA = {
    "temporal": "string",
    "weather_inputs": "int",
    "used_rows": "bigint",
    **_METRICS_SCHEMA,
}


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models per fold and report each model's signal-to-noise ratio across folds."""
    cv = CrossValidation(
        get_training_rows(read_study(spark, data_dir)), Recipe(recipes.LOGISTIC)
    )
    trials = map_concurrently(
        spark, lambda model_type: cv.with_model(model_type).measure(), recipes.MODELS
    )
    records = [
        {
            "modelo": model_type,
            "fold": fold_idx,
            "fitted_rows": sum(other.rows for other in trial.folds) - fold.rows,
            "held_out_rows": fold.rows,
            "held_out_severe": fold.severe,
            "auc_pr": fold.auc_pr,
            "fold_metrics": trial.fold_metrics,
        }
        for model_type, trial in zip(recipes.MODELS, trials)
        for fold_idx, fold in enumerate(trial.folds)
    ]
    return _with_sn_ratio(create_small_df(spark, records, FOLD_SCHEMA)).drop(
        "fold_metrics"
    )


def tune_logistic(
    spark: SparkSession, data_dir: str, trials: int = TUNING_TRIALS
) -> DataFrame:
    """Tune logistic regression's regularization strength and L1 ratio to maximize AUC-PR."""
    return _tune(read_study(spark, data_dir), recipes.LOGISTIC, trials)


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, trials: int = TUNING_TRIALS
) -> DataFrame:
    """Tune the depth and number of boosted trees to maximize AUC-PR."""
    return _tune(read_study(spark, data_dir), recipes.BOOSTED, trials)


def resampling_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resampling before the fold split inflates the cross-validated AUC-PR."""
    train_df = get_training_rows(read_study(spark, data_dir))

    def evaluate_scenario(scenario: tuple[str, str]) -> dict:
        strategy, stage = scenario
        recipe = Recipe(recipes.LOGISTIC, strategy)
        cv = CrossValidation(train_df, recipe, balance_first=stage == "before_folds")
        trial = cv.measure()
        num_rows, num_severe, _ = map(sum, zip(*trial.folds))
        in_multiple_folds = (F.min("fold") < F.max("fold")).alias("straddles")
        leaked_df = cv.rows.groupBy(CASE).agg(in_multiple_folds).filter("straddles")
        return {
            "desbalanceo": strategy,
            "stage": stage,
            "mean_auc_pr": trial.mean_auc_pr,
            "held_out_severe_share": num_severe / num_rows,
            "leaked_accidents": leaked_df.count(),
        }

    strategies = (recipes.UNDERSAMPLING, recipes.OVERSAMPLING)
    scenarios = product(strategies, ("before_folds", "inside_folds"))
    return create_small_df(
        spark, map_concurrently(spark, evaluate_scenario, scenarios), LEAKAGE_SCHEMA
    )


def lag_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether lagged weather features improve the model, using the same rows and folds."""
    train_df = get_training_rows(read_study(spark, data_dir)).filter(
        all_finite(*WEATHER_FEATURES)
    )

    def evaluate_horizon(horizon: str) -> dict:
        recipe = Recipe(recipes.LOGISTIC, temporal=horizon)
        trial = CrossValidation(train_df, recipe).measure()
        return {
            "temporal": horizon,
            "weather_inputs": len(recipe.weather_inputs),
            "used_rows": sum(fold.rows for fold in trial.folds),
            "fold_metrics": trial.fold_metrics,
            "mean_auc_pr": trial.mean_auc_pr,
        }

    records = map_concurrently(spark, evaluate_horizon, recipes.HORIZONS)
    return _with_sn_ratio(create_small_df(spark, records, HORIZON_SCHEMA))


def _tune(accidents: DataFrame, model_type: str, num_trials: int) -> DataFrame:
    trials = CrossValidation(get_training_rows(accidents), Recipe(model_type)).search(
        num_trials
    )
    best = best_trial(trials)
    records = [
        {
            "trial": trial_number,
            **trial.settings,
            "fold_metrics": trial.fold_metrics,
            "mean_auc_pr": trial.mean_auc_pr,
            "best": trial is best,
        }
        for trial_number, trial in enumerate(trials, start=1)
    ]
    param_types = {name: recipes.HYPERPARAMETER_TYPES[name] for name in best.settings}
    schema = {"trial": "int", **param_types, **_METRICS_SCHEMA, "best": "boolean"}
    return create_small_df(accidents.sparkSession, records, schema)


def _with_sn_ratio(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("sn_ratio", signal_to_noise(F.col("fold_metrics")))
