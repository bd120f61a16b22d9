"""Jobs that fit a single model and return its scores or coefficients."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import run_concurrently
from pedalcast.domain import CASE, LABEL, MEASURES
from pedalcast.learning.models import (
    SeverityModel,
    TrainingSet,
    fit_model,
    fit_recipe_encoder,
    score,
    load_or_fit_model,
    filter_valid_rows,
)
from pedalcast.learning.preparation import split, total_weight, get_training_rows
from pedalcast.learning.recipes import BOOSTED, LOGISTIC, NO_CATEGORIES, WEIGHTS, Recipe
from pedalcast.operators.balancing import ClassCounts
from pedalcast.operators.sizing import spread
from pedalcast.plans.features import build_matched_features
from pedalcast.sources.folders import resolve_output_folder
from pedalcast.sources.study import read_study
from pedalcast.sources.tables import create_small_df


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression on the training rows and score all accidents."""
    return _score_study_accidents(read_study(spark, data_dir), Recipe(LOGISTIC))


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted gradient-boosted trees on the training rows and score all accidents."""
    return _score_study_accidents(read_study(spark, data_dir), Recipe(BOOSTED))


def score_new_accidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score newly built feature rows with the model saved in ``output``.

    If no model exists, first fit a logistic regression on the full study table and save it.
    """
    folder = resolve_output_folder(spark, output, "severity-model")

    def fit() -> SeverityModel:
        return fit_model(read_study(spark, data_dir), Recipe(LOGISTIC))

    model, accidents = run_concurrently(
        spark,
        lambda: load_or_fit_model(spark, folder, fit),
        lambda: build_matched_features(spark, data_dir),
    )
    return score(model, accidents).select(CASE, LABEL, "score", "prediction")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how a unit of temperature, wind and rain changes the odds of a severe accident."""
    recipe = Recipe(LOGISTIC, WEIGHTS, NO_CATEGORIES)
    valid_df = filter_valid_rows(read_study(spark, data_dir), recipe)
    encoder, label_counts = fit_recipe_encoder(valid_df, recipe, F.col(LABEL))
    counts = ClassCounts(label_counts.get(0, 0), label_counts.get(1, 0))
    terms = {}
    if counts.both_present:
        aggregations = {"weight": total_weight(WEIGHTS, counts)}
        training_set = TrainingSet(
            valid_df, counts.total, encoder, aggregations, vectors=True
        )
        # The loss is flat near its optimum, so coefficients need a tighter tolerance than scores.
        estimator = LogisticRegression(
            labelCol=LABEL, weightCol="weight", tol=1e-12, maxIter=500
        )
        model = estimator.fit(training_set.rows)
        terms = {
            "intercept": model.intercept,
            **dict(zip(MEASURES, model.coefficients.toArray())),
        }
    records = [{"term": term, "coefficient": value} for term, value in terms.items()]
    coefficients_df = create_small_df(
        spark, records, {"term": "string", "coefficient": "double"}
    )
    return coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))


def _score_study_accidents(accidents: DataFrame, recipe: Recipe) -> DataFrame:
    scored_df = score(
        fit_model(get_training_rows(accidents), recipe), split(spread(accidents))
    )
    return scored_df.select(CASE, LABEL, "split", "score", "prediction")
