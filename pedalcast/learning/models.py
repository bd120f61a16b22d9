"""Fit, persist and apply severity models.

Spark ML fits each model separately. On large datasets, the models share passes over the data.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import map_concurrently
from pedalcast.domain import LABEL, SEED
from pedalcast.functions.numeric import all_finite
from pedalcast.learning.blocks import Ensemble, LinearModel
from pedalcast.learning.boosting import fit_ensembles
from pedalcast.learning.encoding import FeatureEncoder, fit_encoder
from pedalcast.learning.logistic import fit_regressions
from pedalcast.learning.passes import severe_probabilities
from pedalcast.learning.preparation import resample, get_key_columns, total_weight
from pedalcast.learning.recipes import (
    DEFAULT_HYPERPARAMETERS,
    LOGISTIC,
    UNDERSAMPLING,
    Recipe,
    Hyperparameters,
)
from pedalcast.operators.balancing import ClassCounts
from pedalcast.operators.columns import with_columns_no_pushdown, get_existing_columns
from pedalcast.operators.metrics import prediction
from pedalcast.operators.sizing import fits_broadcast, materialize
from pedalcast.sources.folders import join_path
from pedalcast.sources.tables import has_table, read_table, create_small_df, table_path
from pedalcast.sources.versions import current_version, new_version

# Training scans the rows hundreds of times. Below the minimum, task overhead dominates; above the
# maximum, a partition no longer fits comfortably in memory.
FEWEST_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000

# At this task count, partitions grow to MAX_ROWS_PER_TASK before more tasks are added.
MAX_SMALL_TASKS = 64

# Additional concurrent fits would only wait in the scheduler queue.
MAX_CONCURRENT_FITS = 16

# Minimum row count and maximum feature width for shared-pass training. Per-pass aggregates grow
# quadratically with the width, so wider feature vectors fall back to Spark ML.
FEWEST_ROWS_TO_SHARE = 100_000
MAX_SHARED_FIT_WIDTH = 256

# Subfolder names for a saved model and its classifier.
MODEL = "model"
CLASSIFIER = "classifier"

# Table name and schema used to persist each type of shared-pass classifier.
_CLASSIFIER_TABLES = {
    LinearModel: (
        "regression",
        {"intercept": "double", "coefficients": "array<double>"},
    ),
    Ensemble: (
        "ensemble",
        {
            "borders": "array<array<double>>",
            "splits": "array<array<array<int>>>",
            "values": "array<array<double>>",
        },
    ),
}

Classifier = Model | LinearModel | Ensemble


class SeverityModel(NamedTuple):
    """A classifier and its feature encoder."""

    encoder: FeatureEncoder
    classifier: Classifier


class TrainingSet:
    """Accidents encoded and materialized once, for reuse across fits of either model type.

    Training results depend on partitioning, so partitions are derived only from the case numbers
    and ``size`` (the accident count), regardless of input files, file order or cluster. Within a
    partition, accidents with identical features and label are grouped into one row.
    ``aggregations`` names the aggregates computed per group; each fit uses one as its weight.

    For large datasets, ``rows`` has the encoder's flat columns unless ``vectors`` is set.
    """

    def __init__(
        self,
        accidents: DataFrame,
        size: int,
        encoder: FeatureEncoder,
        aggregations: Mapping[str, Column],
        vectors: bool = False,
    ):
        if not size:
            raise ValueError("there is no usable row to fit a model on")
        num_small_tasks = min(MAX_SMALL_TASKS, size // FEWEST_ROWS_PER_TASK)
        num_tasks = max(num_small_tasks, math.ceil(size / MAX_ROWS_PER_TASK))
        num_cores = accidents.sparkSession.sparkContext.defaultParallelism
        # Each fit caches its own copy of the rows, so fits that saturate the cluster run serially.
        self._fits_at_once = min(
            MAX_CONCURRENT_FITS, math.ceil(3 * num_cores / num_tasks)
        )
        self.encoder = encoder
        can_share_passes = (
            size >= FEWEST_ROWS_TO_SHARE and encoder.width <= MAX_SHARED_FIT_WIDTH
        )
        self._shares_passes = can_share_passes and not vectors

        group_cols = [*encoder.numbers, *encoder.categories, LABEL]
        partition_id = F.pmod(
            F.xxhash64(*get_key_columns(accidents)), F.lit(num_tasks)
        ).cast("int")
        partitioned_df = accidents.withColumn("task", partition_id).repartitionById(
            num_tasks, "task"
        )
        grouped_df = partitioned_df.groupBy("task", *group_cols).agg(
            *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
        )
        if self._shares_passes:
            encoded_df = encoder.flatten(grouped_df)
            feature_cols = encoder.flat_columns
        else:
            encoded_df = encoder.transform(grouped_df)
            feature_cols = ["features"]
        if not fits_broadcast(encoder.size):
            encoded_df = encoded_df.repartitionById(num_tasks, "task")
        sorted_df = encoded_df.sortWithinPartitions(*group_cols)
        self.rows = materialize(sorted_df.select(*feature_cols, LABEL, *aggregations))

    def fit(
        self, modelo: str, weights: Sequence[str], candidates: Sequence[Hyperparameters]
    ) -> list[list[Classifier]]:
        """For each weight column, fit one classifier per hyperparameter candidate."""
        candidates = [DEFAULT_HYPERPARAMETERS | params for params in candidates]
        if modelo == LOGISTIC:
            penalties = [
                (params["reg_param"], params["elastic_net_param"])
                for params in candidates
            ]
            # Start with the weakest regularization, which takes the most iterations to converge.
            models = self._fit_each(
                _fit_logistic, fit_regressions, sorted(set(penalties)), weights
            )
            return [
                [models[penalty, weight_col] for penalty in penalties]
                for weight_col in weights
            ]

        # Boosting only appends trees, so candidates of equal depth reuse the largest ensemble.
        tree_params = [
            (params["max_depth"], params["max_iter"]) for params in candidates
        ]
        largest_by_depth = {
            depth: (depth, trees) for depth, trees in sorted(tree_params)
        }
        slowest_first = sorted(largest_by_depth.values(), key=math.prod, reverse=True)
        models = self._fit_each(_fit_boosted, fit_ensembles, slowest_first, weights)
        return [
            [
                truncate_ensemble(models[largest_by_depth[depth], weight_col], trees)
                for depth, trees in tree_params
            ]
            for weight_col in weights
        ]

    def _fit_each(
        self,
        fit: Callable,
        fit_all: Callable,
        param_sets: Sequence[tuple],
        weights: Sequence[str],
    ) -> dict:
        if self._shares_passes:
            return fit_all(self.rows, self.encoder, param_sets, weights)

        def fit_one(job: tuple[tuple, str]) -> Model:
            params, weight_col = job
            df = self.rows.select("features", LABEL, weight_col).toDF(
                "features", "label", "weight"
            )
            return fit(df.filter("weight > 0"), *params)

        jobs = list(product(param_sets, weights))
        models = map_concurrently(
            self.rows.sparkSession, fit_one, jobs, self._fits_at_once
        )
        return dict(zip(jobs, models))


def fit_model(
    accidents: DataFrame, recipe: Recipe, params: Hyperparameters | None = None
) -> SeverityModel:
    """Balance, encode and fit using only the given rows. The result includes its encoder.

    Logistic regression scales features to unit standard deviation internally, and its coefficients
    account for that scaling.
    """
    train_df = filter_valid_rows(accidents, recipe)
    encoder, label_counts = fit_recipe_encoder(train_df, recipe, F.col(LABEL))
    counts = ClassCounts(label_counts.get(0, 0), label_counts.get(1, 0))
    aggregations = {"weight": total_weight(recipe.desbalanceo, counts)}
    if recipe.desbalanceo == UNDERSAMPLING:
        # Most rows are not sampled. Drop them to avoid shuffling and storing zero-weight rows.
        train_df = resample(train_df, UNDERSAMPLING, counts)
    training_set = TrainingSet(train_df, counts.total, encoder, aggregations)
    [[classifier]] = training_set.fit(recipe.modelo, ["weight"], [params or {}])
    return SeverityModel(encoder, classifier)


def fit_recipe_encoder(
    accidents: DataFrame, recipe: Recipe, stratum: Column
) -> tuple[FeatureEncoder, dict[int, int]]:
    """Call ``fit_encoder`` on the recipe's features, skipping missing categorical columns."""
    categorical_cols = get_existing_columns(accidents, recipe.category_inputs)
    return fit_encoder(accidents, recipe.weather_inputs, categorical_cols, stratum)


def score(model: SeverityModel, accidents: DataFrame) -> DataFrame:
    """Add ``score``, the probability of a severe accident, and the resulting ``prediction``."""
    encoder, classifier = model
    if isinstance(classifier, Model):
        classified_df = classifier.transform(encoder.transform(accidents))
        scored_df = classified_df.select(
            *accidents.columns, severe_probability().alias("score")
        )
    else:
        probabilities = severe_probabilities([classifier], encoder).alias("chances")
        classified_df = encoder.flatten(accidents).select(
            *accidents.columns, probabilities
        )
        scored_df = with_columns_no_pushdown(
            classified_df, score=F.col("chances")[0]
        ).drop("chances")
    return scored_df.withColumn("prediction", prediction(F.col("score")))


def severe_probability(probability_col: str = "probability") -> Column:
    """Extract the probability of label 1 from a classifier's probability vector."""
    return vector_to_array(probability_col)[1]


def save_model(spark: SparkSession, folder: str, model: SeverityModel) -> None:
    """Save the classifier and its encoder as the current model version in an output folder."""
    with new_version(spark, join_path(folder, MODEL)) as version:
        model.encoder.save(version)
        if isinstance(model.classifier, Model):
            PipelineModel([model.classifier]).save(join_path(version, CLASSIFIER))
        else:
            table_name, schema = _CLASSIFIER_TABLES[type(model.classifier)]
            classifier_df = create_small_df(spark, [model.classifier._asdict()], schema)
            classifier_df.write.parquet(table_path(version, table_name))


def load_or_fit_model(
    spark: SparkSession, folder: str, fit: Callable[[], SeverityModel]
) -> SeverityModel:
    """Load the model from an output folder, fitting and saving one first if none exists."""
    path = join_path(folder, MODEL)
    if current_version(spark, path) is None:
        save_model(spark, folder, fit())
    version = current_version(spark, path)
    return SeverityModel(
        FeatureEncoder.load(spark, version), _load_classifier(spark, version)
    )


def filter_valid_rows(accidents: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the accidents whose weather features are all finite."""
    return accidents.filter(all_finite(*recipe.weather_inputs))


def truncate_ensemble(
    model: GBTClassificationModel | Ensemble, count: int
) -> Classifier:
    """Keep the first ``count`` trees. Spark ML exposes the required constructor only on the JVM."""
    if isinstance(model, Ensemble):
        return model.first(count)
    if count >= model.getNumTrees:
        return model
    java_model = model._java_obj
    constructor = getattr(
        SparkSession.active().sparkContext._jvm, java_model.getClass().getName()
    )
    return GBTClassificationModel(
        constructor(
            model.uid, java_model.trees()[:count], java_model.treeWeights()[:count]
        )
    )


def _load_classifier(spark: SparkSession, folder: str) -> Classifier:
    for model_cls, (table_name, _) in _CLASSIFIER_TABLES.items():
        if has_table(spark, folder, table_name):
            return model_cls(**read_table(spark, folder, table_name).first().asDict())
    [classifier] = PipelineModel.load(join_path(folder, CLASSIFIER)).stages
    return classifier


def _fit_boosted(rows: DataFrame, depth: int, trees: int) -> GBTClassificationModel:
    return GBTClassifier(
        weightCol="weight", maxDepth=depth, maxIter=trees, seed=SEED
    ).fit(rows)


def _fit_logistic(
    rows: DataFrame, strength: float, l1_share: float
) -> LogisticRegressionModel:
    model = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=strength,
        elasticNetParam=l1_share,
    ).fit(rows)
    # Clear the training summary: it would pull the session into every scoring task's closure, and
    # Spark 4.1 cannot serialize a session once an Observation has been used in it.
    model._java_obj.setSummary(rows.sparkSession.sparkContext._jvm.scala.Option.empty())
    return model
