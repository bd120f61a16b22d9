"""Permutation feature importance: the drop in test AUC-PR when one feature is permuted."""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import map_concurrently
from pedalcast.domain import CASE, LABEL, MEASURES, CATEGORICAL_FEATURES, SEED
from pedalcast.functions.draws import uniform
from pedalcast.functions.numeric import all_finite
from pedalcast.learning.models import fit_model, score
from pedalcast.learning.preparation import get_training_rows, unseen_rows
from pedalcast.learning.recipes import MODELS, Recipe
from pedalcast.operators.columns import get_existing_columns
from pedalcast.operators.metrics import area_under_pr
from pedalcast.operators.ranking import with_running_totals
from pedalcast.operators.sizing import materialize
from pedalcast.sources.study import read_study
from pedalcast.sources.tables import create_small_df

NUM_PERMUTATIONS = 3

IMPORTANCE_SCHEMA = {
    "modelo": "string",
    "feature": "string",
    "auc_pr": "double",
    "shuffled_auc_prs": "array<double>",
    "importance": "double",
    "place": "int",
}


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of both models by the mean drop in test AUC-PR when each is permuted."""
    accidents = read_study(spark, data_dir)
    feature_cols = get_existing_columns(accidents, MEASURES + CATEGORICAL_FEATURES)
    permuted_df = permute_features(
        unseen_rows(accidents).filter(all_finite(*MEASURES)), feature_cols
    )

    def rank_features(model_type: str) -> list[dict]:
        scores_df = score(
            fit_model(get_training_rows(accidents), Recipe(model_type)), permuted_df
        )
        metrics = area_under_pr(
            scores_df, ["feature", "shuffle"], LABEL, few_groups=True
        ).collect()
        aucs = {(row.feature, row.shuffle): row.auc_pr for row in metrics}
        baseline = {"modelo": model_type, "auc_pr": aucs.get((None, 0), 0.0)}
        records = []
        for name in feature_cols:
            permuted_aucs = [
                aucs.get((name, idx + 1), 0.0) for idx in range(NUM_PERMUTATIONS)
            ]
            mean_drop = fmean(baseline["auc_pr"] - auc for auc in permuted_aucs)
            records.append(
                {
                    "feature": name,
                    "shuffled_auc_prs": permuted_aucs,
                    "importance": mean_drop,
                }
            )
        records.sort(key=lambda record: (-record["importance"], record["feature"]))
        return [
            baseline | record | {"place": rank}
            for rank, record in enumerate(records, start=1)
        ]

    rankings = map_concurrently(spark, rank_features, MODELS)
    return create_small_df(
        spark, [record for ranking in rankings for record in ranking], IMPORTANCE_SCHEMA
    )


def permute_features(accidents: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Return the original label and features (``shuffle`` 0) and copies with one feature permuted.

    Each permutation sorts the accidents by a hash and joins them to the baseline order by row
    number. Row numbers are computed over range partitions, so no task processes all accidents.
    """
    permutation_id = F.explode(F.sequence(F.lit(0), F.lit(NUM_PERMUTATIONS))).alias(
        "shuffle"
    )
    exploded_df = accidents.select(
        CASE, LABEL, *feature_cols, F.lit(1).alias("rows"), permutation_id
    )
    sort_keys = [uniform("importance", SEED, "shuffle", CASE), CASE]
    ranked_df = with_running_totals(exploded_df, ["shuffle"], sort_keys, ["rows"])
    baseline_df = ranked_df.filter("shuffle = 0").select(
        "rows_so_far", LABEL, *feature_cols
    )
    permuted_df = ranked_df.select(
        "rows_so_far", "shuffle", F.struct(*feature_cols).alias("given")
    )
    joined_df = materialize(baseline_df.join(permuted_df.hint("merge"), "rows_so_far"))

    feature = F.explode_outer(F.when(F.col("shuffle") > 0, F.lit(feature_cols)))
    replacements = {
        name: F.when(F.col("feature") == name, F.col("given")[name]).otherwise(
            F.col(name)
        )
        for name in feature_cols
    }
    return (
        joined_df.withColumn("feature", feature)
        .withColumns(replacements)
        .drop("given", "rows_so_far")
    )
