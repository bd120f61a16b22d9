"""Measure drift between newly built features and those the models were trained on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.concurrency import run_concurrently
from pedalcast.domain import CATEGORICAL_COLUMNS, WEATHER_FEATURES
from pedalcast.functions.numeric import TOLERANCE, is_finite
from pedalcast.operators.columns import get_existing_columns
from pedalcast.operators.sizing import materialize
from pedalcast.operators.statistics import cut_points, finite_values
from pedalcast.plans.features import build_matched_features
from pedalcast.sources.study import read_study
from pedalcast.sources.tables import create_small_df

# Number of quantile buckets per weather feature, computed from the study data.
NUM_BUCKETS = 10

# Lower bound on a bucket's proportion, so that the logarithm is defined for empty buckets.
MIN_BUCKET_SHARE = 1e-4


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each newly built feature's population stability index (PSI) against the study data.

    Weather features are bucketed by the study's deciles, with an extra bucket for null and
    non-finite values. Other features are bucketed by value. ``unseen_rows`` counts the new rows in
    buckets absent from the study. ``psi`` is null if either dataset is empty.
    """
    study_df = read_study(spark, data_dir)
    weather_df = finite_values(study_df, WEATHER_FEATURES)
    new_df, edges = run_concurrently(
        spark,
        lambda: materialize(build_matched_features(spark, data_dir)),
        # Collects only one row per feature.
        lambda: dict(cut_points(weather_df, ["feature"], NUM_BUCKETS).collect()),
    )
    bucket_exprs = {
        name: _bucketize(name, edges.get(name, [])) for name in WEATHER_FEATURES
    }
    features = [
        *WEATHER_FEATURES,
        *get_existing_columns(study_df, ("hora", *CATEGORICAL_COLUMNS)),
    ]
    combined_df = study_df.select(*features, F.lit(False).alias("is_new"))
    combined_df = combined_df.union(new_df.select(*features, F.lit(True)))
    counts_df = (
        combined_df.withColumns(bucket_exprs)
        .unpivot("is_new", features, "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(
            F.count_if(~F.col("is_new")).alias("study"),
            F.count_if("is_new").alias("new"),
        )
    )

    row_counts = {"study": study_df.count(), "new": new_df.count()}
    p, q = (
        F.greatest(F.col(dataset) / max(1, n), F.lit(MIN_BUCKET_SHARE))
        for dataset, n in row_counts.items()
    )
    drift_df = counts_df.groupBy("feature").agg(
        F.count("*").alias("buckets"),
        F.sum(F.when(F.col("study") == 0, F.col("new"))).alias("unseen_rows"),
        F.when(F.lit(all(row_counts.values())), F.sum((q - p) * F.log(q / p))).alias(
            "psi"
        ),
    )
    names_df = create_small_df(
        spark, [{"feature": name} for name in features], {"feature": "string"}
    )
    return names_df.join(drift_df, "feature", "left").fillna(
        0, ["buckets", "unseen_rows"]
    )


def _bucketize(name: str, edges: list[float]) -> Column:
    """Return the number of edges below each value as a string, or null if it is not finite."""
    bucket_idx = sum(
        ((F.col(name) - edge > TOLERANCE).cast("int") for edge in edges), F.lit(0)
    )
    return F.when(is_finite(name), bucket_idx).cast("string")
