"""Encode weather measurements and categorical columns as feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalcast.domain import CASE, LABEL, MEASURES, CATEGORICAL_FEATURES
from pedalcast.functions.numeric import all_finite
from pedalcast.operators.joins import join_lookup
from pedalcast.operators.ranking import with_row_number
from pedalcast.operators.sizing import (
    fits_broadcast,
    materialize,
    materialize_with_size,
    with_join_hint,
    spread,
    total_bytes,
)
from pedalcast.plans.features import build_matched_features
from pedalcast.sources.study import read_study
from pedalcast.sources.tables import read_table, create_small_df, table_path

_METADATA_SCHEMA = {
    "numbers": "array<string>",
    "categories": "array<string>",
    "widths": "array<int>",
    "size": "bigint",
}


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds sparse vectors of numeric features (``numbers``) followed by one-hot ``categories``.

    The ``vocabulary`` is kept as a DataFrame to support any cardinality. ``size`` is its size in
    bytes, and ``widths`` holds the cardinality of each categorical feature.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    widths: Sequence[int]
    size: int
    vocabulary: DataFrame

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.numbers) + sum(self.widths)

    @property
    def flat_columns(self) -> list[str]:
        """The columns that represent the feature vector in the output of ``flatten``."""
        return [*self.numbers, *(f"{name}_place" for name in self.categories)]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` column and drop rows with a null or non-finite numeric feature.

        A null or unseen category is encoded as all zeros.
        """
        indexed_df, cat_indices = self._with_places(rows)
        return indexed_df.select(
            *rows.columns, _sparse_vector(self.numbers, cat_indices, self.width)
        )

    def flatten(self, rows: DataFrame) -> DataFrame:
        """Like ``transform``, but add only each category's one-hot index, or ``width`` if none."""
        indexed_df, cat_indices = self._with_places(rows)
        index_cols = self.flat_columns[len(self.numbers) :]
        index_exprs = [F.coalesce(index, F.lit(self.width)) for index in cat_indices]
        return indexed_df.withColumns(dict(zip(index_cols, index_exprs))).select(
            *rows.columns, *index_cols
        )

    def _with_places(self, rows: DataFrame) -> tuple[DataFrame, list[Column]]:
        valid_df = rows.filter(all_finite(*self.numbers))
        indexed_df = _join_category_index(
            valid_df, self.vocabulary, self.size, self.categories
        )
        offset, cat_indices = len(self.numbers), []
        for name, cardinality in zip(self.categories, self.widths):
            cat_indices.append(F.col(f"{name}_no") + offset)
            offset += cardinality
        return indexed_df, cat_indices

    def save(self, folder: str) -> None:
        """Write the encoder's metadata and vocabulary tables to a new data folder."""
        metadata_df = create_small_df(
            self.vocabulary.sparkSession, [vars(self)], _METADATA_SCHEMA
        )
        metadata_df.write.parquet(table_path(folder, "shape"))
        self.vocabulary.write.parquet(table_path(folder, "vocabulary"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an encoder written by ``save``."""
        metadata = read_table(spark, folder, "shape").first()
        return cls(
            **metadata.asDict(), vocabulary=read_table(spark, folder, "vocabulary")
        )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature from 0, in descending order of frequency."""
    return build_category_index(read_study(spark, data_dir), CATEGORICAL_FEATURES)


def encode_new_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the study's category index to newly built feature rows."""
    index_df = category_index(spark, data_dir)
    encoded_df = apply_category_index(
        build_matched_features(spark, data_dir), index_df, CATEGORICAL_FEATURES
    )
    return encoded_df.select(
        CASE, *[f"{name}_no" for name in CATEGORICAL_FEATURES], "unseen"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors from three weather values and four one-hot encoded features."""
    return _build_feature_arrays(read_study(spark, data_dir), scaled=False)


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble vectors and scale each feature to unit standard deviation, without centring."""
    return _build_feature_arrays(read_study(spark, data_dir), scaled=True)


def build_category_index(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each feature's non-null values and assign ``category_no``, breaking ties by value."""
    return _rank_categories(_count_categories(rows, features))


def apply_category_index(
    rows: DataFrame, index_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_no`` and a count of ``unseen`` values, which map to the next unused index."""
    index_df, size_bytes = materialize_with_size(
        index_df.select("feature", "category", "category_no")
    )
    cardinalities = dict(index_df.groupBy("feature").count().collect())
    rows = _join_category_index(rows, index_df, size_bytes, features)
    unseen_count = sum(F.isnull(f"{name}_no").cast("int") for name in features)
    fallback_indices = {f"{name}_no": cardinalities.get(name, 0) for name in features}
    return rows.withColumn("unseen", unseen_count).fillna(fallback_indices)


def fit_encoder(
    rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], stratum: Column
) -> tuple[FeatureEncoder, dict[int, int]]:
    """Fit the vocabulary and count the rows per ``stratum`` in a single pass.

    ``stratum`` must be a low-cardinality integer expression, such as the class label.
    """
    stratified_df = rows.withColumn("stratum", stratum.cast("string"))
    counts_df = materialize(_count_categories(stratified_df, [*categories, "stratum"]))
    is_stratum = F.col("feature") == "stratum"
    strata = F.collect_list(F.when(is_stratum, F.struct("category", "accidents")))
    summaries = (
        counts_df.groupBy("feature").agg(F.count("*"), total_bytes(), strata).collect()
    )

    cardinalities = {feature: count for feature, count, _, _ in summaries}
    widths = [cardinalities.get(name, 0) for name in categories]
    vocabulary = _rank_categories(
        counts_df.filter(~is_stratum), max(widths, default=0)
    ).drop("accidents")
    size_bytes = sum(size for _, _, size, _ in summaries)
    stratum_counts = {
        int(value): count for *_, pairs in summaries for value, count in pairs
    }
    return (
        FeatureEncoder(list(numbers), list(categories), widths, size_bytes, vocabulary),
        stratum_counts,
    )


def _count_categories(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    unpivoted_df = rows.unpivot([], list(features), "feature", "category").dropna()
    return unpivoted_df.groupBy("feature", "category").agg(
        F.count("*").alias("accidents")
    )


def _rank_categories(
    counts: DataFrame, max_cardinality: int | None = None
) -> DataFrame:
    ranked_df = with_row_number(
        counts, ["feature"], [F.desc("accidents"), "category"], max_cardinality
    )
    return ranked_df.select(*counts.columns, (F.col("place") - 1).alias("category_no"))


def _join_category_index(
    rows: DataFrame, index_df: DataFrame, size: int, features: Sequence[str]
) -> DataFrame:
    """Look up ``<feature>_no`` in an index of ``size`` bytes. Unmatched values get null."""
    # All features join against the same lookup table, so a single broadcast can be reused.
    lookup_df = index_df.select(
        F.concat_ws("=", "feature", "category").alias("term"), "category_no"
    )
    columns = rows.columns
    for name in features:
        feature_lookup_df = lookup_df.withColumnRenamed("category_no", f"{name}_no")
        rows = rows.withColumn("term", F.concat(F.lit(f"{name}="), name))
        if fits_broadcast(size) or rows.isStreaming:
            rows = rows.join(with_join_hint(feature_lookup_df, size), "term", "left")
        else:
            # A salted join scans its input twice. Materialize to avoid doubling scans per feature.
            rows = join_lookup(
                materialize(rows), feature_lookup_df, ["term"], columns, size=size
            )
    return rows.drop("term")


def _sparse_vector(
    numbers: Sequence[str], cat_indices: Sequence[Column], width: int
) -> Column:
    """Build ``features`` from the numeric columns and a 1 at each non-null category index."""
    indices = F.array_compact(F.array(*map(F.lit, range(len(numbers))), *cat_indices))
    values = F.slice(
        F.array(*numbers, *[F.lit(1.0)] * len(cat_indices)), 1, F.array_size(indices)
    )
    fields = {
        "type": F.lit(0),
        "size": F.lit(width),
        "indices": indices,
        "values": values,
    }
    serialized = F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    # Parsing the serialized form is the only way to build a sparse vector without leaving the JVM.
    vector = F.from_json(
        F.to_json(F.struct(serialized)), StructType().add("vector", VectorUDT())
    )
    return vector["vector"].alias(
        "features", metadata={"ml_attr": {"num_attrs": width}}
    )


def _build_feature_arrays(accidents: DataFrame, scaled: bool) -> DataFrame:
    is_valid = all_finite(*MEASURES).cast("int")
    encoder, stratum_counts = fit_encoder(
        accidents, MEASURES, CATEGORICAL_FEATURES, is_valid
    )
    encoded_df = encoder.transform(spread(accidents))
    vector_col = "features"
    # Skip scaling when there are no valid rows, as StandardScaler cannot fit on empty input.
    if scaled and stratum_counts.get(1):
        encoded_df = materialize(encoded_df.select(CASE, LABEL, vector_col))
        vector_col = "scaled"
        scaler = StandardScaler(inputCol="features", outputCol=vector_col)
        encoded_df = scaler.fit(encoded_df).transform(encoded_df)
    label = F.col(LABEL).cast("double").alias("label")
    return encoded_df.select(CASE, label, vector_to_array(vector_col).alias("features"))
