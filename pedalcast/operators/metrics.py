"""Binary classification metrics, computed for any number of models at once.

Every function takes rows with a ``score`` and a 0/1 label, grouped by the columns in ``by``.
Rows without a finite score are excluded.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalcast.functions.numeric import is_finite
from pedalcast.operators import score_steps
from pedalcast.operators.joins import join_null_safe
from pedalcast.operators.ranking import with_running_totals
from pedalcast.operators.sizing import materialize, with_join_hint

# Pickle by value so that workers do not need this library installed.
cloudpickle.register_pickle_by_value(score_steps)

# A score above this predicts the positive class.
DECISION_THRESHOLD = 0.5

# Large groups are split into sorted runs of about ROWS_PER_RUN rows. Each run samples one score (a
# mark) per STEPS_PER_MARK distinct scores, and each score range (a band) spans MARKS_PER_BAND marks.
ROWS_PER_RUN = 1_000_000
STEPS_PER_MARK = 1_000
MARKS_PER_BAND = 500


def prediction(score: Column) -> Column:
    """Return the predicted class, 0 or 1, for a score."""
    return (score > DECISION_THRESHOLD).cast("int")


def confusion_matrix(scores: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp`` and the ``recall`` of the positive class."""
    predicted = prediction(F.col("score"))
    cells = [
        F.count_if((F.col(label) == y_true) & (predicted == y_pred)).alias(name)
        for name, y_true, y_pred in (
            ("tn", 0, 0),
            ("fp", 0, 1),
            ("fn", 1, 0),
            ("tp", 1, 1),
        )
    ]
    matrix = scores.filter(is_finite("score")).groupBy(*by).agg(*cells)
    return matrix.withColumn(
        "recall", _divide_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    )


def precision_recall_points(
    scores: DataFrame, by: Sequence[str], label: str
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``precision`` and ``recall`` at each distinct score ``threshold``."""
    tp = F.col("positives_so_far")
    predicted_pos = F.col("scored_so_far")
    return _cumulative_counts_by_score(scores, by, label).select(
        *by,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        (predicted_pos - tp).alias("fp"),
        (tp / predicted_pos).alias("precision"),
        _divide_or_zero(tp, F.col("positives_total")).alias("recall"),
    )


def area_under_pr(
    scores: DataFrame,
    by: Sequence[str],
    label: str,
    times: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Compute the exact trapezoidal ``auc_pr``, with counts of ``scored`` rows and ``positives``.

    ``times`` names a frequency weight column. With ``few_groups``, such as the candidates of a
    hyperparameter search, scores are shuffled as sorted arrays instead of individual rows.
    """
    if few_groups:
        return _area_under_pr_by_band(scores, by, label, times)
    return (
        _cumulative_counts_by_score(scores, by, label, times)
        .groupBy(*by)
        .agg(*_auc_aggregates(_trapezoid_height()))
    )


def approximate_area_under_pr(
    scores: DataFrame,
    by: Sequence[str],
    label: str,
    tolerance: float = 0.01,
    bins: int = 2**16,
) -> DataFrame:
    """Approximate ``area_under_pr`` within ``tolerance``, usually in one pass without ranking.

    Scores are counted in equal-width bins. The best-case and worst-case orderings within each bin
    bound the true area, and the estimate is the midpoint. A group whose bounds are too wide,
    because its scores are concentrated in a few bins, falls back to the exact computation.
    """
    scores = scores.filter(is_finite("score"))
    clipped = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    binned = scores.groupBy(*by, F.floor(clipped * bins).alias("bin")).agg(
        *_count_aggregates(label), (F.min("score") == F.max("score")).alias("one_score")
    )
    window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    binned = binned.withColumns(
        {f"{name}_so_far": F.sum(name).over(window) for name in ("scored", "positives")}
    )
    tp = F.col("positives_so_far")
    predicted_pos = F.col("scored_so_far")
    positives = F.col("positives")
    negatives = F.col("scored") - F.col("positives")
    upper = F.when(F.col("one_score"), _trapezoid_height()).otherwise(
        _divide_or_zero(tp, predicted_pos - negatives)
    )
    lower = F.when(F.col("one_score"), _trapezoid_height()).otherwise(
        F.coalesce(F.try_divide(tp - positives, predicted_pos - positives), F.lit(1.0))
    )
    error = _mean_over_positives((upper - lower) / 2).alias("error")
    estimates = materialize(
        binned.groupBy(*by).agg(*_auc_aggregates((upper + lower) / 2), error)
    )

    within_tolerance = estimates.filter(F.col("error") <= tolerance).drop("error")
    fallback_groups = estimates.filter(F.col("error") > tolerance).select(*by)
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_scores = join_null_safe(
        scores, with_join_hint(fallback_groups), by, "left_semi"
    )
    return within_tolerance.unionByName(area_under_pr(fallback_scores, by, label))


def _cumulative_counts_by_score(
    scores: DataFrame, by: Sequence[str], label: str, times: str | None = None
) -> DataFrame:
    counts = (
        scores.filter(is_finite("score"))
        .groupBy(*by, "score")
        .agg(*_count_aggregates(label, times))
    )
    return with_running_totals(counts, by, [F.desc("score")], ["scored", "positives"])


def _area_under_pr_by_band(
    scores: DataFrame, by: Sequence[str], label: str, times: str | None
) -> DataFrame:
    """Compute AUC-PR by ranking each score band separately, offset by higher bands' totals."""
    # A constant key ensures there is a grouping key even when ``by`` is empty.
    keys = [f"key_{i}" for i in range(len(by) + 1)]
    columns = F.col("score").cast("double"), *(
        n.cast("bigint") for n in _row_weights(label, times)
    )
    rows = scores.filter(is_finite("score")).select(*by, F.lit(True), *columns)
    segments, num_tasks = _split_runs_by_band(
        rows.toDF(*keys, "score", "scored", "positives"), keys
    )

    band_keys = [*keys, "band"]
    counts = [F.sum(name).alias(name) for name in ("scored", "positives")]
    window = Window.partitionBy(*keys).orderBy(F.desc("band"))
    offsets = [
        (F.sum(name).over(window) - F.col(name)).alias(f"{name}_above")
        for name in ("scored", "positives")
    ]
    totals = segments.groupBy(*band_keys).agg(*counts).select(*band_keys, *offsets)
    bands = join_null_safe(segments, F.broadcast(totals), band_keys).repartition(
        num_tasks, *band_keys
    )
    schema = _layout(
        segments, keys, "scored bigint, positives bigint, coarse bigint, fine bigint"
    )
    areas = bands.groupBy(*band_keys).applyInArrow(
        lambda table: score_steps.compute_band_area(keys, table), schema
    )

    scale = 2**score_steps.HEIGHT_BITS
    area = _divide_or_zero(
        (F.sum("coarse") + F.sum("fine") / scale) / scale, F.sum("positives")
    )
    group_columns = [F.col(key).alias(name) for key, name in zip(keys, by)]
    return areas.groupBy(*group_columns).agg(*counts, area.alias("auc_pr"))


def _split_runs_by_band(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Split sorted runs at their group's band boundaries, returning segments and a task count."""
    sort = partial(score_steps.sorted_runs, keys, ROWS_PER_RUN, STEPS_PER_MARK)
    schema = _layout(rows, keys, "marks array<double>, steps binary")
    runs = materialize(rows.mapInArrow(sort, schema))

    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("mark"))
    samples = runs.select(*keys, F.explode("marks").alias("mark")).withColumn(
        "place", row_number
    )
    boundaries = samples.filter(F.col("place") % MARKS_PER_BAND == 0).groupBy(*keys)
    boundaries = materialize(
        boundaries.agg(F.sort_array(F.collect_set("mark")).alias("borders"))
    )
    num_tasks = boundaries.select(F.explode("borders")).count()
    num_tasks += rows.sparkSession.sparkContext.defaultParallelism

    schema = _layout(
        rows, keys, "band bigint, scored bigint, positives bigint, steps binary"
    )
    joined = join_null_safe(runs.drop("marks"), F.broadcast(boundaries), keys, "left")
    return joined.mapInArrow(partial(score_steps.cut_runs, keys), schema), num_tasks


def _layout(rows: DataFrame, keys: list[str], extra_ddl: str) -> StructType:
    return StructType([*rows.select(*keys).schema, *StructType.fromDDL(extra_ddl)])


def _row_weights(label: str, times: str | None) -> tuple[Column, Column]:
    """Return a row's frequency weight and its contribution to the positive count."""
    weight = F.col(times) if times else F.lit(1)
    return weight, F.when(F.col(label) == 1, weight).otherwise(0)


def _count_aggregates(label: str, times: str | None = None) -> list[Column]:
    weight, positive_weight = _row_weights(label, times)
    return [F.sum(weight).alias("scored"), F.sum(positive_weight).alias("positives")]


def _trapezoid_height() -> Column:
    """Average the precision at the previous and current thresholds. The first segment is flat."""
    tp = F.col("positives_so_far")
    predicted_pos = F.col("scored_so_far")
    previous_precision = F.try_divide(
        tp - F.col("positives"), predicted_pos - F.col("scored")
    )
    return (tp / predicted_pos + F.coalesce(previous_precision, tp / predicted_pos)) / 2


def _auc_aggregates(height: Column) -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("scored", "positives")]
    return [*counts, _mean_over_positives(height).alias("auc_pr")]


def _mean_over_positives(height: Column) -> Column:
    """Compute the area under the curve by weighting each ``height`` by its increase in recall."""
    return _divide_or_zero(F.sum(F.col("positives") * height), F.sum("positives"))


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
