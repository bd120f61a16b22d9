"""Passes over large training sets, shared by all fits in a hyperparameter search."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import LABEL
from pedalcast.learning import blocks
from pedalcast.learning.encoding import FeatureEncoder

# Pickle by value so that workers do not need this library installed.
cloudpickle.register_pickle_by_value(blocks)

# Arrow batches are combined into tables, then sliced into blocks that fit in the CPU cache.
BATCHES_PER_TABLE = 50
ROWS_PER_BLOCK = 40_000

# Below the minimum, task overhead dominates; above the maximum, memory usage is high.
_FEWEST_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 1_000_000

# Above this partition count, partial sums are merged with a two-level tree reduce.
_MAX_REDUCE_FAN_IN = 16


def tasks_per_pass(spark: SparkSession, num_rows: int) -> int:
    """Return the task count: a multiple of the core count, unless there are too few rows."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(num_rows / _MAX_ROWS_PER_TASK / num_cores)
    return min(num_cores * num_waves, math.ceil(num_rows / _FEWEST_ROWS_PER_TASK))


def pack_blocks(
    df: DataFrame, sort_cols: Sequence[str], pack: Callable[[pa.Table], object]
) -> RDD:
    """Apply ``pack`` to each block of rows, after sorting each Arrow table by ``sort_cols``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_TABLE)):
            if sort_cols:
                table = table.take(
                    np.lexsort([np.int16(table[name]) for name in sort_cols])
                )
            for start in range(0, len(table), ROWS_PER_BLOCK):
                block = pack(table.slice(start, ROWS_PER_BLOCK))
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    return df.mapInArrow(pack_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def summed(rdd: RDD, compute_stats: Callable[..., dict]) -> dict:
    """Apply ``compute_stats`` to each block and sum the resulting arrays by key in one pass."""
    depth = 1 if rdd.getNumPartitions() <= _MAX_REDUCE_FAN_IN else 2
    return rdd.map(compute_stats).treeReduce(
        lambda a, b: {key: a[key] + b[key] for key in a}, depth
    )


def severe_probabilities(classifiers: Sequence, encoder: FeatureEncoder) -> Column:
    """Return an array of each classifier's label 1 probability, from the encoder's flat columns."""
    num_numeric = len(encoder.numbers)

    @F.arrow_udf("array<double>")
    def predict_probabilities(*columns: pa.Array) -> pa.Array:
        features = blocks.extract_features(columns, num_numeric)
        scores = blocks.sigmoid(
            np.column_stack([clf.log_odds(*features) for clf in classifiers])
        )
        offsets = np.arange(0, scores.size + 1, len(classifiers), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    return predict_probabilities(*encoder.flat_columns)


def score_held_out_rows(
    df: DataFrame, encoder: FeatureEncoder, classifiers: Sequence
) -> DataFrame:
    """Score the held-out rows of each ``fold`` with each of its ``candidate`` models in one pass.

    The ``held_out`` array contains the row's occurrence count per fold, returned as ``times``.
    """
    feature_cols = encoder.flat_columns
    num_numeric = len(encoder.numbers)

    def score_block(block: pa.Table, fold: int) -> Iterator[pa.RecordBatch]:
        features = blocks.extract_features(
            block.select(feature_cols).columns, num_numeric
        )
        constant = partial(np.full, len(block), dtype=np.int32)
        base_arrays = constant(fold), np.int32(block[LABEL]), np.int64(block["times"])
        for candidate, classifier in enumerate(classifiers[fold]):
            arrays = [
                *base_arrays,
                constant(candidate),
                blocks.sigmoid(classifier.log_odds(*features)),
            ]
            yield pa.record_batch(
                arrays, ["fold", LABEL, "times", "candidate", "score"]
            )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_TABLE)):
            for fold in range(len(classifiers)):
                counts = pc.list_element(table["held_out"], fold)
                fold_table = table.drop_columns("held_out").append_column(
                    "times", counts
                )
                fold_table = fold_table.filter(pc.greater(counts, 0))
                for start in range(0, len(fold_table), ROWS_PER_BLOCK):
                    yield from score_block(
                        fold_table.slice(start, ROWS_PER_BLOCK), fold
                    )

    num_tasks = tasks_per_pass(df.sparkSession, df.count())
    schema = f"fold int, {LABEL} int, times bigint, candidate int, score double"
    return (
        df.select(*feature_cols, LABEL, "held_out")
        .coalesce(num_tasks)
        .mapInArrow(score_batches, schema)
    )
