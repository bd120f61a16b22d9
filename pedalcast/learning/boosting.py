"""Train gradient-boosted trees for multiple folds and depths at once.

The algorithm, binning and constants match Spark ML's ``GBTClassifier``. However, each pass grows
one tree level for every model, and the cost per row scales with the number of categorical features
rather than their cardinality. No split can separate rows with identical bins, so such rows are
pre-aggregated into cells before training.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.concurrency import map_concurrently
from pedalcast.domain import LABEL, SEED
from pedalcast.learning import blocks
from pedalcast.learning.blocks import Ensemble, TreeRouter
from pedalcast.learning.encoding import FeatureEncoder
from pedalcast.learning.passes import (
    BATCHES_PER_TABLE,
    ROWS_PER_BLOCK,
    summed,
    tasks_per_pass,
)
from pedalcast.operators.sizing import materialize

# Shrinkage applied to every tree after the first.
LEARNING_RATE = 0.1

# Approximate bins per numeric feature and rows sampled to find their edges. Training uses all rows.
MAX_BINS = 32
BINNING_SAMPLE_SIZE = 10_000

# A variance reduction below this threshold is floating-point noise.
_MIN_GAIN = 1e-16


class _Binning:
    """Bin edges (``borders``), candidate ``splits`` and weight ``scale`` for one weight column."""

    def __init__(
        self,
        rows: DataFrame,
        encoder: FeatureEncoder,
        weight: str,
        size: int,
        total_weight: float,
    ):
        rows = rows.filter(F.col(weight) > 0).select(*encoder.flat_columns, weight)
        if not size:
            raise ValueError("there is no usable row to fit a model on")
        fraction = min(1.0, BINNING_SAMPLE_SIZE / size)
        *columns, weights = _sample_for_binning(rows, fraction).toArrow().columns
        numbers, cat_indices = blocks.extract_features(columns, len(encoder.numbers))
        find_edges = partial(
            _compute_bin_edges,
            weights=np.asarray(weights, float),
            expected=fraction * total_weight,
        )

        # Residuals are at most 4, so all sums stay within the exact integer range of a double.
        self.scale = 2.0 ** (50 - math.ceil(math.log2(total_weight)))
        self.borders = list(map(find_edges, numbers))
        offsets = blocks.get_bin_offsets(self.borders)
        # The first split sends all rows left. It is the fallback when no split improves a leaf.
        self.splits = [[0, 0, offsets[1] - 1]]
        for idx, (start, end) in enumerate(pairwise(offsets)):
            self.splits += [
                [idx, start, last_bin] for last_bin in range(start, end - 1)
            ]
        bins = blocks.bin_features(numbers, cat_indices, self.borders)
        for idx, column in enumerate(cat_indices, start=len(numbers)):
            seen_bins = np.unique(bins[idx][column < encoder.width]).tolist()
            self.splits += [
                [idx, value, value]
                for value in seen_bins
                if find_edges(bins[idx] == value)
            ]

    def best_splits(self, histogram: np.ndarray) -> tuple[list, np.ndarray]:
        """Return each leaf's best split by variance reduction and its children's mean residuals."""
        _, first_bin, last_bin = np.array(self.splits).T
        # Unsigned prefix sums may wrap around, but their differences remain exact.
        cumulative = np.pad(
            histogram.astype(np.int64).view(np.uint64), [(0, 0), (0, 0), (1, 0)]
        )
        cumulative = cumulative.cumsum(axis=2)
        left = (
            (cumulative[..., last_bin + 1] - cumulative[..., first_bin])
            .view(np.int64)
            .astype(float)
        )
        weights, residual_sums = np.stack([left, left[..., :1] - left], axis=-1)
        means = residual_sums / np.maximum(weights, 1)
        fractions = weights / np.maximum(weights.sum(axis=-1, keepdims=True), 1)
        gains = fractions.prod(axis=-1) * (means[..., 0] - means[..., 1]) ** 2
        best = np.where(gains > _MIN_GAIN, gains, 0).argmax(axis=1)
        return [self.splits[idx] for idx in best], means[
            np.arange(len(best)), best
        ].ravel()


def fit_ensembles(
    rows: DataFrame,
    encoder: FeatureEncoder,
    shapes: Sequence[tuple],
    weights: Sequence[str],
) -> dict[tuple, Ensemble]:
    """Fit an ensemble for each combination of shape (depth, number of trees) and weight column."""
    agg_exprs = [
        F.struct(F.count_if(F.col(name) > 0), F.sum(name)).alias(name)
        for name in weights
    ]
    stats = rows.agg(*agg_exprs).first()
    binnings = map_concurrently(
        rows.sparkSession,
        lambda name: _Binning(rows, encoder, name, *stats[name]),
        weights,
    )
    model_keys = list(product(shapes, range(len(weights))))
    ensembles = {
        (shape, idx): Ensemble(binnings[idx].borders, [], [])
        for shape, idx in model_keys
    }
    num_bins = (
        max(sum(map(len, binning.borders)) for binning in binnings) + encoder.width + 1
    )
    cells_df = _build_cell_blocks(
        rows, encoder, dict(zip(weights, binnings)), sum(count for count, _ in stats)
    )
    num_tasks = tasks_per_pass(
        rows.sparkSession, cells_df.agg(F.sum("cells")).first()[0]
    )
    # Each record is a (block, margins by model) pair. The margins start out empty.
    cached_rdds = [
        cells_df.coalesce(num_tasks).rdd.map(lambda row: (pickle.loads(row.block), {}))
    ]
    try:
        for iteration in range(max(num_trees for _, num_trees in shapes)):
            cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            trees = _fit_next_trees(cached_rdds[-1], model_keys, binnings, num_bins)
            if iteration:
                cached_rdds.pop(0).unpersist()
            for key, (splits, means) in trees.items():
                ensembles[key].splits.append(splits)
                ensembles[key].values.append(
                    (means * (LEARNING_RATE if iteration else 1)).tolist()
                )
            model_keys = [
                (shape, idx) for shape, idx in model_keys if shape[1] > iteration + 1
            ]
            cached_rdds.append(
                _apply_latest_trees(
                    cached_rdds[-1], {key: ensembles[key] for key in model_keys}
                )
            )
    finally:
        for state_rdd in cached_rdds:
            state_rdd.unpersist()
    return {
        (shape, weights[idx]): ensemble for (shape, idx), ensemble in ensembles.items()
    }


def _build_cell_blocks(
    rows: DataFrame, encoder: FeatureEncoder, binnings: dict, size: int
) -> DataFrame:
    """Build cell blocks holding bins, scaled weights and severe-class weights per weight column.

    The number of cells is bounded by the number of bin combinations, regardless of ``size``, the
    total row count across all weight columns.
    """
    feature_cols = encoder.flat_columns
    num_numeric = len(encoder.numbers)
    bin_specs = {
        name: (binning.borders, binning.scale) for name, binning in binnings.items()
    }
    num_buckets = tasks_per_pass(rows.sparkSession, size)

    def partition_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_TABLE)):
            numbers, cat_indices = blocks.extract_features(
                table.select(feature_cols).columns, num_numeric
            )
            columns = []
            for name, (borders, scale) in bin_specs.items():
                weight = np.rint(np.asarray(table[name], float) * scale)
                arrays = (
                    blocks.bin_features(numbers, cat_indices, borders),
                    weight,
                    weight * table[LABEL],
                )
                cells = blocks.merged(
                    *(array.compress(weight > 0, axis=-1) for array in arrays)
                )
                columns.append(blocks.hash_partition_cells(cells, num_buckets))
            payloads = list(map(pickle.dumps, zip(*columns)))
            yield pa.record_batch(
                {"bucket": np.arange(num_buckets, dtype=np.int32), "share": payloads}
            )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        columns = [
            blocks.merged(*(np.concatenate(arrays, axis=-1) for arrays in zip(*column)))
            for column in zip(
                *(pickle.loads(payload.as_buffer()) for payload in bucket["share"])
            )
        ]
        num_chunks = max(len(weight) for _, weight, _ in columns) // ROWS_PER_BLOCK + 1
        chunks = list(
            zip(
                *(
                    zip(*(np.array_split(a, num_chunks, -1) for a in cells))
                    for cells in columns
                )
            )
        )
        cell_counts = [sum(len(weight) for _, weight, _ in block) for block in chunks]
        return pa.table(
            {"cells": cell_counts, "block": list(map(pickle.dumps, chunks))}
        )

    rows = rows.select(*feature_cols, LABEL, *bin_specs).coalesce(num_buckets)
    partials_df = rows.mapInArrow(
        partition_cells, "bucket int, share binary"
    ).repartitionById(num_buckets, "bucket")
    return materialize(
        partials_df.groupBy("bucket").applyInArrow(
            merge_bucket, "cells bigint, block binary"
        )
    )


def _fit_next_trees(
    state_rdd: RDD, model_keys: list[tuple], binnings: Sequence[_Binning], num_bins: int
) -> dict:
    """Fit the next tree of each model, returning its splits and mean residual per leaf."""
    trees = dict.fromkeys(model_keys, ([], None))

    def compute_histograms(partial_trees: dict, record: tuple) -> dict:
        block, margins = record
        routers = [TreeRouter(bins) for bins, _, _ in block]
        histograms = {}
        for (shape, idx), splits in partial_trees.items():
            leaf_ids = routers[idx].leaves(splits)
            margin = margins.get((shape, idx))
            histograms[shape, idx] = blocks.compute_histogram(
                block[idx], margin, leaf_ids, len(splits) + 1, num_bins
            )
        return histograms

    for level in range(max(depth for (depth, _), _ in model_keys)):
        partial_trees = {
            (shape, idx): trees[shape, idx][0]
            for shape, idx in model_keys
            if shape[0] > level
        }
        for (shape, idx), histogram in summed(
            state_rdd, partial(compute_histograms, partial_trees)
        ).items():
            splits, means = binnings[idx].best_splits(histogram)
            trees[shape, idx] = partial_trees[shape, idx] + splits, means
    return trees


def _apply_latest_trees(state_rdd: RDD, ensembles: dict[tuple, Ensemble]) -> RDD:
    trees = {
        key: (model.splits[-1], model.values[-1]) for key, model in ensembles.items()
    }

    def update_margins(record: tuple) -> tuple:
        block, margins = record
        routers = [TreeRouter(bins) for bins, _, _ in block]
        deltas = {
            (shape, idx): np.take(values, routers[idx].leaves(splits))
            for (shape, idx), (splits, values) in trees.items()
        }
        return block, {
            key: margins.get(key, 0) + delta for key, delta in deltas.items()
        }

    return state_rdd.map(update_margins)


def _sample_for_binning(rows: DataFrame, share: float) -> DataFrame:
    """Draw the same binning sample as ``GBTClassifier``. Only the JVM RDD API reproduces it."""
    spark = rows.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, share, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected: float
) -> list[float]:
    """Return the midpoints that divide a sample into bins of roughly equal weight.

    Any shortfall from the ``expected`` total weight is assigned to the value zero.
    """
    values, weights = values[values != 0].astype(float), weights[values != 0]
    if (zero_weight := expected - weights.sum()) > 1e-12 * expected:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) < MAX_BINS:
        return midpoints
    edges = []
    cumulative = np.bincount(inverse, weights).cumsum()
    for midpoint, current_total, next_total in zip(
        midpoints, cumulative, cumulative[1:]
    ):
        target = (len(edges) + 1) * expected / MAX_BINS
        if abs(current_total - target) < abs(next_total - target):
            edges.append(midpoint)
    return edges
