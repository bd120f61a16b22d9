"""NumPy routines for training and scoring that run on a block of rows within a single task.

A block has one array per numeric feature (``numbers``) and one per categorical feature
(``cat_indices``). The latter holds the index of the active one-hot element in the feature vector,
or the vector's length for a null or unseen value.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class LinearModel(NamedTuple):
    """A logistic regression model with one coefficient per element of the unscaled vector."""

    intercept: float
    coefficients: list[float]

    def log_odds(self, numbers: np.ndarray, cat_indices: np.ndarray) -> np.ndarray:
        coefs = np.append(self.coefficients, 0.0)
        return (
            self.intercept
            + sum(map(np.multiply, numbers, coefs))
            + sum(map(coefs.take, cat_indices))
        )


class Ensemble(NamedTuple):
    """Boosted trees: numeric bin edges (``borders``), and each tree's splits and leaf values."""

    borders: list[list[float]]
    splits: list[list[list[int]]]
    values: list[list[float]]

    def first(self, count: int) -> "Ensemble":
        """Return the ensemble truncated to its first ``count`` trees."""
        return self._replace(splits=self.splits[:count], values=self.values[:count])

    def log_odds(self, numbers: np.ndarray, cat_indices: np.ndarray) -> np.ndarray:
        router = TreeRouter(bin_features(numbers, cat_indices, self.borders))
        trees = zip(self.splits, self.values)
        return 2 * sum(
            np.take(values, router.leaves(splits)) for splits, values in trees
        )


class TreeRouter:
    """Routes binned rows to tree leaves using bitmasks, cached per split and reused across trees.

    A split consists of a feature index and the first and last bins that go to the left child.
    """

    def __init__(self, bins: np.ndarray):
        self._bins = bins
        self._answers: dict[tuple, np.ndarray] = {}

    def leaves(self, splits: Sequence) -> np.ndarray:
        """Return each row's leaf index in a perfect binary tree with splits in level order."""
        num_rows = self._bins.shape[1]
        leaf_ids = np.zeros(num_rows, np.min_scalar_type(len(splits)))
        node_masks = np.packbits(np.ones((1, num_rows), bool), axis=1)
        while (num_nodes := len(node_masks)) <= len(splits):
            level_splits = splits[num_nodes - 1 : 2 * num_nodes - 1]
            right = node_masks & np.array(
                [self._goes_right(*split) for split in level_splits]
            )
            leaf_ids += leaf_ids + np.unpackbits(
                np.bitwise_or.reduce(right), count=num_rows
            )
            node_masks = np.hstack([node_masks ^ right, right]).reshape(
                2 * num_nodes, right.shape[1]
            )
        return leaf_ids.astype(np.intp)

    def _goes_right(self, *split: int) -> np.ndarray:
        if split not in self._answers:
            feature_idx, first_bin, last_bin = split
            column = self._bins[feature_idx]
            self._answers[split] = np.packbits(
                (column < first_bin) | (column > last_bin)
            )
        return self._answers[split]


def extract_features(columns: Sequence, numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """Split Arrow columns into numeric features (the first ``numbers``) and category indices."""
    arrays = [np.asarray(column) for column in columns]
    cat_indices = np.array(arrays[numbers:], np.int16).reshape(
        len(arrays) - numbers, len(arrays[0])
    )
    return np.array(arrays[:numbers], float), cat_indices


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def bin_features(
    numbers: np.ndarray, cat_indices: np.ndarray, borders: Sequence
) -> np.ndarray:
    """Map features to global bin indices: numeric bins first, then one bin per category value."""
    offsets = get_bin_offsets(borders)
    numeric_bins = map(np.add, offsets, map(np.searchsorted, borders, numbers))
    return np.array(
        [*numeric_bins, *(cat_indices + offsets[-1] - len(numbers))], np.uint16
    )


def get_bin_offsets(borders: Sequence) -> list[int]:
    """Return the first bin index of each numeric feature, then the first categorical bin index."""
    return np.cumsum([0, *(len(edges) + 1 for edges in borders)]).tolist()


def merged(bins: np.ndarray, *measures: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group rows into cells (distinct bin combinations) and sum each measure per cell."""
    order = np.lexsort(bins)
    cells, run_starts = run_length_encode(bins.take(order, axis=1))
    return cells, *(
        np.add.reduceat(measure.take(order), run_starts) for measure in measures
    )


def run_length_encode(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and start index of each run of identical rows."""
    is_run_start = np.ones(columns.shape[1], bool)
    is_run_start[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return columns.compress(is_run_start, axis=1), np.flatnonzero(is_run_start)


def hash_partition_cells(cells: Sequence[np.ndarray], buckets: int) -> list[tuple]:
    """Hash-partition aggregated cells by their bins, returning one tuple of arrays per bucket."""
    hashes = np.zeros(len(cells[-1]), np.uint64)
    for column in cells[0]:
        hashes = (hashes + column) * np.uint64(0x9E3779B97F4A7C15)
    bucket_ids = ((hashes >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    partitions = np.split(
        order, np.searchsorted(bucket_ids.take(order), np.arange(1, buckets))
    )
    return [
        tuple(array.take(indices, axis=-1) for array in cells) for indices in partitions
    ]


def compute_histogram(
    block: tuple,
    margins: np.ndarray | None,
    leaf_ids: np.ndarray,
    num_leaves: int,
    num_bins: int,
) -> np.ndarray:
    """Sum the weights and weighted log-loss residuals for each current leaf and bin.

    Both are integer-valued, so their sums are exact in any order. The first tree has no margins
    and is fit to the labels encoded as -1/+1.
    """
    bins, weights, severe_weights = block
    # Pack weight and residual into a complex number to accumulate both in one operation.
    stats = np.empty(len(weights), complex)
    stats.real = weights
    if margins is None:
        stats.imag = 2 * severe_weights - weights
    else:
        stats.imag = np.rint(4 * (severe_weights - weights * sigmoid(2 * margins)))
    offsets = leaf_ids * num_bins
    histogram = np.zeros(num_leaves * num_bins, complex)
    for column in bins:
        np.add.at(histogram, offsets + column, stats)
    return np.array([histogram.real, histogram.imag]).reshape(2, -1, num_bins)


def compute_logistic_terms(block: tuple, params: np.ndarray) -> np.ndarray:
    """Return the weighted log loss, its gradient and its Hessian as one flat array.

    ``params`` holds the coefficients followed by the intercept. Each run of rows with the same
    category values is aggregated before being scattered to its one-hot indices.
    """
    numbers, run_categories, run_starts, labels, weights = block
    num_numeric = len(numbers)
    dim = len(params)
    is_known = run_categories < len(params) - 1
    offsets = params[-1] + (params.take(run_categories) * is_known).sum(axis=0)
    log_odds = offsets.repeat(np.diff(run_starts, append=len(labels)))
    log_odds += np.einsum("i,ij->j", params[:num_numeric], numbers)
    probs = sigmoid(log_odds)
    losses = (
        np.maximum(log_odds, 0)
        - np.log(np.maximum(probs, 1 - probs))
        - labels * log_odds
    )
    row_gradients = weights * (probs - labels)
    row_hessians = weights * probs * (1 - probs)

    indices = np.vstack([run_categories, np.full(len(offsets), dim - 1)])
    indicators = np.vstack([is_known, np.ones(len(offsets))])

    def sum_by_index(values: np.ndarray) -> np.ndarray:
        run_sums = np.add.reduceat(values, run_starts)
        return np.bincount(
            indices.ravel(), (indicators * run_sums).ravel(), dim
        ).astype(float)

    # Use einsum because a matrix product would spawn threads that compete with other tasks.
    gradient = sum_by_index(row_gradients)
    gradient[:num_numeric] = np.einsum("ij,j->i", numbers, row_gradients)
    pair_sums = (
        indicators[:, None] * indicators * np.add.reduceat(row_hessians, run_starts)
    )
    hessian = np.bincount(
        (indices[:, None] * dim + indices).ravel(), pair_sums.ravel(), dim * dim
    )
    hessian = hessian.astype(float).reshape(dim, dim)
    weighted_numbers = numbers * row_hessians
    hessian[:num_numeric] = [sum_by_index(row) for row in weighted_numbers]
    hessian[:, :num_numeric] = hessian[:num_numeric].T
    hessian[:num_numeric, :num_numeric] = np.einsum(
        "ik,jk->ij", weighted_numbers, numbers
    )
    return np.concatenate(
        [[np.einsum("i,i", weights, losses)], gradient, hessian.ravel()]
    )
