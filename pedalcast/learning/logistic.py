"""Train logistic regression models for multiple folds and penalties at once.

The objective matches Spark ML's ``LogisticRegression``: mean log loss plus an elastic net penalty
on the coefficients of features scaled to unit standard deviation. Newton's method converges in a
few passes over the data, and each pass is shared by all models.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from pedalcast.domain import LABEL
from pedalcast.learning import blocks
from pedalcast.learning.blocks import LinearModel
from pedalcast.learning.encoding import FeatureEncoder
from pedalcast.learning.passes import pack_blocks, summed, tasks_per_pass

MAX_PASSES = 100

# A model has converged when a step changes its objective by less than this.
TOLERANCE = 1e-11

_MAX_INNER_STEPS = 2000


class _OptimizerState:
    """Newton solver state for one model, initialized from the ``terms`` of an all-zero model."""

    def __init__(
        self, penalty: tuple[float, float], terms: np.ndarray, squared_weight_sum: float
    ):
        _, gradient, hessian = _unpack_terms(terms)
        # An all-zero model predicts probability 1/2 everywhere, so its terms give the data moments.
        self._total = 4 * hessian[-1, -1]
        if not self._total:
            raise ValueError("there is no usable row to fit a model on")
        means = hessian[-1, :-1] / hessian[-1, -1]
        mean_squares = hessian.diagonal()[:-1] / hessian[-1, -1]
        variances = mean_squares - means**2
        bias_correction = max(0.0, 1 - squared_weight_sum / self._total**2)
        self._scales = np.sqrt(
            bias_correction
            / np.where(variances > 1e-12 * mean_squares, variances, np.inf)
        )
        reg_param, l1_ratio = penalty
        self._l1 = reg_param * l1_ratio
        self._l2 = reg_param * (1 - l1_ratio)

        severe_rate = 0.5 - gradient[-1] / self._total
        self.done = min(severe_rate, 1 - severe_rate) < 1e-13
        self.model = np.zeros(len(gradient))
        if self.done:
            self.model[-1] = math.copysign(math.inf, severe_rate - 0.5)
        else:
            self.model[-1] = math.log(severe_rate / (1 - severe_rate))
        self.best, self._lowest = self.model, math.inf

    def step(self, terms: np.ndarray) -> None:
        """Take a Newton step, or backtrack halfway if the objective got worse.

        ``terms`` holds the loss, gradient and Hessian evaluated at ``model``.
        """
        loss, gradient, hessian = _unpack_terms(terms / self._total)
        scaled = self.model[:-1] / np.where(self._scales > 0, self._scales, 1)
        objective = (
            loss + self._l1 * np.abs(scaled).sum() + self._l2 * (scaled @ scaled) / 2
        )
        self.done = abs(objective - self._lowest) < TOLERANCE
        if not objective <= self._lowest + TOLERANCE:
            self.model = (self.model + self.best) / 2
            return
        self.best, self._lowest = self.model, objective
        if self.done:
            return
        # The intercept is not regularized, so it can be derived from the coefficients.
        means = hessian[-1, :-1] / hessian[-1, -1]
        coef_gradient = (
            gradient[:-1] - means * gradient[-1]
        ) * self._scales + self._l2 * scaled
        coef_hessian = hessian[:-1, :-1] - np.outer(means, hessian[-1, :-1])
        coef_hessian = coef_hessian * np.outer(
            self._scales, self._scales
        ) + self._l2 * np.eye(len(means))
        coefficients = (
            _solve_lasso(coef_hessian, coef_gradient, scaled, self._l1) * self._scales
        )
        intercept_step = gradient[-1] / hessian[-1, -1] + means @ (
            coefficients - self.model[:-1]
        )
        self.model = np.append(coefficients, self.model[-1] - intercept_step)


def fit_regressions(
    rows: DataFrame,
    encoder: FeatureEncoder,
    penalties: Sequence[tuple],
    weights: Sequence[str],
) -> dict[tuple, LinearModel]:
    """Fit a model for each combination of penalty (strength, L1 ratio) and weight column."""
    weight_indices = range(len(weights))
    feature_cols = encoder.flat_columns
    num_numeric = len(encoder.numbers)

    def build_block(table: pa.Table) -> list[tuple]:
        arrays = *blocks.extract_features(
            table.select(feature_cols).columns, num_numeric
        ), np.int8(table[LABEL])
        subsets = (
            [array.compress(weight > 0, axis=-1) for array in (*arrays, weight)]
            for weight in (np.asarray(table[name], float) for name in weights)
        )
        return [
            (numbers, *blocks.run_length_encode(cat_indices), *rest)
            for numbers, cat_indices, *rest in subsets
        ]

    def compute_terms(models: dict, block: list) -> dict:
        return {
            key: blocks.compute_logistic_terms(block[key[1]], model)
            for key, model in models.items()
        }

    num_tasks = tasks_per_pass(rows.sparkSession, rows.count())
    rows = rows.select(*feature_cols, LABEL, *weights).coalesce(num_tasks)
    blocks_rdd = pack_blocks(rows, feature_cols[num_numeric:], build_block)
    blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        squared_weight_sums = summed(
            blocks_rdd,
            lambda block: {idx: np.sum(block[idx][-1] ** 2) for idx in weight_indices},
        )
        zero_models = {
            (None, idx): np.zeros(encoder.width + 1) for idx in weight_indices
        }
        moments = summed(blocks_rdd, partial(compute_terms, zero_models))
        states = {
            (penalty, idx): _OptimizerState(
                penalty, moments[None, idx], squared_weight_sums[idx]
            )
            for penalty, idx in product(penalties, weight_indices)
        }
        for _ in range(MAX_PASSES):
            if not (
                models := {
                    key: state.model for key, state in states.items() if not state.done
                }
            ):
                break
            for key, terms in summed(
                blocks_rdd, partial(compute_terms, models)
            ).items():
                states[key].step(terms)
    finally:
        blocks_rdd.unpersist()
    return {
        (penalty, weights[idx]): LinearModel(
            float(state.best[-1]), state.best[:-1].tolist()
        )
        for (penalty, idx), state in states.items()
    }


def _unpack_terms(terms: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    dim = math.isqrt(len(terms))
    return terms[0], terms[1 : dim + 1], terms[dim + 1 :].reshape(dim, dim)


def _solve_lasso(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: float
) -> np.ndarray:
    """Minimize an L1-penalized quadratic around ``start`` by accelerated proximal gradient descent.

    Gradient steps never move along flat directions of the quadratic, such as those that arise when
    one-hot elements sum to 1.
    """
    step_size = 1 / max(np.abs(hessian).sum(axis=1).max(), 1e-12)
    current = start
    lookahead = start
    momentum_steps = 0
    for _ in range(_MAX_INNER_STEPS):
        updated = lookahead - step_size * (gradient + hessian @ (lookahead - start))
        updated -= updated.clip(-step_size * l1, step_size * l1)
        if np.abs(updated - lookahead).max() < 1e-11:
            break
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    return updated
