"""Cumulative-link regression on binary features: ``P(grade > k) = sigmoid(w . x - threshold[k])``.

See McCullagh, "Regression models for ordinal data", 1980. All grades share the weights.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np

# The penalty is quadratic for weights below this magnitude, which makes the lasso differentiable.
_SMOOTHING = 0.02
_NEGLIGIBLE_WEIGHT = 0.1
_REWEIGHTINGS = 2


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a grade above each threshold, with shape (rows, thresholds)."""
    return np.exp(_log_sigmoid(scores[:, None] - thresholds))


class Examples(NamedTuple):
    """Sparse training rows: labels (``levels``), feature counts (``sizes``) and row-major indices (``columns``)."""

    levels: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray

    def sums(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the loss, weight gradient and threshold gradient as one vector that is additive across batches."""
        columns = self.columns.astype(np.intp)
        scores = self._row_totals(weights.take(columns))
        loss, score_grad, threshold_grad = negative_log_likelihood(
            scores, thresholds, self.levels
        )
        return np.concatenate(
            (
                [loss],
                np.bincount(columns, score_grad.repeat(self.sizes), len(weights)),
                threshold_grad,
            )
        )

    def only(self, feature_mask: np.ndarray) -> "Examples":
        is_selected = feature_mask[self.columns]
        return Examples(
            self.levels,
            self._row_totals(is_selected.astype(np.intp)),
            self.columns[is_selected],
        )

    def _row_totals(self, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.sizes), values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            values, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return totals


class Design(Protocol):
    """A local or distributed training set, with row counts per level and per feature."""

    level_counts: np.ndarray
    column_counts: np.ndarray

    def sums(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Aggregate ``Examples.sums`` over all rows."""

    def only(self, feature_mask: np.ndarray) -> "Design":
        """Return the same rows with only the features selected by ``feature_mask``."""


class LocalDesign:
    """An in-memory ``Design``. Batches are processed one at a time to bound the size of temporary arrays."""

    def __init__(self, batches: Sequence[Examples], n_columns: int):
        self._parts = batches
        self.level_counts = np.bincount(
            np.concatenate([batch.levels for batch in batches])
        )
        self.column_counts = sum(
            np.bincount(batch.columns, minlength=n_columns) for batch in batches
        )

    def sums(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return sum(batch.sums(weights, thresholds) for batch in self._parts)

    def only(self, feature_mask: np.ndarray) -> Design:
        return LocalDesign(
            [batch.only(feature_mask) for batch in self._parts], len(feature_mask)
        )


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    n_columns: int,
    lasso: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``fit_design`` on in-memory data in COO format, where row ``rows[i]`` has feature ``columns[i]``."""
    examples = Examples(
        levels,
        np.bincount(rows, minlength=len(levels)),
        columns[np.argsort(rows, kind="stable")],
    )
    return fit_design(LocalDesign([examples], n_columns), lasso)


def fit_design(design: Design, lasso: float) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ascending thresholds by maximum likelihood with an adaptive lasso penalty.

    Levels are the rows' grades, encoded as consecutive integers from 0.
    Each refit prunes the negligible weights, which would accumulate in a row with very many features, and reduces
    the penalty on the large ones. See Zou, "The adaptive lasso and its oracle properties", 2006.
    """
    weights, thresholds = _fit(design, np.full(len(design.column_counts), float(lasso)))
    for _ in range(_REWEIGHTINGS):
        design = design.only(np.abs(weights) > _NEGLIGIBLE_WEIGHT)
        weights, thresholds = _fit(design, lasso / (0.5 + np.abs(weights)))
    return weights, thresholds


def _fit(design: Design, lasso: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n_columns = len(lasso)
    n_rows = design.level_counts.sum()
    cumulative_probs = np.cumsum(design.level_counts)[:-1] / n_rows
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    # Thresholds after the first are parameterized as log increments, so they stay ordered.
    initial_params = np.concatenate(
        (np.zeros(n_columns), logits[:1], np.log(np.diff(logits)))
    )
    scale = 1 / np.sqrt(
        np.concatenate((design.column_counts, [n_rows] * len(logits))) + 100
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_increments = np.split(
            params * scale, [n_columns, n_columns + 1]
        )
        return weights, np.cumsum(
            np.concatenate((first_threshold, np.exp(log_increments)))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        (loss,), weight_grad, threshold_grad = np.split(
            design.sums(weights, thresholds), [1, n_columns + 1]
        )
        smooth_abs = np.hypot(weights, _SMOOTHING)
        weight_grad = weight_grad + lasso * weights / smooth_abs
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            ([1], np.diff(thresholds))
        )
        return (
            loss + lasso @ smooth_abs,
            np.concatenate((weight_grad, increment_grad)) * scale,
        )

    return unpack_params(_minimize(objective, initial_params / scale))


def negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients with respect to the scores and the thresholds."""
    bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
    log_p_above = _log_sigmoid(scores - bounds[levels])
    log_p_below = _log_sigmoid(bounds[levels + 1] - scores)
    # Use sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)) to avoid catastrophic cancellation.
    gap_factors = -np.expm1(-np.diff(bounds))[levels]
    loss = -(log_p_above + log_p_below + np.log(gap_factors)).sum()
    lower_grad = -np.expm1(log_p_above)
    upper_grad = -np.expm1(log_p_below)
    gap_grad = 1 / gap_factors - 1
    bound_grad = np.bincount(levels, lower_grad + gap_grad, len(bounds))
    bound_grad -= np.bincount(levels + 1, upper_grad + gap_grad, len(bounds))
    return loss, upper_grad - lower_grad, bound_grad[1:-1]


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)


def _minimize(
    objective: Callable,
    params: np.ndarray,
    max_iter: int = 400,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_inverse_hessian_times(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * abs(loss):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
