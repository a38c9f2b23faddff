"""Multinomial logistic regression on sampled examples, each a set of binary feature indices."""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

from fleetweave.llm.common.arrays import RaggedArray

_TOLERANCE = 1e-6
_MAX_STEPS = 1_000
_LBFGS_HISTORY_SIZE = 10


def fit_log_odds(
    features: RaggedArray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) log odds under a Gaussian prior with mean ``prior``.

    Like ``prior``, the result has one column per class, one row per feature and a final bias row.
    Each feature weight has prior variance 1. The bias accounts for the absence of every feature,
    so its variance is the sum of theirs.
    """
    n_examples = len(labels)
    feature_ids = features.values.astype(np.intp)
    example_ids = np.repeat(np.arange(n_examples), features.lengths)
    one_hot = np.eye(prior.shape[1])[labels]
    variance = np.ones_like(prior)
    variance[-1] = len(prior) - 1

    def scatter_add(
        values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(target, column[source], size) for column in values.T]
        )

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            scatter_add(weights, feature_ids, example_ids, n_examples) + weights[-1]
        )
        logits -= np.logaddexp.reduce(logits, axis=1, keepdims=True)
        errors = np.exp(logits) - one_hot
        deviation = weights - prior
        grad = np.vstack(
            [
                scatter_add(errors, example_ids, feature_ids, len(weights) - 1),
                errors.sum(axis=0),
            ]
        )
        return (
            _dot(deviation, deviation / variance) / 2 - _dot(logits, one_hot),
            grad + deviation / variance,
        )

    return _minimize_lbfgs(loss_and_grad, prior)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex ``objective``, which returns its loss and gradient, by L-BFGS."""
    loss, grad = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(grad, step):
            step = step / 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1.0):
            return params + step
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    warnings.warn(f"The classifier was still improving after {_MAX_STEPS} steps")
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``grad`` by the inverse Hessian estimated from ``history`` (two-loop recursion)."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, grad) / _dot(step, grad_diff))
        grad = grad - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        grad = grad * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        grad = grad + step * (
            alphas.pop() - _dot(grad_diff, grad) / _dot(step, grad_diff)
        )
    return grad


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return (a * b).sum()
