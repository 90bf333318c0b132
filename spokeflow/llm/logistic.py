"""Logistic regression on a bounded sample of sparse examples."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_MAX_STEPS = 150
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5
_BIAS_PENALTY = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    feature_scales: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    multipliers: Sequence[np.ndarray | float] = (1.0,),
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise log loss plus ``l2_penalty / 2`` times the squared weights.

    Sparse entry ``i`` gives example ``example_ids[i]`` the feature ``feature_ids[i]``, with its value taken from
    ``feature_scales``. Each of the ``multipliers`` rescales the entries and has its own weight vector. The
    weight vectors are returned concatenated in that order.
    """
    n_positive = labels.sum()
    prior = np.log((n_positive + 0.5) / (len(labels) - n_positive + 1))
    penalties = np.append(
        np.full(len(multipliers) * len(feature_scales), l2_penalty), _BIAS_PENALTY
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        contributions = (
            (weights * feature_scales)[feature_ids] * multiplier
            for weights, multiplier in zip(
                np.split(params[:-1], len(multipliers)), multipliers
            )
        )
        log_odds = (
            prior
            + params[-1]
            + np.bincount(example_ids, sum(contributions), len(labels))
        )
        residuals = sigmoid(log_odds) - labels
        loss = (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + np.sum(penalties * params**2) / 2
        )
        weight_gradients = [
            feature_scales
            * np.bincount(
                feature_ids, residuals[example_ids] * multiplier, len(feature_scales)
            )
            for multiplier in multipliers
        ]
        return loss, np.append(weight_gradients, residuals.sum()) + penalties * params

    fitted_params = _minimise_lbfgs(loss_and_gradient, np.zeros(len(penalties)))
    return fitted_params[:-1], float(prior + fitted_params[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_delta @ vector / (step @ grad_delta)) * step
    return vector
