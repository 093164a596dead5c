"""Logistic regression in NumPy for dense or sparse features."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports matrix-vector products with ``@``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimize weighted log loss plus ``penalty / 2 * sum(coef**2)``.

    The intercept is only weakly regularized, just enough to keep it finite when all labels are the same.
    """
    penalties = np.append(np.full(features.shape[1], penalty), 0.01)
    transposed = features.transpose()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params[:-1] + params[-1]
        errors = sample_weights * (sigmoid(logits) - labels)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalties @ params**2 / 2
        )
        return loss, np.append(transposed @ errors, errors.sum()) + penalties * params

    solution = _minimize(loss_and_gradient, np.zeros(len(penalties)))
    return solution[:-1], float(solution[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta / (grad_delta @ grad_delta))
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - grad_delta @ vector / (step @ grad_delta)) * step
        )
    return vector
