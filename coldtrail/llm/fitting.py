"""Shared model-fitting utilities: an L-BFGS minimiser and the logistic function."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_MAX_BACKTRACKING_STEPS = 30


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a smooth function by L-BFGS with backtracking. ``objective`` returns its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        direction = -_quasi_newton_step(gradient, history)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction /= 2
        else:
            return x
        if direction @ (delta_grad := new_gradient - gradient) > 1e-12:
            history.append((direction, delta_grad))
        improvement = value - new_value
        x = x + direction
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= (delta_x @ delta_grad) / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
