"""L-BFGS optimiser for the convex losses of small models fitted on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Run L-BFGS from the zero vector until a step's relative loss reduction is at most ``tolerance``."""
    params = np.zeros(n_params)
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = loss_and_gradient(params + step)
        while new_loss > loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            new_loss, new_gradient = loss_and_gradient(params + step)
        if not np.isfinite(new_loss):
            raise ArithmeticError("the loss is not a finite number")
        if loss - new_loss <= tolerance * max(abs(loss), 1):
            return params + step
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
