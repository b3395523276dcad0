"""Shared model training utilities: bounded sampling of labelled rows and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

LBFGS_HISTORY_SIZE = 12
SUFFICIENT_DECREASE = 1e-4

History = deque[tuple[np.ndarray, np.ndarray]]


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows uniformly by a hash of `key`, independent of row order and partitioning."""
    return df.orderBy(xxhash64(key), key).limit(max_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS, starting from zero. `loss_fn` returns the loss and its gradient.

    `hessian_diag` is a rough estimate of the Hessian diagonal, used as a preconditioner: it speeds up convergence but
    doesn't change the minimum. There is no iteration limit. Stops when the gradient norm falls to `tolerance` times its
    initial value, or when no step reduces the loss at double precision.
    """
    params = np.zeros(len(hessian_diag))
    loss, gradient = loss_fn(params)
    convergence_threshold = tolerance**2 * (gradient @ (gradient / hessian_diag))
    history: History = deque(maxlen=LBFGS_HISTORY_SIZE)
    while gradient @ (gradient / hessian_diag) > convergence_threshold:
        step = -_apply_inverse_hessian(gradient, hessian_diag, history)
        new_loss, new_gradient = loss_fn(params + step)
        while not new_loss <= loss + SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            new_loss, new_gradient = loss_fn(params + step)
        if new_loss >= loss:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: History
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / hessian_diag / np.linalg.norm(gradient / hessian_diag)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (
        step @ grad_delta / (grad_delta @ (grad_delta / hessian_diag)) / hessian_diag
    )
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
