"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.95


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    init_params: np.ndarray,
    steps: int,
    rate: float,
    floor: float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay to zero, clipping parameters to at least ``floor``."""
    params = init_params
    first_moment = np.zeros_like(init_params)
    second_moment = np.zeros_like(init_params)
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        first_moment = ADAM_BETA1 * first_moment + (1 - ADAM_BETA1) * grad
        second_moment = ADAM_BETA2 * second_moment + (1 - ADAM_BETA2) * grad**2
        direction = (
            first_moment
            / (1 - ADAM_BETA1**step)
            / (np.sqrt(second_moment / (1 - ADAM_BETA2**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - step / steps) * direction, floor)
    return params
