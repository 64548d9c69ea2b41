"""Gradient descent for training small classifiers on bounded samples."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SMOOTHING = 0.9, 0.999


def minimise_with_adam(
    grad_fn: Callable[[Weights], Weights], initial: Weights, steps: int, rate: float
) -> Weights:
    """Optimize the weights with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = {name: value.copy() for name, value in initial.items()}
    first_moment = dict.fromkeys(initial, 0.0)
    second_moment = dict.fromkeys(initial, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - step / (steps + 1))
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, grad in grad_fn(weights).items():
            first_moment[name] = _MOMENTUM * first_moment[name] + (1 - _MOMENTUM) * grad
            second_moment[name] = (
                _SMOOTHING * second_moment[name] + (1 - _SMOOTHING) * grad**2
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
