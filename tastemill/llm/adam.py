"""Adam optimizer for the small models in this package."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def minimize(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    lasso: dict[str, float] | None = None,
) -> None:
    """Optimize ``weights`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly towards zero over the second half of training. ``lasso`` maps weight names to
    L1 penalties, applied by soft thresholding so that uninformative weights become exactly 0.
    """
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        learning_rate = rate * min(1, 2 * (steps + 1 - step) / steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            step_size = learning_rate / (
                np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            )
            weights[name] -= step_size * first_moments[name] / (1 - 0.9**step)
            if penalty := (lasso or {}).get(name):
                weights[name] -= np.clip(
                    weights[name], -step_size * penalty, step_size * penalty
                )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
