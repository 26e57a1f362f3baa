"""Check analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from getsuji.llm.learning import Weights


def assert_gradients(
    weights: Weights, loss_fn: Callable[[], float], gradient_fn: Callable[[], Weights]
) -> None:
    """Assert that each weight array's gradient matches the central difference of the loss along a random direction."""
    weights |= {name: values.astype(np.float64) for name, values in weights.items()}
    rng, epsilon = np.random.default_rng(0), 1e-6
    assert gradient_fn().keys() == weights.keys()
    for name, gradient in gradient_fn().items():
        direction = rng.normal(size=weights[name].shape)
        original = weights[name]
        losses = []
        for sign in (1, -1):
            weights[name] = original + sign * epsilon * direction
            losses.append(loss_fn())
        weights[name] = original
        assert (losses[0] - losses[1]) / (2 * epsilon) == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        ), name
