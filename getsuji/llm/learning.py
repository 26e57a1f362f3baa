"""Shared utilities for the small NumPy networks: weight initialisation, softmax and the Adam optimiser."""

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, *shape: int, spread: float) -> np.ndarray:
    """Sample float32 weights from a zero-mean normal distribution with standard deviation `spread`."""
    return rng.normal(0, spread, shape).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected gradient update to the weights."""
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
