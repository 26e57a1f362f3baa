"""A convolutional classifier for byte windows: embeddings, filters of several widths, max pooling and softmax."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from getsuji.llm.learning import Adam, Weights, random_weights, softmax

_TRAINING_BATCH = 64
_PREDICTION_BATCH = 32


class ByteNetwork:
    """Byte-level CNN. Filters are zero-padded to the same width, so a single matrix multiplication applies them all."""

    def __init__(
        self,
        classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        dimensions: int = 8,
        seed: int = 0,
    ):
        self.random = np.random.default_rng(seed)
        self.reach = max(widths)
        self.mask = np.arange(self.reach).repeat(dimensions)[:, None] < np.repeat(
            widths, filters_per_width
        )
        fan_in, num_filters = self.mask.shape
        self.weights = {
            "embeddings": random_weights(self.random, 256, dimensions, spread=0.5),
            "filters": random_weights(
                self.random, fan_in, num_filters, spread=fan_in**-0.5
            )
            * self.mask,
            "filter_bias": np.zeros(num_filters, np.float32),
            "output": random_weights(self.random, num_filters, classes, spread=0.1),
            "output_bias": np.zeros(classes, np.float32),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte spans and the filter activations, both indexed by (position, window)."""
        spans = sliding_window_view(windows.T, self.reach, axis=0)
        inputs = (
            self.weights["embeddings"].take(spans, axis=0).reshape(-1, len(self.mask))
        )
        return spans, (inputs @ (self.weights["filters"] * self.mask)).reshape(
            *spans.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, softmax(
            features @ self.weights["output"] + self.weights["output_bias"]
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty(
            (len(windows), self.mask.shape[1]), self.weights["filters"].dtype
        )
        for start in range(0, len(windows), _PREDICTION_BATCH):
            batch = slice(start, start + _PREDICTION_BATCH)
            self._convolve(windows[batch])[1].max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        rows, (spans, activations) = np.arange(len(windows)), self._convolve(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)
        argmax_bytes = spans[activations.argmax(axis=0), rows[:, None]]
        argmax_inputs = self.weights["embeddings"][argmax_bytes]
        grad_inputs = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            argmax_bytes.size, -1
        )
        return {
            "embeddings": np.column_stack(
                [
                    np.bincount(argmax_bytes.ravel(), column, 256)
                    for column in grad_inputs.T
                ]
            ),
            "filters": np.einsum(
                "wfi,wf->if", argmax_inputs.reshape(*grad_pooled.shape, -1), grad_pooled
            )
            * self.mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on random mini-batches, decaying the learning rate linearly to zero."""
        optimiser = Adam(self.weights)
        for step in range(steps):
            batch = self.random.integers(len(windows), size=_TRAINING_BATCH)
            optimiser.step(
                self.gradients(windows[batch], labels[batch]),
                learning_rate * (1 - step / steps),
            )
