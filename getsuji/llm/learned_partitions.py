"""Partitions of a vector space learned from a k-NN graph, and the classifier that routes points to them.

The method is from Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search" (2020).
"""

import numpy as np

from getsuji.llm.arrays import run_indices
from getsuji.llm.learning import Adam, random_weights, softmax

_BLOCK_ROWS = 256
_MAX_IMBALANCE = 1.1
_PROPAGATION_PASSES = 30


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point and its `degree` nearest neighbours, in no particular order."""
    squared_norms = np.einsum("ij,ij->i", points, points)
    k = min(degree, len(points) - 1)
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.vstack(
        [
            np.argpartition(squared_norms - 2 * block @ points.T, k)[:, : k + 1].copy()
            for block in blocks
        ]
    )


def _bisect(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Split points into equal-sized partitions by recursive bisection along the first principal component."""
    if num_partitions == 1:
        return np.zeros(len(points), np.int64)
    centred = points - points.mean(axis=0)
    num_lower = num_partitions // 2
    order = np.argsort(
        centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
    )
    low, high = np.split(order, [len(points) * num_lower // num_partitions])
    labels = np.empty(len(points), np.int64)
    labels[low], labels[high] = _bisect(points[low], num_lower), num_lower + _bisect(
        points[high], num_partitions - num_lower
    )
    return labels


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, seed: int = 0
) -> np.ndarray:
    """Assign each node a partition so that few edges are cut and no partition exceeds the mean size by more than 10%.

    Uses label propagation from a balanced split: nodes move to the partition holding most of their neighbours while
    it has capacity, highest gains first.
    """
    labels = _bisect(points, num_partitions)
    nodes = np.arange(len(graph))
    rng = np.random.default_rng(seed)
    edges = np.stack([nodes.repeat(graph.shape[1]), graph.ravel()])
    sources, targets = np.hstack([edges, edges[::-1]])[
        :, np.tile(edges[0] != edges[1], 2)
    ]
    capacity = np.ceil(_MAX_IMBALANCE * len(graph) / num_partitions)
    for _ in range(_PROPAGATION_PASSES):
        votes = np.bincount(
            sources * num_partitions + labels[targets],
            minlength=len(graph) * num_partitions,
        ).reshape(-1, num_partitions)
        best_labels = votes.argmax(axis=1)
        gains = votes[nodes, best_labels] - votes[nodes, labels]
        # Move only a random half per pass; otherwise two neighbours could swap partitions indefinitely.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(graph)) < 0.5))
        candidates = candidates[
            np.lexsort((-gains[candidates], best_labels[candidates]))
        ]
        partition_idx, gain_rank = run_indices(
            np.bincount(best_labels[candidates], minlength=num_partitions)
        )
        candidates = candidates[
            np.bincount(labels, minlength=num_partitions)[partition_idx] + gain_rank
            < capacity
        ]
        labels[candidates] = best_labels[candidates]
    return labels


class Router:
    """A network with one hidden layer that predicts which partitions are likely to contain a point's neighbours."""

    def __init__(
        self,
        examples: np.ndarray,
        num_partitions: int,
        degree: int = 10,
        hidden: int = 128,
        steps: int = 800,
    ):
        self.parts = num_partitions
        self.centre = np.median(examples, axis=0)
        self.scale = np.median(np.abs(examples - self.centre).mean(axis=1)) or 1.0
        rng = np.random.default_rng(0)
        points = self._standardise(examples)
        self.weights = {
            "hidden": random_weights(
                rng, points.shape[1], hidden, spread=0.5 * points.shape[1] ** -0.5
            ),
            "hidden_bias": np.zeros(hidden, np.float32),
            "output": random_weights(rng, hidden, num_partitions, spread=0.01),
            "output_bias": np.zeros(num_partitions, np.float32),
        }
        graph = build_knn_graph(points, degree)
        neighbour_labels = partition_graph(points, graph, num_partitions)[graph]
        optimiser = Adam(self.weights)
        for step in range(steps):
            batch = rng.integers(len(points), size=_BLOCK_ROWS)
            features, logits = self._forward(points[batch])
            grad_logits = softmax(logits)
            np.subtract.at(
                grad_logits,
                (np.arange(_BLOCK_ROWS)[:, None], neighbour_labels[batch]),
                1 / graph.shape[1],
            )
            grad_hidden = grad_logits @ self.weights["output"].T * (features > 0)
            gradients = (
                points[batch].T @ grad_hidden,
                grad_hidden.sum(axis=0),
                features.T @ grad_logits,
                grad_logits.sum(axis=0),
            )
            optimiser.step(
                dict(zip(self.weights, gradients)), 0.005 * (1 - step / steps)
            )

    def _standardise(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) / self.scale).clip(-1e6, 1e6).astype(np.float32)

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(
            points @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return features, features @ self.weights["output"] + self.weights["output_bias"]

    def rank_partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -self._forward(self._standardise(vectors))[1], axis=1, kind="stable"
        ).astype(np.int32)
