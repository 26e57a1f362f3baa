"""A single-layer causal self-attention language model over subword ids, with manual backpropagation.

A softmax over the whole vocabulary would cost a hundred times as much as the rest of the network, so the model uses a
class-factored softmax (Goodman, 2001): the network predicts the next token's class, and corpus counts give the token's
probability within that class.
"""

from dataclasses import dataclass

import numpy as np

from getsuji.llm.arrays import (
    extract_windows,
    lengths_to_offsets,
    run_sums,
    run_indices,
)
from getsuji.llm.learning import Adam, Weights, random_weights

_CLUSTERING_PASSES = 20
_SCORE_BOUND = 30


@dataclass(frozen=True)
class AttentionConfig:
    """Model hyperparameters. Each window has `overlap` context-only tokens followed by `stride` scored tokens."""

    stride: int = 12
    overlap: int = 4
    dimensions: int = 8
    hidden: int = 16
    classes: int = 32
    own_embeddings: int = 2048
    batch_windows: int = 192


def cluster_tokens(context_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign each token a class by cross-entropy k-means on its context counts, seeded with the most frequent tokens."""
    seed_tokens = np.argsort(-context_counts.sum(axis=1), kind="stable")[:num_classes]
    totals = context_counts[seed_tokens]
    for _ in range(_CLUSTERING_PASSES):
        log_centroids = np.log(totals + 0.5) - np.log(
            (totals + 0.5).sum(axis=1, keepdims=True)
        )
        labels = (context_counts @ log_centroids.T.astype(context_counts.dtype)).argmax(
            axis=1
        )
        labels[seed_tokens] = np.arange(num_classes)
        totals = np.column_stack(
            [np.bincount(labels, column, num_classes) for column in context_counts.T]
        )
    return labels


class AttentionModel:
    """Causal self-attention language model with a class-factored output layer.

    `context_counts` counts each token by the category of the preceding token. The last token id is the boundary token,
    which marks both the start and the end of a text.
    """

    def __init__(
        self, context_counts: np.ndarray, config: AttentionConfig, seed: int = 0
    ):
        self.shape = config
        self.boundary = len(context_counts) - 1
        counts = context_counts.sum(axis=1, dtype=np.float64)
        # Good-Turing smoothing: unseen tokens together get about the same probability mass as tokens seen once.
        counts += (np.count_nonzero(counts == 1) + 1) / len(counts)
        self.class_of = cluster_tokens(context_counts, config.classes)
        class_counts = np.bincount(self.class_of, counts)
        self.log_share = np.log(counts / class_counts[self.class_of])

        # Rare tokens share the embedding of their class.
        frequent_tokens = np.argsort(-counts, kind="stable")[: config.own_embeddings]
        self.row_of = self.class_of.copy()
        self.row_of[frequent_tokens] = config.classes + np.arange(len(frequent_tokens))

        width = config.overlap + config.stride
        dim = config.dimensions
        rng = np.random.default_rng(seed)
        distances = np.arange(config.overlap, width)[:, None] - np.arange(width)
        self.distances = np.maximum(distances, 0)
        self.is_visible = distances >= 0
        self.weights = {
            "embeddings": random_weights(
                rng, config.classes + len(frequent_tokens), dim, spread=0.3
            ),
            "query_key": random_weights(rng, dim, dim, spread=0.5 / dim),
            "distance_bias": -np.log1p(np.arange(width, dtype=np.float32)),
            "own": random_weights(rng, config.hidden, dim, spread=dim**-0.5),
            "value": random_weights(rng, config.hidden, dim, spread=dim**-0.5),
            "hidden_bias": np.zeros((config.hidden, 1), np.float32),
            "output": random_weights(rng, config.classes, config.hidden, spread=0.05),
            "output_bias": np.log(class_counts / counts.sum()).astype(np.float32)[
                :, None
            ],
        }

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into overlapping windows so that every token and end-of-text marker is a target exactly once.

        Returns the window tokens, a target mask over each window's last `stride` tokens, and per-text window offsets.
        """
        context_len = self.shape.overlap + 1
        stride = self.shape.stride
        target_counts = np.diff(offsets) + 1
        padded = np.insert(ids, offsets.repeat(context_len), self.boundary)
        window_counts = -(-target_counts // stride)
        text_idx, window_idx = run_indices(window_counts)
        starts = offsets[text_idx] + context_len * text_idx + stride * window_idx
        remaining = target_counts[text_idx] - stride * window_idx
        tokens = extract_windows(
            padded,
            starts,
            starts + context_len + remaining,
            context_len + stride,
            self.boundary,
        )
        return (
            tokens,
            np.arange(stride) < remaining[:, None],
            lengths_to_offsets(window_counts),
        )

    def _forward(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the activations of every layer. Dense layers use one column per target, which numpy reduces fastest."""
        weights, dim = self.weights, self.shape.dimensions
        embedding_idx = self.row_of.take(tokens[:, :-1])
        inputs = weights["embeddings"].take(embedding_idx, axis=0)
        current = inputs[:, self.shape.overlap :].reshape(-1, dim)
        queries = (current @ weights["query_key"]).reshape(len(tokens), -1, dim)

        attention = queries @ np.ascontiguousarray(inputs.transpose(0, 2, 1))
        np.exp(attention.clip(-_SCORE_BOUND, _SCORE_BOUND, attention), attention)
        attention *= np.exp(weights["distance_bias"])[self.distances] * self.is_visible
        attention /= np.einsum("wts->wt", attention)[:, :, None]
        attended = (attention @ inputs).reshape(-1, dim)

        hidden = weights["own"] @ current.T
        hidden += weights["value"] @ attended.T
        hidden += weights["hidden_bias"]
        np.tanh(hidden, hidden)
        probs = weights["output"] @ hidden
        probs += weights["output_bias"]
        np.exp(probs.clip(-_SCORE_BOUND, _SCORE_BOUND, probs), probs)
        probs *= 1 / probs.sum(axis=0)
        return (
            embedding_idx,
            inputs,
            current,
            queries,
            attention,
            attended,
            hidden,
            probs,
        )

    def token_log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of each window's last `stride` tokens."""
        targets = tokens[:, -self.shape.stride :].ravel()
        class_probs = self._forward(tokens)[-1][
            self.class_of.take(targets), np.arange(len(targets))
        ]
        return (np.log(class_probs) + self.log_share.take(targets)).reshape(
            len(tokens), -1
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text marker."""
        tokens, is_target, window_offsets = self.windows(ids, offsets)
        window_log_probs = np.empty(len(tokens))
        for start in range(0, len(tokens), self.shape.batch_windows):
            batch = slice(start, start + self.shape.batch_windows)
            window_log_probs[batch] = np.einsum(
                "wt,wt->w",
                self.token_log_probabilities(tokens[batch]),
                is_target[batch],
            )
        return run_sums(window_log_probs, window_offsets) / np.log(10)

    def gradients(self, tokens: np.ndarray, is_target: np.ndarray) -> Weights:
        """Compute the gradients of the cross-entropy loss summed over the targets."""
        weights, dim = self.weights, self.shape.dimensions
        (
            embedding_idx,
            inputs,
            current,
            queries,
            attention,
            attended,
            hidden,
            grad_logits,
        ) = self._forward(tokens)
        grad_logits[
            self.class_of.take(tokens[:, -self.shape.stride :].ravel()),
            np.arange(is_target.size),
        ] -= 1
        grad_logits *= is_target.ravel().astype(grad_logits.dtype)
        grad_hidden = weights["output"].T @ grad_logits
        grad_hidden *= 1 - hidden * hidden

        grad_attended = (grad_hidden.T @ weights["value"]).reshape(queries.shape)
        grad_scores = grad_attended @ np.ascontiguousarray(inputs.transpose(0, 2, 1))
        grad_scores -= np.einsum("wts,wts->wt", grad_scores, attention)[:, :, None]
        grad_scores *= attention
        grad_queries = (grad_scores @ inputs).reshape(-1, dim)
        grad_inputs = (
            attention.transpose(0, 2, 1) @ grad_attended
            + grad_scores.transpose(0, 2, 1) @ queries
        )
        grad_current = (
            grad_hidden.T @ weights["own"] + grad_queries @ weights["query_key"].T
        )
        grad_inputs[:, self.shape.overlap :] += grad_current.reshape(queries.shape)

        grad_embeddings = np.zeros_like(weights["embeddings"])
        np.add.at(
            grad_embeddings.ravel(),
            (embedding_idx.reshape(-1, 1) * dim + np.arange(dim)).ravel(),
            grad_inputs.ravel(),
        )
        return {
            "embeddings": grad_embeddings,
            "query_key": current.T @ grad_queries,
            "distance_bias": np.bincount(
                self.distances.ravel(), grad_scores.sum(axis=0).ravel()
            ),
            "own": grad_hidden @ current,
            "value": grad_hidden @ attended,
            "hidden_bias": grad_hidden.sum(axis=1, keepdims=True),
            "output": grad_logits @ hidden.T,
            "output_bias": grad_logits.sum(axis=1, keepdims=True),
        }

    def fit(self, ids: np.ndarray, offsets: np.ndarray, learning_rate: float) -> None:
        """Train for one epoch over shuffled windows, decaying the learning rate linearly to 10% of its initial value."""
        tokens, is_target, _ = self.windows(ids, offsets)
        order = np.random.default_rng(len(ids)).permutation(len(tokens))
        optimiser = Adam(self.weights)
        for start in range(0, len(order), self.shape.batch_windows):
            batch = order[start : start + self.shape.batch_windows]
            optimiser.step(
                self.gradients(tokens[batch], is_target[batch]),
                learning_rate * (1 - 0.9 * start / len(order)),
            )
