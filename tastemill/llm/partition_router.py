"""Learn a vector space partitioning from a bounded sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with few edges between them. A small neural
network is then trained to predict which partitions contain a vector's neighbors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 16
GRAPH_ROWS_PER_STEP = 256
SMOOTHING_STEPS = 30
REFINEMENT_STEPS = 10
HIDDEN_UNITS = 128
TRAINING_STEPS = 600
TRAINING_BATCH_SIZE = 512
LEARNING_RATE = 0.01
HIDDEN_WEIGHT_DECAY = 1.0


@dataclass(frozen=True)
class Router:
    """A softmax classifier over normalized vectors, with one hidden layer and a linear skip connection."""

    direct: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @property
    def partitions(self) -> int:
        return self.direct.shape[1]

    @property
    def dimension(self) -> int:
        return len(self.direct) - 1

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int) -> Router:
        """Train with Adam, using the partition distribution of each vector and its neighbors as soft labels."""
        rng = np.random.default_rng(seed)
        features = _build_features(sample)
        graph = build_knn_graph(features[:, :-1], GRAPH_DEGREE)
        labels = (
            _count_neighbors_by_partition(
                partition_graph(graph, num_partitions, rng)[graph], num_partitions
            )
            / graph.shape[1]
        )
        labels = labels.astype(np.float32)
        input_dim = features.shape[1]
        hidden = rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_UNITS)).astype(
            np.float32
        )
        weights = (
            np.zeros((input_dim, num_partitions), np.float32),
            hidden,
            np.zeros((HIDDEN_UNITS, num_partitions), np.float32),
        )

        router = cls(*weights)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(TRAINING_STEPS):
            batch_idx = rng.integers(len(features), size=TRAINING_BATCH_SIZE)
            learning_rate = LEARNING_RATE * (1 - step / TRAINING_STEPS)
            gradients = router._gradients(features[batch_idx], labels[batch_idx])
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            router.output[:] *= 1 - learning_rate * HIDDEN_WEIGHT_DECAY
        return router

    def route(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` partitions for each non-zero vector, most probable first."""
        logits, _ = self._logits(_build_features(vectors))
        return np.argsort(-logits, axis=1, kind="stable")[:, :num_probes]

    def _logits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(features @ self.hidden, 0)
        return features @ self.direct + activations @ self.output, activations

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight matrix."""
        logits, activations = self._logits(features)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - labels) / len(
            features
        )
        return (
            features.T @ error,
            features.T @ (error @ self.output.T * (activations > 0)),
            activations.T @ error,
        )


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's top ``degree`` neighbors by inner product, or all if there are fewer."""
    degree = min(degree, len(vectors))
    blocks = (
        vectors[start : start + GRAPH_ROWS_PER_STEP]
        for start in range(0, len(vectors), GRAPH_ROWS_PER_STEP)
    )
    return np.vstack(
        [
            np.argpartition(block @ vectors.T, -degree, axis=1)[:, -degree:].copy()
            for block in blocks
        ]
    )


def partition_graph(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition, with partition sizes differing by at most one.

    Uses recursive spectral bisection: random values are smoothed along the edges within each partition, which
    is then sorted by value and split. A refinement phase swaps nodes that have more neighbors in other partitions.
    """
    nodes = np.arange(len(graph))
    assignments = np.zeros(len(graph), np.int64)
    stride = 1 << (num_partitions - 1).bit_length()
    while stride > 1:
        local_neighbors = np.where(
            assignments[graph] == assignments[:, None], graph, nodes[:, None]
        )
        values = rng.normal(size=len(graph))
        for _ in range(SMOOTHING_STEPS):
            values = (values + values[local_neighbors].sum(axis=1)) / (
                1 + graph.shape[1]
            )
        stride //= 2
        assignments[np.lexsort((values, assignments))] = (
            nodes * num_partitions // len(graph) // stride * stride
        )
    for _ in range(REFINEMENT_STEPS):
        affinity = _count_neighbors_by_partition(
            assignments[graph], num_partitions
        ) + rng.random((len(graph), num_partitions))
        assignments = _assign_with_capacity(
            affinity, np.bincount(assignments, minlength=num_partitions)
        )
    return assignments


def _assign_with_capacity(affinity: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign nodes to their preferred non-full partition, accepting by descending affinity up to capacity."""
    assignments = np.empty(len(affinity), np.int64)
    unassigned = np.arange(len(affinity))
    while len(unassigned):
        preferred = np.where(capacity > 0, affinity[unassigned], -1).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        assignments[unassigned[accepted]] = preferred[accepted]
        capacity = capacity - np.bincount(preferred[accepted], minlength=len(capacity))
        unassigned = unassigned[~accepted]
    return assignments


def _count_neighbors_by_partition(
    neighbor_partitions: np.ndarray, num_partitions: int
) -> np.ndarray:
    flat_idx = (
        np.arange(len(neighbor_partitions))[:, None] * num_partitions
        + neighbor_partitions
    )
    return np.bincount(
        flat_idx.ravel(), minlength=len(flat_idx) * num_partitions
    ).reshape(-1, num_partitions)


def _build_features(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit RMS and append a constant bias feature."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    scaled /= np.sqrt(np.mean(scaled**2, axis=1, keepdims=True))
    return np.column_stack([scaled, np.ones(len(scaled))]).astype(np.float32)
