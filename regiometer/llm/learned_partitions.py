"""Learn a partition of vector space from a sample's nearest-neighbour graph (Dong et al., 2020)."""

from dataclasses import dataclass

import numpy as np

# Maximum ratio of a partition's size to the average partition size.
MAX_IMBALANCE = 1.05

_REFINEMENT_ITERATIONS = 20
_HIDDEN_UNITS = 128
_STEPS = 1000
_BATCH = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A one-hidden-layer classifier that predicts which partitions hold a vector's neighbours."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        return len(self.hidden)

    def activations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden-layer activations and the logits for unit-length vectors."""
        hidden = np.maximum(vectors @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self.activations(normalize_vectors(vectors))[1], axis=1, kind="stable"
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length; a query's nearest neighbours depend only on its direction."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def partition_graph(
    vectors: np.ndarray, edges: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign each node to a partition, keeping sizes balanced and the edge cut small.

    Uses size-constrained label propagation. Similarity to each partition's centroid is added to
    the neighbour votes, which breaks ties and seeds the first iteration.
    """
    unit_vectors = normalize_vectors(vectors)
    rng = np.random.default_rng(0)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    capacity = int(np.ceil(MAX_IMBALANCE * len(unit_vectors) / n_partitions))
    centroids = unit_vectors[rng.choice(len(unit_vectors), n_partitions, replace=False)]
    votes = np.zeros((len(unit_vectors), n_partitions), np.float32)
    for _ in range(_REFINEMENT_ITERATIONS):
        labels = _assign_with_capacity(capacity, votes + unit_vectors @ centroids.T)
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, labels, unit_vectors)
        centroids = normalize_vectors(centroids)
        votes = (votes + _row_distributions(source, labels[target], votes.shape)) / 2
    return labels


def fit_router(
    vectors: np.ndarray, edges: np.ndarray, labels: np.ndarray, n_partitions: int
) -> Router:
    """Train with Adam to predict the distribution of a node and its neighbours over partitions."""
    unit_vectors = normalize_vectors(vectors)
    rng = np.random.default_rng(0)
    nodes = np.arange(len(unit_vectors))
    source, target = np.concatenate([edges, np.stack([nodes, nodes], axis=1)]).T
    soft_labels = _row_distributions(
        source, labels[target], (len(unit_vectors), n_partitions)
    )
    weights = [
        rng.normal(size=(unit_vectors.shape[1], _HIDDEN_UNITS)).astype(np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, n_partitions), np.float32),
        np.zeros(n_partitions, np.float32),
    ]
    router = Router(*weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(_STEPS):
        batch = rng.integers(len(unit_vectors), size=_BATCH)
        hidden, logits = router.activations(unit_vectors[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels[batch]
        hidden_error = error @ router.output.T * (hidden > 0)
        grads = [
            unit_vectors[batch].T @ hidden_error,
            hidden_error.sum(0),
            hidden.T @ error,
            error.sum(0),
        ]
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return router


def _row_distributions(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count the (row, column) pairs and normalize each row to a distribution over the columns."""
    counts = np.zeros(shape, np.float32)
    np.add.at(counts.reshape(-1), rows * shape[1] + columns, np.float32(1))
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _assign_with_capacity(capacity: int, scores: np.ndarray) -> np.ndarray:
    """Assign each node to its best-scoring partition with free capacity, highest scores first."""
    labels = np.full(len(scores), -1)
    free_slots = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        choice = np.where(free_slots > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, choice], choice))
        unassigned = unassigned[order]
        choice = choice[order]
        accepted = (
            np.arange(len(choice)) - np.searchsorted(choice, choice)
            < free_slots[choice]
        )
        labels[unassigned[accepted]] = choice[accepted]
        free_slots -= np.bincount(choice[accepted], minlength=len(free_slots))
    return labels
