"""Learn a partitioning of the vector space from a sample (Dong, Indyk, Razenshteyn, Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A classifier is
then trained to predict the partitions of a vector's neighbours, which extends the partitioning to
all vectors and ranks the partitions to probe for a query.
"""

import math
from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
# Maximum relative deviation of a partition's size from the mean.
MAX_IMBALANCE = 0.1
_GRAPH_BLOCK_SIZE = 256
_REFINEMENT_PASSES = 20
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def parts(self) -> int:
        return len(self.bias)

    def route(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the top `probes` partitions for each vector, by descending probability."""
        logits = vectors @ self.weights + self.bias
        if probes == 1:
            return logits.argmax(axis=1)[:, None]
        return np.argsort(-logits, axis=1, kind="stable")[:, :probes]


def train_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Partition the k-NN graph of the sampled unit vectors and train a router on the result."""
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    sample = sample.astype(np.float32)
    graph = build_knn_graph(sample)
    labels = partition_graph(sample, graph, num_partitions)
    neighbourhood_labels = np.column_stack([labels, labels[graph]])
    nodes = np.repeat(np.arange(len(sample)), neighbourhood_labels.shape[1])
    votes = _count_votes(
        nodes, neighbourhood_labels.ravel(), len(sample), num_partitions
    )
    return _fit_softmax_regression(
        sample, (votes / neighbourhood_labels.shape[1]).astype(np.float32)
    )


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, excluding itself."""
    k = min(GRAPH_NEIGHBOURS, len(sample) - 1)
    graph = np.empty((len(sample), k), np.int64)
    for start in range(0, len(sample), _GRAPH_BLOCK_SIZE):
        distances = -sample[start : start + _GRAPH_BLOCK_SIZE] @ sample.T
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + _GRAPH_BLOCK_SIZE] = np.argpartition(distances, k - 1)[
            :, :k
        ]
    return graph


def partition_graph(
    sample: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign nodes to partitions by recursive bisection, then size-constrained label propagation.

    In each pass, a random half of the nodes may move to the partition most common among their
    neighbours. Moves are applied by descending gain, provided both partitions stay within
    `MAX_IMBALANCE`.
    """
    num_nodes = len(sample)
    labels = _bisect_recursively(sample, num_partitions)
    min_size = math.floor((1 - MAX_IMBALANCE) * num_nodes / num_partitions)
    max_size = math.ceil((1 + MAX_IMBALANCE) * num_nodes / num_partitions)
    nodes = np.arange(num_nodes)
    rng = np.random.default_rng(0)
    sources = np.repeat(nodes, graph.shape[1])
    targets = graph.ravel()
    sources, targets = np.concatenate([sources, targets]), np.concatenate(
        [targets, sources]
    )
    sizes = np.bincount(labels, minlength=num_partitions)
    for _ in range(_REFINEMENT_PASSES):
        votes = _count_votes(sources, labels[targets], num_nodes, num_partitions)
        best_labels = votes.argmax(axis=1)
        gains = (votes[nodes, best_labels] - votes[nodes, labels]) * rng.integers(
            2, size=num_nodes
        )
        for node in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]:
            if sizes[best_labels[node]] < max_size and sizes[labels[node]] > min_size:
                sizes[labels[node]] -= 1
                sizes[best_labels[node]] += 1
                labels[node] = best_labels[node]
    return labels


def _count_votes(
    nodes: np.ndarray, labels: np.ndarray, num_nodes: int, num_labels: int
) -> np.ndarray:
    return np.bincount(
        nodes * num_labels + labels, minlength=num_nodes * num_labels
    ).reshape(num_nodes, num_labels)


def _bisect_recursively(vectors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Recursively split vectors along their first principal component into equal-size partitions."""
    labels = np.zeros(len(vectors), np.int64)
    if num_partitions > 1:
        centred = vectors - vectors.mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        order = np.argsort(centred @ principal_axis, kind="stable")
        num_left_partitions = num_partitions // 2
        left, right = np.split(
            order, [len(order) * num_left_partitions // num_partitions]
        )
        labels[left] = _bisect_recursively(vectors[left], num_left_partitions)
        labels[right] = num_left_partitions + _bisect_recursively(
            vectors[right], num_partitions - num_left_partitions
        )
    return labels


def _fit_softmax_regression(sample: np.ndarray, targets: np.ndarray) -> Router:
    """Fit a softmax regression to the target probabilities, using Adam on standardised vectors."""
    mean = sample.mean(axis=0)
    scale = max(float((sample - mean).std()), 1e-6)
    inputs = np.column_stack(
        [(sample - mean) / scale, np.ones(len(sample), np.float32)]
    )
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(sample)
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / gradient_rms
    coefficients = weights[:-1].astype(float) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
