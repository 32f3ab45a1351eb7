"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored one tree per array row.

    Node ``i`` routes values above its threshold to node ``2i + 2`` and all others to ``2i + 1``.
    A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, vectorized over samples and trees at each level."""
        trees = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    ``penalty`` is the L2 regularization on leaf values, and ``min_gain`` is the minimum split gain.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    penalty: float = 2.0
    min_gain: float = 4.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train a forest by minimizing logistic loss. With no samples, it always predicts 0.5."""
        num_internal = 2**self.depth - 1
        forest = Forest(
            prior=float(
                np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.25))
            ),
            features=np.zeros((self.trees, num_internal), np.int64),
            thresholds=np.full((self.trees, num_internal), np.inf),
            leaves=np.zeros((self.trees, num_internal + 1)),
        )
        if not len(samples):
            return forest
        bin_edges = np.array([self._bin_edges(values) for values in samples.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
        )
        logits = np.full(len(samples), forest.prior)
        sample_indices = np.arange(len(samples))
        for tree in range(self.trees):
            probabilities = sigmoid(logits)
            neg_gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for num_nodes in 2 ** np.arange(self.depth):
                features, split_bins = self._best_splits(
                    binned, nodes, num_nodes, neg_gradients, hessians
                )
                forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
                forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    binned[features[nodes], sample_indices] > split_bins[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, weights, num_internal + 1)
                for weights in (neg_gradients, hessians)
            )
            forest.leaves[tree] = (
                self.learning_rate * grad_sum / (hess_sum + self.penalty)
            )
            logits += forest.leaves[tree, nodes]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges: half at quantiles, half evenly spaced to cover sparse ranges."""
        quantiles = np.linspace(0, 1, self.bins // 2 + 2)[1:-1]
        uniform_edges = np.linspace(
            values.min(), values.max(), self.bins - len(quantiles) + 1
        )[1:-1]
        return np.sort(
            np.concatenate([np.quantile(values, quantiles), uniform_edges, [np.inf]])
        )

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        neg_gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        histogram_indices = nodes * self.bins + binned

        def compute_left_sums(weights: np.ndarray) -> np.ndarray:
            histograms = np.array(
                [
                    np.bincount(indices, weights, num_nodes * self.bins)
                    for indices in histogram_indices
                ]
            )
            return (
                histograms.reshape(-1, num_nodes, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
            return grad_sum**2 / (hess_sum + self.penalty)

        left_grad = compute_left_sums(neg_gradients)
        left_hess = compute_left_sums(hessians)
        totals = left_grad[:, :, -1:], left_hess[:, :, -1:]
        gains = score_leaf(left_grad, left_hess) + score_leaf(
            totals[0] - left_grad, totals[1] - left_hess
        )
        features = gains.max(axis=2).argmax(axis=1)
        gains = (gains - score_leaf(*totals))[np.arange(num_nodes), features]
        # Splits within a gap in the data have equal gain; pick the midpoint to maximize the margin.
        split_bins = (
            gains.argmax(axis=1) + self.bins - 1 - gains[:, ::-1].argmax(axis=1)
        ) // 2
        meets_min_gain = gains[np.arange(num_nodes), split_bins] >= self.min_gain
        return features, np.where(meets_min_gain, split_bins, self.bins - 1)
