"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype(
    [
        ("feature", np.int64),
        ("low", float),
        ("high", float),
        ("split", float),
        ("length", float),
    ]
)


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of binary trees stored in heap order, one tree per row.

    Each node stores its split feature, that feature's range over its samples, and its path length
    contribution: 1 for a split, or the average path length of the remaining samples for a leaf.
    """

    nodes: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_points: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of up to ``tree_points`` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_points, len(points))
        max_depth = math.ceil(math.log2(max(sample_size, 1)))
        nodes = np.empty((trees, 2 ** (max_depth + 1)), _NODE_DTYPE)
        nodes[:] = (0, -np.inf, np.inf, np.inf, 0.0)
        for tree in nodes if sample_size else ():
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, samples = stack.pop()
                lows = samples.min(axis=0)
                highs = samples.max(axis=0)
                splittable_features = np.flatnonzero(lows < highs)
                if node >= 2 ** max_depth or not len(splittable_features):
                    tree["length"][node] = _average_path_length(len(samples))
                    continue
                feature = splittable_features[rng.integers(len(splittable_features))]
                low, high = lows[feature], highs[feature]
                threshold = min(rng.uniform(low, high), math.nextafter(high, low))
                tree[node] = (feature, low, high, threshold, 1.0)
                right_mask = samples[:, feature] > threshold
                stack += [
                    (2 * node, samples[~right_mask]),
                    (2 * node + 1, samples[right_mask]),
                ]
        return cls(nodes, _average_path_length(max(sample_size, 2)))

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, computed as ``2 ** (-mean path length / usual_length)``.

        If a point outside a node's range had been in the training sample, the split could have fallen
        in the gap and isolated it there. Path lengths are expected values under that probability, so
        a distant outlier scores higher than the most extreme training point.
        """
        n_trees, n_nodes = self.nodes.shape
        node_indices = np.ones((len(points), n_trees), np.int64)
        path_lengths = np.zeros(node_indices.shape)
        reach_probs = np.ones(node_indices.shape)
        for _ in range(n_nodes.bit_length() - 1):
            nodes = self.nodes.take(np.arange(n_trees) * n_nodes + node_indices)
            values = np.take_along_axis(points, nodes["feature"], axis=1)
            gaps = np.maximum(
                np.maximum(nodes["low"] - values, values - nodes["high"]), 0
            )
            path_lengths += reach_probs * nodes["length"]
            reach_probs /= 1 + gaps / (nodes["high"] - nodes["low"])
            node_indices = 2 * node_indices + (values > nodes["split"])
        return 2 ** (-path_lengths.mean(axis=1) / self.usual_length)


def _average_path_length(n_samples: int) -> float:
    """Return the mean depth at which random splits isolate one of ``n_samples`` points."""
    return (
        n_samples - 1.0
        if n_samples <= 2
        else 2
        * (math.log(n_samples - 1) + np.euler_gamma - (n_samples - 1) / n_samples)
    )
