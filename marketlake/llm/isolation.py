"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(num_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Full binary trees stored one per row, where node ``n`` has children ``2n`` and ``2n + 1``.

    An unsplit node has an infinite threshold in ``cuts`` and routes all points to its left child.
    ``paths`` holds each leaf's path length, normalized by the expected path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        num_trees: int,
        max_samples: int,
        seed: int,
        margin: float = 0.0,
    ) -> IsolationForest:
        """Fit each tree on ``max_samples`` random rows of ``points``, or all if there are fewer.

        A split threshold may fall up to ``margin`` outside its node's value range. Points further
        out are then isolated earlier, even along a feature that was constant in the sample.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        num_leaves = 2 ** math.ceil(math.log2(max(sample_size, 2)))
        features = np.zeros((num_trees, num_leaves), int)
        thresholds = np.full((num_trees, num_leaves), np.inf)
        path_lengths = np.ones((num_trees, num_leaves))

        def split_node(
            tree: int, node: int, samples: np.ndarray, num_splits: int
        ) -> None:
            if node >= num_leaves:
                length = num_splits + expected_path_length(len(samples))
                path_lengths[tree, node - num_leaves] = length / expected_path_length(
                    sample_size
                )
                return
            feature_ranges = np.ptp(samples, axis=0) + margin if len(samples) > 1 else 0
            if not np.any(feature_ranges):
                split_node(tree, 2 * node, samples, num_splits)
                return
            feature = features[tree, node] = rng.choice(np.flatnonzero(feature_ranges))
            values = samples[:, feature]
            thresholds[tree, node] = rng.uniform(
                values.min() - margin, values.max() + margin
            )
            right_mask = values > thresholds[tree, node]
            split_node(tree, 2 * node, samples[~right_mask], num_splits + 1)
            split_node(tree, 2 * node + 1, samples[right_mask], num_splits + 1)

        for tree in range(num_trees if sample_size > 1 else 0):
            split_node(
                tree, 1, points[rng.choice(len(points), sample_size, replace=False)], 0
            )
        return cls(features, thresholds, path_lengths)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Score each row as ``2 ** -mean path``: near 1 for anomalies, 0.5 or less for inliers."""
        num_trees, num_leaves = self.paths.shape
        tree = np.arange(num_trees)[:, None]
        row = np.arange(len(points))
        node = np.ones((num_trees, len(points)), int)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                points[row, self.features[tree, node]] > self.cuts[tree, node]
            )
        # Sum one tree at a time so that a row's score does not depend on the batch size.
        return 2 ** -(sum(self.paths[tree, node - num_leaves]) / num_trees)
