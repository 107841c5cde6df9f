"""Gradient-boosted trees for small training sets with integer features, plus score calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Exclusive upper bound on the integer feature values.
NUM_BINS = 64

_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """Perfect binary trees, one per array row, with 1-indexed nodes. Values above the split threshold go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit to binary ``labels`` with Newton steps on the logistic loss (Friedman, 2001) and histogram splits."""
        model = cls(
            np.zeros((trees, 2**depth), int),
            np.zeros((trees, 2**depth), int),
            np.zeros((trees, 2**depth)),
        )
        margins = np.zeros(len(samples))
        sample_idx = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves
        ):
            probabilities = sigmoid(margins)
            node = np.ones(len(samples), int)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            for level in range(depth):
                level_nodes = slice(2**level, 2 ** (level + 1))
                features[level_nodes], thresholds[level_nodes] = _find_best_splits(
                    samples, node - 2**level, 2**level, residuals, hessians
                )
                node = 2 * node + (
                    samples[sample_idx, features[node]] > thresholds[node]
                )
            leaf = node - 2**depth
            leaves[:] = (
                learning_rate
                * np.bincount(leaf, residuals, 2**depth)
                / (np.bincount(leaf, hessians, 2**depth) + _L2_REGULARIZATION)
            )
            margins += leaves[leaf]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's raw margin: the sum of its leaf values across all trees."""
        tree_idx = np.arange(len(self.leaves))
        leaf_count = self.leaves.shape[1]
        node = np.ones((len(samples), len(tree_idx)), int)
        for _ in range(leaf_count.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(samples, self.features[tree_idx, node], axis=1)
                > self.cuts[tree_idx, node]
            )
        return self.leaves[tree_idx, node - leaf_count].sum(axis=1)


def _find_best_splits(
    samples: np.ndarray,
    node: np.ndarray,
    node_count: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in one tree level."""
    bin_indices = [node * NUM_BINS + column for column in samples.T]

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, values, node_count * NUM_BINS).reshape(
                node_count, NUM_BINS
            )
            for bins in bin_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    cum_residuals = build_cumulative_histograms(residuals)
    cum_hessians = build_cumulative_histograms(hessians)
    left_gain = cum_residuals**2 / (cum_hessians + _L2_REGULARIZATION)
    right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + _L2_REGULARIZATION
    )
    return np.divmod(
        (left_gain + right_gain).reshape(node_count, -1).argmax(axis=1), NUM_BINS
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out ``margins`` to calibrated log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return coefficients


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision`` on held-out data."""
    thresholds = np.linspace(0.5, 1, 101)
    predicted_positive = probabilities >= thresholds[:, None]
    meets_precision = (predicted_positive & labels.astype(bool)).sum(
        axis=1
    ) >= min_precision * predicted_positive.sum(axis=1)
    return (
        float(thresholds[meets_precision.argmax()]) if meets_precision.any() else np.inf
    )
