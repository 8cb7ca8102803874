"""Gradient-boosted regression trees for two classes, in numpy, for small training sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: a feature and a threshold for each inner node, a value for each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - inner]
        return total


def train_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.2,
                n_bins: int = 32, smoothing: float = 1.0) -> BoostedTrees:
    """Fit trees one after another to the gradient of the log-loss; splits are sought at quantiles of each feature."""
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n_bins + 1)[1:-1])) for j in range(x.shape[1])]
    bins = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    odds, inner = np.full(len(y), start), 2 ** depth - 1
    features, thresholds = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    leaves = np.zeros((n_trees, inner + 1))
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve, at = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            g, h = slope[rows].sum(), curve[rows].sum()
            best = 1e-6
            for j, c in enumerate(cuts):
                left_g = np.cumsum(np.bincount(bins[rows, j], slope[rows], len(c) + 1))[:-1]
                left_h = np.cumsum(np.bincount(bins[rows, j], curve[rows], len(c) + 1))[:-1]
                gain = (left_g ** 2 / (left_h + smoothing) + (g - left_g) ** 2 / (h - left_h + smoothing)
                        - g ** 2 / (h + smoothing))
                if len(gain) and gain.max() > best:
                    best, k = gain.max(), int(gain.argmax())
                    features[t, node], thresholds[t, node] = j, c[k]
            at[rows] = 2 * node + 1 + (x[rows, features[t, node]] > thresholds[t, node])
        g, h = (np.bincount(at - inner, w, inner + 1) for w in (slope, curve))
        leaves[t] = rate * g / (h + smoothing)
        odds += leaves[t][at - inner]
    return BoostedTrees(features, thresholds, leaves, start)
