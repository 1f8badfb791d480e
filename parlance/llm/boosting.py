"""Histogram gradient-boosted trees for a yes-or-no label, in NumPy.

Features are cut into quantile bins once; every level of a tree is grown from
per-node histograms of gradients. A fitted model is three arrays (feature and
threshold per inner node, value per leaf), so scoring walks all rows of a
batch through one level of one tree at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; node ``i`` has children ``2i+1`` and ``2i+2``."""

    base: float
    feature: np.ndarray  # (trees, 2**depth - 1)
    threshold: np.ndarray  # same shape; a value above it goes right
    leaf: np.ndarray  # (trees, 2**depth)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margin = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
        rate: float = 0.15, penalty: float = 1.0, smallest_leaf: float = 1.0) -> Trees:
    """Fit to ``rows`` (n, features) and 0/1 ``labels``; without two classes the score is constant."""
    inner, width = 2 ** depth - 1, rows.shape[1]
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(rows, np.arange(1, bins) / bins, axis=0, method="lower").T
    binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)], axis=1)
    margin = np.full(len(rows), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            best = np.full(nodes, 1e-9)
            for f in range(width):
                key = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(key, x, nodes * bins).reshape(nodes, bins) for x in (gradient, weight))
                g_left, h_left = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                g_all, h_all = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = (g_left ** 2 / (h_left + penalty) + (g_all - g_left) ** 2 / (h_all - h_left + penalty)
                        - g_all ** 2 / (h_all + penalty))
                gain[(h_left < smallest_leaf) | (h_all - h_left < smallest_leaf)] = 0
                cut = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(nodes), cut] > best)
                best[better] = gain[better, cut[better]]
                feature[first + better], threshold[first + better] = f, cuts[f][cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        slot = node - inner
        leaf = rate * np.bincount(slot, gradient, inner + 1) / (np.bincount(slot, weight, inner + 1) + penalty)
        margin += leaf[slot]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Trees(base, np.array(features), np.array(thresholds), np.array(leaves))
