"""Gradient-boosted decision trees for small tables of numbers, as plain arrays that tasks can carry."""

from __future__ import annotations

import numpy as np

BINS = 16


class BoostedTrees:
    """Logistic boosting with complete trees of a fixed depth; ``splits`` holds (feature, threshold) per node."""

    def __init__(self, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], bias: float) -> None:
        self.trees, self.bias = trees, bias

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for feature, threshold, leaves in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(leaves)))):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            total += leaves[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit to 0/1 labels; each tree takes second-order steps on thresholds at quantiles."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1], method="lower")) for column in x.T]
    total, trees = np.full(len(y), bias), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        inner = 2**depth - 1
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            best = 1e-6
            g, h = slope[here], bend[here]
            for f, edges in enumerate(cuts if len(here) else []):
                right = x[here, f][:, None] > edges
                gr, hr = g @ right, h @ right
                gain = gr**2 / (hr + 1) + (g.sum() - gr) ** 2 / (h.sum() - hr + 1) - g.sum() ** 2 / (h.sum() + 1)
                if gain.max() > best:
                    best = gain.max()
                    feature[at], threshold[at] = f, edges[gain.argmax()]
            node[here] = 2 * at + 1 + (x[here, feature[at]] > threshold[at])
        leaf = node - inner
        up = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        trees.append((feature, threshold, rate * up))
        total += rate * up[leaf]
    return BoostedTrees(trees, bias)
