"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth.

    Row ``t`` of ``feature`` and ``threshold`` holds the inner nodes of tree
    ``t``; the children of node ``i`` are ``2i + 1`` (value at most the
    threshold) and ``2i + 2``. ``leaf`` holds the values of the last level.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each row: all rows go down all trees at once, a level at a time."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return sigmoid(self.base + self.leaf[tree, node - inner].sum(axis=1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    ridge: float = 5.0,
) -> Trees:
    """Boost ``trees`` trees on the logistic loss.

    Each feature is cut into at most ``bins`` quantile bins once; gradients are
    then summed by node and bin, and the best bin border splits the node.
    Without rows, or with one class only, the model gives that class's share,
    or one half.
    """
    inner, count = (1 << depth) - 1, rows.shape[1]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(labels)) < 2:
        return Trees(base, feature, threshold, leaf)

    borders = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(count)]
    binned = np.stack([np.searchsorted(borders[f], rows[:, f]) for f in range(count)])
    margin = np.full(len(rows), base)
    for t in range(trees):
        chance = sigmoid(margin)
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            for f in range(count):
                cell = (node - first) * bins + binned[f]
                g, h = (
                    np.bincount(cell, weight, width * bins).reshape(width, bins).cumsum(axis=1)
                    for weight in (slope, curve)
                )
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(borders[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                feature[t, first + better] = f
                threshold[t, first + better] = borders[f][at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        node -= inner
        g, h = (np.bincount(node, weight, inner + 1) for weight in (slope, curve))
        leaf[t] = rate * g / (h + ridge)
        margin += leaf[t, node]
    return Trees(base, feature, threshold, leaf)
