"""Gradient-boosted trees on binned features, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(raw: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(raw, -40, 40)))


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: node k's children are 2k + 1 and 2k + 2.

    A row goes right where its feature exceeds the node's threshold.  All rows walk
    a tree together, one array lookup per level.
    """

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        raw = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += value[node - inner]
        return _sigmoid(raw)


def train_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
    rate: float = 0.2, penalty: float = 1.0, least_rows: float = 10.0,
) -> BoostedTrees:
    """Fit trees to the logistic loss, choosing splits from per-node histograms.

    Works on any number of rows; with one class or no rows the result is constant.
    """
    inner, columns = 2**depth - 1, x.shape[1]
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
    )
    if len(y) == 0 or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    raw = np.full(len(y), model.base)
    for tree in range(trees):
        p = _sigmoid(raw)
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for f in range(columns):
                cell = (node - first) * bins + binned[:, f]
                g, h, n = (np.bincount(cell, w, width * bins).reshape(width, bins) for w in (slope, curve, np.ones(len(y))))
                left = [a.cumsum(axis=1)[:, : len(cuts[f])] for a in (g, h, n)]
                total = [a.sum(axis=1, keepdims=True) for a in (g, h, n)]
                right = [t - a for t, a in zip(total, left)]
                gain = left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty) - total[0] ** 2 / (total[1] + penalty)
                gain[(left[2] < least_rows) | (right[2] < least_rows)] = 0
                if not gain.size:
                    continue
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best = np.maximum(best, gain[np.arange(width), at])
                nodes = first + np.flatnonzero(better)
                model.feature[tree, nodes] = f
                model.threshold[tree, nodes] = cuts[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[tree, node]] > model.threshold[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        model.value[tree] = rate * g / (h + penalty)
        raw += model.value[tree, leaf]
    return model
