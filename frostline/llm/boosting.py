"""Small gradient-boosted trees for tables of numbers, trained on the driver and scored in batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth: per tree and inner node a feature and a cut, per leaf a step."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(values), self.base), np.arange(len(values))
        depth = (self.leaves.shape[1]).bit_length() - 1
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(values), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (values[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(values: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> BoostedTrees:
    """Logistic loss, cuts between quantiles; both labels must occur."""
    rows, width = values.shape
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, BINS)[1:-1])) for k in range(width)]
    bins = np.stack([np.searchsorted(edges[k], values[:, k]) for k in range(width)])
    base = float(np.log(labels.mean() / (1 - labels.mean())))
    total, inner = np.full(rows, base), 2**depth - 1
    features, cuts, leaves = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = labels - p, p * (1 - p), np.zeros(rows, dtype=np.int64)
        for at in range(inner):
            inside = np.flatnonzero(node == at)
            best = 1e-6
            for k in range(width if len(inside) > 1 else 0):
                g = np.bincount(bins[k, inside], gradient[inside], BINS).cumsum()
                w = np.bincount(bins[k, inside], weight[inside], BINS).cumsum()
                gains = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1)
                cut = int(np.argmax(gains[: len(edges[k])])) if len(edges[k]) else 0
                if len(edges[k]) and gains[cut] > best:
                    best, features[tree, at], cuts[tree, at] = gains[cut], k, edges[k][cut]
            node[inside] = 2 * at + 1 + (values[inside, features[tree, at]] > cuts[tree, at])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += leaves[tree][leaf]
    return BoostedTrees(features, cuts, leaves, base)
