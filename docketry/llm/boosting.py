"""Gradient-boosted trees for two classes on binned features, with numpy."""

from __future__ import annotations

import numpy as np

BINS, DEPTH, TREES, RATE, LEAST_WEIGHT = 32, 4, 40, 0.3, 1.0


class BoostedTrees:
    """An additive model of the log-odds; each tree is complete, so a row's leaf is found without branching."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        binned, margin = self._binned(x), np.full(len(y), self.base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            tree = self._grown(binned, chance - y, chance * (1 - chance))
            self.trees.append(tree)
            margin += tree[2][self._leaf(binned, tree)]

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T, strict=True)], axis=1)

    @staticmethod
    def _leaf(binned: np.ndarray, tree: tuple) -> np.ndarray:
        feature, cut, _ = tree
        node, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
        return node - (2**DEPTH - 1)

    @staticmethod
    def _grown(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple:
        """Split every node of a level where the loss falls most."""
        feature, cut = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, BINS)
        node = np.zeros(len(binned), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f in range(binned.shape[1]):
                at = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(at, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
                at, top = gain.argmax(axis=1), gain.max(axis=1)
                better = top > best
                best[better] = top[better]
                feature[first : first + width][better], cut[first : first + width][better] = f, at[better]
            node = 2 * node + 1 + (binned[np.arange(len(binned)), feature[node]] > cut[node])
        leaf = node - (2**DEPTH - 1)
        g, h = (np.bincount(leaf, v, 2**DEPTH) for v in (slope, bend))
        return feature, cut, -RATE * g / (h + 1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.base + sum(tree[2][self._leaf(binned, tree)] for tree in self.trees)
