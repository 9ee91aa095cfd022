"""Boosted decision trees for small tables of numbers, trained in numpy."""

from __future__ import annotations

import numpy as np

from scholarlake.llm.words import sigmoid

BINS = 32


class BoostedTrees:
    """Gradient boosting for yes-or-no labels; trees of fixed depth over binned features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, smooth: float = 5.0):
        self.count, self.depth, self.rate, self.smooth = trees, depth, rate, smooth
        self.edges: list[np.ndarray] = []
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Each tree follows the gradient left by those before it."""
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) for column in rows.T]
        binned, mean = self._binned(rows), np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        total = np.full(len(rows), self.base)
        for _ in range(self.count):
            chance = sigmoid(total)
            tree = self._grow(binned, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            total += self._value(tree, binned)

    def _grow(self, binned: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> tuple:
        node = np.zeros(len(binned), np.int64)
        features, cuts = np.zeros(2 ** self.depth, int), np.full(2 ** self.depth, BINS)
        for level in range(self.depth):
            size = 2 ** level
            best = np.zeros(size)
            for feature in range(binned.shape[1]):
                place = node * BINS + binned[:, feature]
                g, h = (np.bincount(place, w, size * BINS).reshape(size, BINS).cumsum(1)
                        for w in (pull, weight))
                gain = (g ** 2 / (h + self.smooth)
                        + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smooth)
                        - g[:, -1:] ** 2 / (h[:, -1:] + self.smooth))
                at = gain.argmax(1)
                better = gain[np.arange(size), at] > best + 1e-9
                best = np.maximum(best, gain[np.arange(size), at])
                features[size:2 * size][better] = feature
                cuts[size:2 * size][better] = at[better]
            node = 2 * node + (binned[np.arange(len(node)), features[size + node]] > cuts[size + node])
        g, h = (np.bincount(node, w, 2 ** self.depth) for w in (pull, weight))
        return features, cuts, self.rate * g / (h + self.smooth)

    def _value(self, tree: tuple, binned: np.ndarray) -> np.ndarray:
        features, cuts, values = tree
        node = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            at = 2 ** level + node
            node = 2 * node + (binned[np.arange(len(node)), features[at]] > cuts[at])
        return values[node]

    def score(self, rows: np.ndarray) -> np.ndarray:
        binned = self._binned(rows)
        return sigmoid(self.base + sum(self._value(t, binned) for t in self.trees))
