"""Gradient-boosted trees for small tables of whole-number features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees whose nodes of one level share a test, fitted to the log loss.

    A tree of depth ``d`` asks ``d`` questions of the form "feature f above t"
    and has a value for each of the ``2**d`` answers.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, shrink: float = 1.0) -> None:
        self.size, self.depth, self.rate, self.shrink = trees, depth, rate, shrink
        self.trees: list[tuple[list[tuple[int, int]], np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        tests = [(f, t, x[:, f] > t) for f in range(x.shape[1]) for t in np.unique(x[:, f])[:-1]]
        score = np.zeros(len(y))
        for _ in range(self.size):
            p = 1 / (1 + np.exp(-score))
            slope, weight = y - p, p * (1 - p)
            leaf, chosen = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                gains = [self._gain(leaf * 2 + above, slope, weight, 2 << level) for _, _, above in tests]
                f, t, above = tests[int(np.argmax(gains))]
                chosen.append((f, int(t)))
                leaf = leaf * 2 + above
            sums = [np.bincount(leaf, v, 1 << self.depth) for v in (slope, weight)]
            values = self.rate * sums[0] / (sums[1] + self.shrink)
            self.trees.append((chosen, values))
            score += values[leaf]
        return self

    def _gain(self, leaf: np.ndarray, slope: np.ndarray, weight: np.ndarray, leaves: int) -> float:
        return float((np.bincount(leaf, slope, leaves) ** 2 / (np.bincount(leaf, weight, leaves) + self.shrink)).sum())

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        score = np.zeros(len(x))
        for tests, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for f, t in tests:
                leaf = leaf * 2 + (x[:, f] > t)
            score += values[leaf]
        return 1 / (1 + np.exp(-score))
