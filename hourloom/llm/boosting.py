"""Gradient-boosted trees for labelled rows with a few dozen features, wherever the rows are.

A tree grows from sums over all rows: for each node, feature and range of values, the slope
and the curvature of the log loss. The sums of parts of the rows add up to those of all, so
the parts can stay where they are. They are whole numbers, and so do not depend on the parts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEVELS = 16
_ONE = 2.0**20

Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantile_cuts(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``LEVELS`` values that part what occurs ``counts`` times into ranges of about equal size."""
    order = np.argsort(values)
    upto = np.cumsum(counts[order])
    ranks = np.floor(np.linspace(0, 1, LEVELS + 1)[:-1] * (upto[-1] - 1))
    return values[order][np.searchsorted(upto, ranks, side="right")]


class BoostedTrees:
    """Complete trees of one depth on log loss; a node sends a row right where its feature exceeds the cut."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3) -> None:
        self.n_trees, self.depth, self.rate = trees, depth, rate
        self.trees: list[Tree] = []
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows in memory."""
        one = np.ones(len(y))
        cuts = np.array([quantile_cuts(column, one) for column in x.T]) if len(y) else np.zeros((x.shape[1], LEVELS))
        return self.fit_sums(y.mean() if len(y) else 0.0, cuts, lambda tree, level: self.sums(x, y, one, cuts, tree, level))

    def fit_sums(self, share: float, cuts: np.ndarray, sums: Callable[[Tree, int], np.ndarray]) -> BoostedTrees:
        """Learn from rows elsewhere, of which ``share`` have label 1. ``sums(tree, level)`` adds
        up what the method ``sums`` gives for all parts of them."""
        inside = np.clip(share, 1e-6, 1 - 1e-6)
        self.base, self.trees = float(np.log(inside / (1 - inside))), []
        if not 0 < share < 1:
            return self
        for _ in range(self.n_trees):
            tree = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf), np.zeros(2**self.depth)
            for level in range(self.depth):
                first, count = 2**level - 1, 2**level
                found = sums(tree, level) / _ONE
                left, total = np.cumsum(found, 3)[..., :-1], found.sum(3, keepdims=True)
                gain = sum(s[0] ** 2 / (s[1] + 1) for s in (left, total - left)) - total[0] ** 2 / (total[1] + 1)
                feature, at = np.divmod(gain.reshape(count, -1).argmax(1), LEVELS)
                tree[0][first : first + count], tree[1][first : first + count] = feature, cuts[feature, at]
            below = left[:, np.arange(count), feature, at]
            tops, curves = np.stack([below, total[:, np.arange(count), feature, 0] - below], 2).reshape(2, -1)
            self.trees.append((*tree[:2], self.rate * tops / (curves + 1)))
        return self

    def sums(self, x: np.ndarray, y: np.ndarray, times: np.ndarray, cuts: np.ndarray, tree: Tree, level: int) -> np.ndarray:
        """Slopes and curvatures by node of a level, feature and range, of rows that occur ``times`` times."""
        width, p = x.shape[1], self.probabilities(x)
        ranges = np.stack([np.searchsorted(cuts[i], x[:, i]) for i in range(width)], 1)
        cell = ((self._nodes(tree, x, level)[:, None] * width + np.arange(width)) * (LEVELS + 1) + ranges).ravel()
        both = [np.bincount(cell, np.repeat(np.rint(v * _ONE) * times, width), 2**level * width * (LEVELS + 1)) for v in (y - p, p * (1 - p))]
        return np.array(both).reshape(2, 2**level, width, LEVELS + 1)

    def _nodes(self, tree: Tree, x: np.ndarray, level: int) -> np.ndarray:
        feature, cut, _ = tree
        node = np.zeros(len(x), int)
        for _ in range(level):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return node - (2**level - 1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for tree in self.trees:
            score += tree[2][self._nodes(tree, x, self.depth)]
        return 1 / (1 + np.exp(-score))
