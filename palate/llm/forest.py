"""A small random forest for bounded training samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    feature: np.ndarray  # -1 at a leaf
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    share: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), dtype=np.int64)
        while (inner := self.feature[node] >= 0).any():
            at, i = node[inner], np.flatnonzero(inner)
            low = rows[i, self.feature[at]] <= self.threshold[at]
            node[i] = np.where(low, self.below[at], self.above[at])
        return self.share[node]


def _best_split(rows: np.ndarray, labels: np.ndarray, features: np.ndarray) -> tuple[float, int, float] | None:
    """Smallest weighted Gini impurity over thresholds between neighbouring values."""
    best = None
    total = labels.sum()
    for f in features:
        order = np.argsort(rows[:, f], kind="stable")
        values, ones = rows[order, f], np.cumsum(labels[order])[:-1]
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        left = cuts + 1.0
        right = len(labels) - left
        p, q = ones[cuts] / left, (total - ones[cuts]) / right
        impurity = left * p * (1 - p) + right * q * (1 - q)
        i = int(impurity.argmin())
        if best is None or impurity[i] < best[0]:
            best = (float(impurity[i]), int(f), float(values[cuts[i]] + values[cuts[i] + 1]) / 2)
    return best


def _grow(rows: np.ndarray, labels: np.ndarray, random: np.random.Generator, depth: int, leaf: int) -> Tree:
    nodes: list[list[float]] = []
    waiting = [(np.arange(len(labels)), 0, -1, 0)]
    tried = max(1, round(rows.shape[1] ** 0.5))
    while waiting:
        members, level, parent, side = waiting.pop()
        node = len(nodes)
        share = labels[members].mean()
        nodes.append([-1, 0.0, 0, 0, share])
        if parent >= 0:
            nodes[parent][side] = node
        if level == depth or len(members) < 2 * leaf or share in (0.0, 1.0):
            continue
        split = _best_split(rows[members], labels[members], random.permutation(rows.shape[1])[:tried])
        if split is None:
            continue
        _, feature, threshold = split
        low = rows[members, feature] <= threshold
        nodes[node][:2] = [feature, threshold]
        waiting += [(members[low], level + 1, node, 2), (members[~low], level + 1, node, 3)]
    table = np.array(nodes)
    return Tree(*(table[:, i].astype(np.int64 if i in (0, 2, 3) else np.float64) for i in range(5)))


@dataclass(frozen=True)
class Forest:
    trees: list[Tree]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Share of positive training rows in each row's leaves, averaged over the trees."""
        if not len(rows) or not self.trees:
            return np.zeros(len(rows))
        return np.mean([t.predict(rows) for t in self.trees], axis=0)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 10, leaf: int = 2, seed: int = 1
) -> Forest:
    """A forest over ``rows`` with labels 0 and 1; without rows it predicts 0."""
    random = np.random.default_rng(seed)
    draws = (random.integers(0, len(labels), len(labels)) for _ in range(trees if len(labels) else 0))
    return Forest([_grow(rows[d], labels[d].astype(np.float64), random, depth, leaf) for d in draws])
