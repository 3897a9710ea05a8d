"""Boosted regression trees and isotonic calibration for a few dense features and a bounded sample of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A full binary tree: node k has the children 2k + 1 and 2k + 2; ``leaves`` follow the last split level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node, each = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(rows) and node[0] < len(self.feature):
            node = 2 * node + 1 + (rows[each, self.feature[node]] > self.threshold[node])
        return self.leaves[node - len(self.feature)]


@dataclass
class BoostedTrees:
    start: float
    trees: list[Tree]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of the label for each row."""
        return self.start + sum((t.predict(rows) for t in self.trees), np.zeros(len(rows)))


def _grow(binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, depth: int, ridge: float) -> Tree:
    bins, inner = max(map(len, edges)) + 1, 2**depth - 1
    feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(binned), np.int64)
    for level in range(depth):
        first, width = 2**level - 1, 2**level
        gain, cut = np.full((len(edges), width), -np.inf), np.zeros((len(edges), width), np.int64)
        for f in range(len(edges)):
            cell = (node - first) * bins + binned[:, f]
            g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, curve))
            right = g[:, -1:] - g, h[:, -1:] - h
            value = g**2 / (h + ridge) + right[0] ** 2 / (right[1] + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
            value[(h < 1) | (right[1] < 1)] = 0
            value = value[:, : len(edges[f])] if len(edges[f]) else np.zeros((width, 1))
            gain[f], cut[f] = value.max(axis=1), value.argmax(axis=1)
        for k in range(width):
            f = int(gain[:, k].argmax())
            if gain[f, k] > 1e-9:
                feature[first + k], threshold[first + k] = f, edges[f][cut[f, k]]
        bound = np.array([np.searchsorted(edges[f], t) if np.isfinite(t) else bins for f, t in zip(feature, threshold)])
        node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > bound[node])
    g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
    return Tree(feature, threshold, g / (h + ridge))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64) -> BoostedTrees:
    """Gradient boosting of the logistic loss, with splits at quantiles of each feature."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins)[1:-1])) for x in rows.T]
    binned = np.column_stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)])
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    odds = np.full(len(rows), model.start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        tree = _grow(binned, edges, labels - p, p * (1 - p), depth, ridge=1.0)
        tree.leaves = rate * tree.leaves
        model.trees.append(tree)
        odds = odds + tree.predict(rows)
    return model


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve through (score, label) with least squared error, as points to interpolate between."""
    blocks: list[list[float]] = []  # first score, last score, sum of labels, rows
    order = np.argsort(scores, kind="stable")
    for score, label in zip(scores[order].tolist(), labels[order].tolist()):
        blocks.append([score, score, label, 1])
        while len(blocks) > 1 and (blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3] or blocks[-2][1] == blocks[-1][0]):
            _, last, total, n = blocks.pop()
            blocks[-1][1:] = [last, blocks[-1][2] + total, blocks[-1][3] + n]
    points = [(x, b[2] / b[3]) for b in blocks for x in dict.fromkeys(b[:2])]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])
