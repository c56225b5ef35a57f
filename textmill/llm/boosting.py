"""Gradient-boosted trees for a yes/no label, with monotonic constraints, kept as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np

#: Thresholds tried for each feature.
BINS = 64


@dataclass
class Trees:
    """Complete binary trees of one depth: node i has the children 2i+1 and 2i+2.

    features and thresholds hold each tree's inner nodes, leaves its last level.
    A row goes right where its feature is above the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row of features."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        depth = (self.features.shape[1] + 1).bit_length() - 1
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def _worth(ridge: float, value: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """What the loss falls by if rows of these sums get this value."""
    return slope * value - (curve + ridge) * value * value / 2


def fit_trees(x: np.ndarray, y: np.ndarray, directions: np.ndarray, count: int = 60, depth: int = 3, rate: float = 0.2, ridge: float = 5.0) -> Trees:
    """Boost `count` trees on the logistic loss.

    directions: 1 where the score may only rise with a feature, -1 where it may
    only fall, 0 where it is free.  A split in the wrong direction isn't taken,
    and each side's later values stay on its side of the middle between the two.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)], 1)
    share = (y.sum() + 1) / (len(y) + 2)
    trees = Trees(np.zeros((count, 2**depth - 1), np.int64), np.full((count, 2**depth - 1), np.inf), np.zeros((count, 2**depth)), float(np.log(share / (1 - share))))
    total = np.full(len(y), trees.start)
    for tree in range(count):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 ** (depth + 1) - 1, -np.inf), np.full(2 ** (depth + 1) - 1, np.inf)
        for at in range(2**depth - 1):
            rows = np.flatnonzero(node == at)
            best, cut = 1e-3, None
            for feature, direction in enumerate(directions):
                bins = binned[rows, feature]
                g, h = (np.cumsum(np.bincount(bins, w[rows], len(edges[feature]) + 1)) for w in (slope, curve))
                left, right = (np.clip(a / (b + ridge), low[at], high[at]) for a, b in ((g, h), (g[-1] - g, h[-1] - h)))
                here = np.clip(g[-1] / (h[-1] + ridge), low[at], high[at])
                worth = partial(_worth, ridge)
                gain = worth(left, g, h) + worth(right, g[-1] - g, h[-1] - h) - worth(here, g[-1], h[-1])
                gain[(h < 1) | (h[-1] - h < 1) | (direction * (right - left) < 0)] = 0
                k = int(gain[:-1].argmax()) if len(gain) > 1 else 0
                if len(gain) > 1 and gain[k] > best:
                    best, cut = gain[k], (feature, k, direction, (left[k] + right[k]) / 2)
            for side in (2 * at + 1, 2 * at + 2):
                low[side], high[side] = low[at], high[at]
            if cut:
                feature, k, direction, middle = cut
                trees.features[tree, at], trees.thresholds[tree, at] = feature, edges[feature][k]
                node[rows] = 2 * at + 1 + (binned[rows, feature] > k)
                if direction:
                    (high if direction > 0 else low)[2 * at + 1] = middle
                    (low if direction > 0 else high)[2 * at + 2] = middle
            else:
                node[rows] = 2 * at + 1
        leaf = node - (2**depth - 1)
        values = np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + ridge)
        trees.leaves[tree] = rate * np.clip(values, low[-(2**depth) :], high[-(2**depth) :])
        total += trees.leaves[tree][leaf]
    return trees
