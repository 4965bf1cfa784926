"""Gradient-boosted trees kept as flat numpy arrays, with monotonic features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees of equal depth, one row per tree.

    Node i of a tree sends a row to 2i + 1 if its feature is at most the threshold,
    else to 2i + 2; the last level's positions index the leaf values.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        score = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        nodes = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < nodes:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            score += leaf[node - nodes]
        return 1 / (1 + np.exp(-score))


def fit(
    rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray,
    trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, penalty: float = 5.0,
) -> Forest:
    """Fits logistic loss by Newton steps over binned features.

    ``monotone`` has -1, 0 or 1 per feature: the score never rises, may do either,
    or never falls as that feature grows. A split must respect the sign, and the
    middle of its two values bounds all leaves below it.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, nodes = np.full(len(rows), base), 2**depth - 1
    forest = Forest(
        np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf),
        np.zeros((trees, nodes + 1)), base,
    )
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        members = {0: (np.arange(len(rows)), -np.inf, np.inf)}
        for node in range(nodes):
            inside, low, high = members[node]
            best = _best_split(binned[inside], slope[inside], curve[inside], edges, monotone, penalty, low, high)
            if best is None:  # all rows go left, under the same bounds
                members[2 * node + 1], members[2 * node + 2] = (inside, low, high), (inside[:0], low, high)
                continue
            feature, cut, middle = best
            forest.features[tree, node], forest.thresholds[tree, node] = feature, edges[feature][cut]
            left = binned[inside, feature] <= cut
            bounds = {-1: ((middle, high), (low, middle)), 0: ((low, high),) * 2, 1: ((low, middle), (middle, high))}
            for child, part, bound in zip((1, 2), (left, ~left), bounds[int(monotone[feature])], strict=True):
                members[2 * node + child] = (inside[part], *bound)
        for leaf in range(nodes + 1):
            inside, low, high = members[nodes + leaf]
            value = np.clip(slope[inside].sum() / (curve[inside].sum() + penalty), low, high)
            forest.leaves[tree, leaf] = rate * value
            score[inside] += rate * value
    return forest


def _best_split(binned, slope, curve, edges, monotone, penalty, low, high):
    """The feature, bin and middle value of the split that gains most, or None."""
    best, gain = None, 1e-6
    for feature, edge in enumerate(edges):
        if not len(edge):
            continue
        size = len(edge) + 1
        slopes = np.cumsum(np.bincount(binned[:, feature], slope, size))
        curves = np.cumsum(np.bincount(binned[:, feature], curve, size))
        left = np.clip(slopes[:-1] / (curves[:-1] + penalty), low, high)
        right = np.clip((slopes[-1] - slopes[:-1]) / (curves[-1] - curves[:-1] + penalty), low, high)
        whole = np.clip(slopes[-1] / (curves[-1] + penalty), low, high)

        def worth(value, s, c):
            return s * value - (c + penalty) * value**2 / 2

        gains = (
            worth(left, slopes[:-1], curves[:-1])
            + worth(right, slopes[-1] - slopes[:-1], curves[-1] - curves[:-1])
            - worth(whole, slopes[-1], curves[-1])
        )
        gains[(right - left) * monotone[feature] < 0] = 0
        cut = int(np.argmax(gains))
        if gains[cut] > gain:
            best, gain = (feature, cut, (left[cut] + right[cut]) / 2), gains[cut]
    return best
