"""Gradient-boosted trees as flat node arrays, and isotonic calibration.

Every tree is a full binary tree of the same depth, stored level by level in
two arrays (feature and threshold) and an array of leaf values, so a batch of
rows walks all trees with a few array operations. A feature can be constrained
to raise the score only (1) or to lower it only (-1): splits against that order
are refused and the bounds pass down to both sides. Fitting takes numpy arrays
of a size that the caller bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray  # (trees, 2**depth - 1)
    threshold: np.ndarray
    leaf: np.ndarray  # (trees, 2**depth)
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, inner = np.full(len(x), self.base), self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while inner and at[:1].size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotonic: list[int],
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.1,
    bins: int = 64,
    least_weight: float = 2.0,
    ridge: float = 1.0,
) -> Trees:
    """Fit the log loss of labels 0 and 1 on histograms of quantile bins."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)])
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    margin = np.full(n, base)
    order = np.array(monotonic)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        members = {0: np.arange(n)}
        bounds = {0: (-np.inf, np.inf)}
        for node in range(inner):
            rows, (low, high) = members.pop(node), bounds[node]
            left, right = 2 * node + 1, 2 * node + 2
            members[left], members[right] = rows, rows[:0]
            bounds[left] = bounds[right] = (low, high)
            if len(rows) < 2:
                continue
            flat = (binned[rows] + np.arange(width) * bins).ravel()
            sums = [
                np.bincount(flat, np.repeat(v[rows], width), width * bins).reshape(width, bins).cumsum(axis=1)
                for v in (slope, weight)
            ]
            (g_left, h_left), (g, h) = sums, (s[:, -1:] for s in sums)
            g_right, h_right = g - g_left, h - h_left
            v_left = np.clip(g_left / (h_left + ridge), low, high)
            v_right = np.clip(g_right / (h_right + ridge), low, high)
            gain = sum(2 * s * v - (w + ridge) * v * v for s, w, v in ((g_left, h_left, v_left), (g_right, h_right, v_right)))
            v_all = np.clip(g / (h + ridge), low, high)
            gain = gain - (2 * g * v_all - (h + ridge) * v_all * v_all)
            gain[(h_left < least_weight) | (h_right < least_weight) | (order[:, None] * (v_right - v_left) < 0)] = 0
            f, b = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, b] <= 1e-9 or b >= len(cuts[f]):
                continue
            goes_right = binned[rows, f] > b
            feature[t, node], threshold[t, node] = f, cuts[f][b]
            members[left], members[right] = rows[~goes_right], rows[goes_right]
            middle = (v_left[f, b] + v_right[f, b]) / 2
            if order[f] > 0:
                bounds[left], bounds[right] = (low, middle), (middle, high)
            elif order[f] < 0:
                bounds[left], bounds[right] = (middle, high), (low, middle)
        for node, rows in members.items():
            value = slope[rows].sum() / (weight[rows].sum() + ridge)
            value = rate * float(np.clip(value, *bounds[node])) if len(rows) else 0.0
            leaf[t, node - inner] = value
            margin[rows] += value
    return Trees(feature, threshold, leaf, base)


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best rising step fit of labels to scores, for ``np.interp``."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # mean label, rows, sum of scores
    for s, label in zip(score[order].tolist(), y[order].tolist()):
        blocks.append([label, 1, s])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, count, total = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * count) / (last[1] + count)
            last[1] += count
            last[2] += total
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] for b in blocks])
