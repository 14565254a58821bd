"""Gradient-boosted trees for a 0/1 label, on arrays.

Small by design: it fits a bounded table of examples and then scores any number
of rows inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete binary trees of one depth; node i's children are 2i+1 and 2i+2."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            at = np.zeros(len(x), np.int64)
            while at.size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += value[at - inner] if at.size else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 4, rate: float = 0.3) -> Trees:
    """Fit by Newton steps on the logistic loss, with splits at quantiles."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], axis=1)
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    total = np.full(len(x), start)
    inner, n_features = (1 << depth) - 1, x.shape[1]
    features, edges, values = (np.zeros((n_trees, n), t) for n, t in ((inner, int), (inner, float), (inner + 1, float)))
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, at = y - p, np.maximum(p * (1 - p), 1e-6), np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            slot = (((at - first)[:, None] * n_features + np.arange(n_features)) * BINS + binned).ravel()
            g, h = (np.bincount(slot, np.repeat(v, n_features), width * n_features * BINS)
                    .reshape(width, n_features, BINS) for v in (slope, bend))
            left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            features[t, first:first + width] = best // (BINS - 1)
            chosen = best % (BINS - 1)
            edges[t, first:first + width] = cuts[best // (BINS - 1), chosen]
            own = at - first
            at = 2 * at + 1 + (binned[np.arange(len(x)), features[t, at]] > chosen[own])
        leaf = at - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        values[t] = rate * g / (h + 1)
        total += values[t][leaf]
    return Trees(start, features, edges, values)
