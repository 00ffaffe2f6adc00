"""Gradient-boosted trees for small tables of features, fitted in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of one depth: per inner node a feature and a threshold, per leaf a step in log-odds."""

    features: np.ndarray  # (trees, 2**depth - 1)
    thresholds: np.ndarray
    steps: np.ndarray  # (trees, 2**depth)
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        trees, inner = np.arange(len(self.features)), self.features.shape[1]
        node = np.zeros((len(rows), len(trees)), int)
        for _ in range(int(np.log2(inner + 1))):
            values = rows[np.arange(len(rows))[:, None], self.features[trees, node]]
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        return 1 / (1 + np.exp(-(self.start + self.steps[trees, node - inner].sum(axis=1))))


def fit(rows: np.ndarray, labels: np.ndarray, *, trees: int = 60, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit to 0/1 labels: each tree follows the gradient of the log loss that the earlier ones left."""
    inner = 2 ** depth - 1
    features, thresholds = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    steps = np.zeros((trees, inner + 1))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    odds = np.full(len(labels), start := float(np.log(share / (1 - share))))
    borders = [np.unique(column)[:-1] for column in rows.T]
    for tree in range(trees):
        guess = 1 / (1 + np.exp(-odds))
        gradient, weight = labels - guess, guess * (1 - guess)
        node = np.zeros(len(labels), int)
        for at in range(inner):
            inside = np.flatnonzero(node == at)
            best = 1e-6
            total, mass = gradient[inside].sum(), weight[inside].sum() + 1
            for feature, cuts in enumerate(borders):
                for cut in cuts:
                    right = inside[rows[inside, feature] > cut]
                    g, w = gradient[right].sum(), weight[right].sum() + 1
                    gain = g * g / w + (total - g) ** 2 / (mass - w + 1) - total * total / mass
                    if gain > best:
                        best, features[tree, at], thresholds[tree, at] = gain, feature, cut
            node[inside] = 2 * at + 1 + (rows[inside, features[tree, at]] > thresholds[tree, at])
        for leaf in range(inner + 1):
            inside = node == inner + leaf
            steps[tree, leaf] = rate * gradient[inside].sum() / (weight[inside].sum() + 1)
        odds += steps[tree, node - inner]
    return BoostedTrees(features, thresholds, steps, start)
