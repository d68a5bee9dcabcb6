"""A small gradient-boosted classifier: shallow trees on binned features, fitted
in NumPy to a bounded sample and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """``depth`` levels per tree; node k has the children 2k+1 and 2k+2."""

    prior: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.prior)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
                      damping: float = 1.0) -> BoostedTrees:
    """Fits 0/1 labels ``y`` by logistic loss with second-order steps."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
    share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
    prior = float(np.log(share / (1 - share)))
    score, inner = np.full(len(y), prior), 2 ** depth - 1
    features, cuts, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, np.maximum(p * (1 - p), 1e-9)
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            gain, best = 1e-6, None
            for f in range(x.shape[1]) if len(rows) else ():
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, f], bend[rows], BINS))
                split = g ** 2 / (h + damping) + (g[-1] - g) ** 2 / (h[-1] - h + damping) - g[-1] ** 2 / (h[-1] + damping)
                at = int(split[:len(edges[f])].argmax()) if len(edges[f]) else 0
                if len(edges[f]) and split[at] > gain:
                    gain, best = split[at], (f, at)
            if best:
                feature[k], cut[k] = best[0], edges[best[0]][best[1]]
                node[rows] = 2 * k + 1 + (binned[rows, best[0]] > best[1])
            else:
                node[rows] = 2 * k + 1
        g = np.bincount(node - inner, slope, inner + 1)
        leaf = rate * g / (np.bincount(node - inner, bend, inner + 1) + damping)
        score += leaf[node - inner]
        features.append(feature)
        cuts.append(cut)
        leaves.append(leaf)
    return BoostedTrees(prior, np.array(features), np.array(cuts), np.array(leaves))
