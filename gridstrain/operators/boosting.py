"""Boosted regression trees over one bounded block of rows, in numpy.

Features are cut into at most ``BINS`` ranges at quantiles. All nodes of a level
are split at once: one histogram of counts and errors by node, feature and range
gives the best cut of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Full binary trees of one depth: for each tree its inner nodes' features and
    cuts, level by level, and its leaves' values. Values up to the cut go left."""
    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


def _leaves(feature: np.ndarray, cut: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Number of the leaf that each row reaches in one tree."""
    node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(feature) > 0 and (node < len(feature)).any():
        node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
    return node - len(feature)


def predict_trees(trees: Trees, x: np.ndarray) -> np.ndarray:
    """What the trees say for each row of features."""
    total = np.full(len(x), trees.base)
    for feature, cut, leaf in zip(trees.feature, trees.cut, trees.leaf):
        total += leaf[_leaves(feature, cut, x)]
    return total


def best_cuts(n: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's best feature and range to cut after, and whether any cut leaves rows on both sides.

    ``n`` and ``s`` are counts and errors by node, feature and range, summed up to each range.
    """
    n_right, s_right = n[:, :, -1:] - n, s[:, :, -1:] - s
    gain = np.where((n > 0) & (n_right > 0), s**2 / np.maximum(n, 1) + s_right**2 / np.maximum(n_right, 1), -np.inf)
    gain = gain.reshape(len(n), -1)
    best = gain.argmax(1)
    return *np.divmod(best, BINS), gain[np.arange(len(n)), best] > -np.inf


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int, depth: int, rate: float, subsample: float, seed: int) -> Trees:
    """Squared-error boosting: each tree is fitted to what is left of ``y`` on a random share of the rows."""
    count, width = x.shape
    cuts = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS, method="lower")) for c in x.T]
    codes = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1)
    cuts = np.stack([np.append(c, np.full(BINS - len(c), np.inf)) for c in cuts])
    inner = 2**depth - 1
    trees = Trees(float(y.mean()), np.zeros((rounds, inner), np.int32), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1)))
    left, random = y - trees.base, np.random.default_rng(seed)
    slot = codes + np.arange(width) * BINS
    for turn in range(rounds):
        rows = np.flatnonzero(random.random(count) < subsample)
        if not len(rows):
            continue
        node, error, own = np.zeros(len(rows), np.int64), left[rows], slot[rows]
        for level in range(depth):
            nodes = 2**level
            at = (own + (node * width * BINS)[:, None]).ravel()
            n = np.bincount(at, minlength=nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
            s = np.bincount(at, np.repeat(error, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
            feature, place, split = best_cuts(n, s)
            first = nodes - 1
            trees.feature[turn, first : first + nodes] = feature
            trees.cut[turn, first : first + nodes] = np.where(split, cuts[feature, place], np.inf)
            node = 2 * node + (split[node] & (own[np.arange(len(rows)), feature[node]] - feature[node] * BINS > place[node]))
        held = np.bincount(node, minlength=inner + 1)
        trees.leaf[turn] = rate * np.bincount(node, error, inner + 1) / np.maximum(held, 1)
        left -= trees.leaf[turn][_leaves(trees.feature[turn], trees.cut[turn], x)]
    return trees
