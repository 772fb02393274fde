"""Gradient-boosted trees for a yes/no label, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class Node:
    feature: int = -1  # -1: a leaf
    limit: float = 0.0
    value: float = 0.0
    below: Node | None = None
    above: Node | None = None

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.value)
        low = x[:, self.feature] <= self.limit
        out = np.empty(len(x))
        out[low], out[~low] = self.below(x[low]), self.above(x[~low])
        return out


def grow(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int, least: int = 5) -> Node:
    """The tree that lowers the logistic loss most, split by split."""
    g, h = gradient.sum(), hessian.sum()
    best, split = 1e-6, None
    for f in range(x.shape[1]) if depth and len(x) >= 2 * least else ():
        order = np.argsort(x[:, f], kind="stable")
        v, gs, hs = x[order, f], gradient[order].cumsum(), hessian[order].cumsum()
        cut = np.flatnonzero(v[:-1] < v[1:])
        cut = cut[(cut + 1 >= least) & (len(v) - cut - 1 >= least)]
        if len(cut):
            gain = gs[cut] ** 2 / (hs[cut] + 1) + (g - gs[cut]) ** 2 / (h - hs[cut] + 1) - g**2 / (h + 1)
            k = int(gain.argmax())
            if gain[k] > best:
                best, split = gain[k], (f, (v[cut[k]] + v[cut[k] + 1]) / 2)
    if split is None:
        return Node(value=g / (h + 1))
    low = x[:, split[0]] <= split[1]
    sides = (grow(x[s], gradient[s], hessian[s], depth - 1, least) for s in (low, ~low))
    return Node(*split, 0.0, *sides)


@dataclass(frozen=True)
class BoostedTrees:
    bias: float
    trees: tuple[Node, ...]
    rate: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label for each row."""
        return sigmoid(self.bias + self.rate * sum((t(x) for t in self.trees), np.zeros(len(x))))


def fit(x: np.ndarray, y: np.ndarray, n_trees: int = 30, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    raw, trees = np.full(len(y), bias), []
    for _ in range(n_trees):
        p = sigmoid(raw)
        trees.append(grow(x, y - p, p * (1 - p), depth))
        raw += rate * trees[-1](x)
    return BoostedTrees(bias, tuple(trees), rate)
