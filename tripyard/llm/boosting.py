"""Small gradient-boosted trees whose scores are Spark column expressions."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A tree: a leaf's value, or (feature, limit, tree up to the limit, tree beyond it).
Tree = float | tuple


def _split(features: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, rate: float) -> Tree:
    value = lambda rows: float(rate * slope[rows].sum() / (bend[rows].sum() + 1))
    gain = lambda rows: slope[rows].sum() ** 2 / (bend[rows].sum() + 1)
    everything = np.ones(len(slope), bool)
    best, choice = gain(everything) + 1e-6, None
    for feature in range(features.shape[1]) if depth else ():
        for limit in np.unique(features[:, feature])[:-1]:
            low = features[:, feature] <= limit
            if (total := gain(low) + gain(~low)) > best:
                best, choice = total, (feature, float(limit), low)
    if choice is None:
        return value(everything)
    feature, limit, low = choice
    return (feature, limit, *(_split(features[side], slope[side], bend[side], depth - 1, rate) for side in (low, ~low)))


def evaluate(tree: Tree, row: np.ndarray) -> float:
    """A tree's value for one row of features."""
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def fit_trees(features: np.ndarray, target: np.ndarray, *, trees: int = 16, depth: int = 2, rate: float = 0.5) -> list[Tree]:
    """Trees whose summed values are the log odds of the target."""
    score, fitted = np.zeros(len(target)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        fitted.append(_split(features, target - chance, chance * (1 - chance), depth, rate))
        score += [evaluate(fitted[-1], row) for row in features]
    return fitted


def calibrated_limit(scores: np.ndarray, target: np.ndarray, precision: float) -> float:
    """The lowest score from which at least the given share of rows is right."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(target[order]) / np.arange(1, len(order) + 1)
    ends = np.append(np.diff(scores[order]) != 0, True)  # rows of one score stay together
    good = np.flatnonzero((right >= precision) & ends)
    return float(scores[order][good[-1]]) if len(good) else float("inf")


def as_column(trees: list[Tree], features: list[Column]) -> Column:
    """The trees' summed values as an expression over feature columns."""
    def branch(tree: Tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(tree)
        feature, limit, low, high = tree
        return F.when(features[feature] <= limit, branch(low)).otherwise(branch(high))

    return reduce(lambda total, tree: total + branch(tree), trees, F.lit(0.0))
