"""A linear-chain conditional random field with two labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


@dataclass
class ChainField:
    """Weights of each feature for label 1, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    steps: np.ndarray

    def score(self, features: frozenset[str]) -> float:
        """How much an element's own features speak for label 1."""
        return sum(self.weights.get(feature, 0.0) for feature in features)

    def decode(self, scores: list[float]) -> list[int]:
        """The most likely labels of a chain (Viterbi), from its elements' scores."""
        best, back = [0.0, scores[0]] if scores else [0.0, 0.0], []
        for score in scores[1:]:
            came = [int(best[1] + self.steps[1, to] > best[0] + self.steps[0, to]) for to in (0, 1)]
            best = [best[came[to]] + self.steps[came[to], to] + to * score for to in (0, 1)]
            back.append(came)
        label = int(best[1] > best[0])
        labels = [label]
        for came in reversed(back):
            label = came[label]
            labels.append(label)
        return labels[::-1] if scores else []


def fit_chains(chains: list[list[frozenset[str]]], labels: list[list[int]], *, rounds: int = 150, penalty: float = 0.5) -> ChainField:
    """Maximise the likelihood of labelled chains, all chains at once."""
    chains, labels = zip(*((chain, truth) for chain, truth in zip(chains, labels) if chain))
    names = sorted({feature for chain in chains for features in chain for feature in features})
    column = {name: n for n, name in enumerate(names)}
    lengths = np.array([len(chain) for chain in chains])
    shape = len(chains), lengths.max()
    inside = np.arange(shape[1]) < lengths[:, None]
    rows = np.zeros((lengths.sum(), len(names)))
    for row, features in enumerate(features for chain in chains for features in chain):
        rows[row, [column[feature] for feature in features]] = 1
    truth = np.zeros(shape, int)
    truth[inside] = [label for chain in labels for label in chain]
    pairs = inside[:, 1:]
    seen = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])

    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    squares, step_squares = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        own = np.zeros((*shape, 2))
        own[inside, 1] = rows @ weights
        ahead, behind = own.copy(), np.zeros((*shape, 2))
        for at in range(1, shape[1]):
            moved = _log_sum(ahead[:, at - 1, :, None] + steps, 1) + own[:, at]
            ahead[:, at] = np.where(inside[:, at, None], moved, ahead[:, at - 1])
        for at in range(shape[1] - 2, -1, -1):
            moved = _log_sum(steps + (own[:, at + 1] + behind[:, at + 1])[:, None, :], 2)
            behind[:, at] = np.where(inside[:, at + 1, None], moved, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None]
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total)
        joint = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, :, None, None])
        slope = rows.T @ (truth - chance)[inside] - penalty * weights
        step_slope = seen - joint[pairs].sum(axis=0) - penalty * steps
        squares += slope**2
        step_squares += step_slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        steps += 0.5 * step_slope / np.sqrt(step_squares)
    return ChainField(dict(zip(names, weights.tolist())), steps)
