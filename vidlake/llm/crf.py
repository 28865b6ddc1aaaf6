"""A linear-chain conditional random field over dense features, vectorised over sequences.

Sequences of different lengths lie one after another in one array; ``starts`` gives
where each begins, with the total length last.  Work goes position by position over
all sequences that are still running.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """State scores are ``features @ weights + bias``; ``steps[a, b]`` scores state b after a.

    Items may also have marks, a fixed number of rows of ``mark_weights`` that add to their scores.
    """

    weights: np.ndarray
    bias: np.ndarray
    steps: np.ndarray
    mark_weights: np.ndarray | None = None

    def scores(self, features: np.ndarray, marks: np.ndarray | None = None) -> np.ndarray:
        scores = features @ self.weights + self.bias
        if marks is not None and self.mark_weights is not None:
            for column in marks.T:
                scores += self.mark_weights[column]
        return scores


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _by_length(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence starts by falling length, the lengths, and how many still run at each position."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    longest = lengths[0] if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    return starts[:-1][order], lengths, running


def marginals(scores: np.ndarray, steps: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the probability of each state at each item, and expected counts of each step."""
    begin, lengths, running = _by_length(starts)
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(running)):
        at = begin[: running[t]] + t
        ahead[at] = scores[at] + _log_sum(ahead[at - 1][:, :, None] + steps, axis=1)
    counts = np.zeros_like(steps)
    for t in range(len(running) - 1, 0, -1):
        at = begin[: running[t]] + t
        onward = scores[at] + behind[at]
        behind[at - 1] = _log_sum(steps + onward[:, None, :], axis=2)
        pairs = ahead[at - 1][:, :, None] + steps + onward[:, None, :]
        pairs -= pairs.max(axis=(1, 2), keepdims=True)
        share = np.exp(pairs)
        counts += (share / share.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    joint = ahead + behind
    joint -= joint.max(axis=1, keepdims=True)
    share = np.exp(joint)
    return share / share.sum(axis=1, keepdims=True), counts


def best_path(scores: np.ndarray, steps: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely state of every item, taking whole sequences together."""
    begin, lengths, running = _by_length(starts)
    best, came = scores.copy(), np.zeros(scores.shape, np.int64)
    for t in range(1, len(running)):
        at = begin[: running[t]] + t
        options = best[at - 1][:, :, None] + steps
        came[at] = options.argmax(axis=1)
        best[at] = scores[at] + options.max(axis=1)
    state = np.zeros(len(scores), np.int64)
    if len(running):
        last = begin + lengths - 1
        state[last] = best[last].argmax(axis=1)
    for t in range(len(running) - 1, 0, -1):
        at = begin[: running[t]] + t
        state[at - 1] = came[at, state[at]]
    return state


def fit(features: np.ndarray, labels: np.ndarray, starts: np.ndarray, states: int, item_weights: np.ndarray | None = None, rounds: int = 150, rate: float = 0.15, decay: float = 1e-3, marks: np.ndarray | None = None, kinds: int = 0) -> ChainModel:
    """Maximise the conditional likelihood by full-batch gradient steps with adaptive sizes (Adam).

    ``item_weights`` scales the pull of single items' state scores.  ``marks``
    has the numbers of each item's marks, all under ``kinds``.
    """
    width = features.shape[1]
    size = (width + kinds) * states + states + states * states
    theta, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    weight = np.ones(len(features)) if item_weights is None else item_weights
    target = np.eye(states)[labels]
    inner = np.ones(len(features), bool)
    inner[starts[:-1]] = False
    after = np.nonzero(inner)[0]
    seen = np.zeros((states, states))
    np.add.at(seen, (labels[after - 1], labels[after]), 1)
    total = max(weight.sum(), 1.0)

    def unpack(values: np.ndarray) -> ChainModel:
        a, b, c = np.cumsum([width * states, states, states * states])
        return ChainModel(values[:a].reshape(width, states), values[a:b], values[b:c].reshape(states, states), values[c:].reshape(kinds, states) if kinds else None)

    for step in range(1, rounds + 1):
        model = unpack(theta)
        share, counts = marginals(model.scores(features, marks), model.steps, starts)
        off = (target - share) * weight[:, None]
        pull = [(features.T @ off).ravel(), off.sum(axis=0), (seen - counts).ravel()]
        if kinds:
            pull.append(np.column_stack([np.bincount(marks.ravel(), np.repeat(column, marks.shape[1]), kinds) for column in off.T]).ravel())
        slope = np.concatenate(pull) / total - decay * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return unpack(theta)
