"""Forward-backward recursions over many sequences of different length at once."""

from __future__ import annotations

import numpy as np


class Chains:
    """Sequences laid side by side, the longest first.

    Step ``t`` handles the ``t``-th element of every sequence that is long enough, so the
    Python loop runs once per step of the longest sequence, not per element. Elements
    are given in sequence order; ``lengths`` are at least 1.
    """

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ranked = lengths[self.order]
        self.active = len(lengths) - np.searchsorted(ranked[::-1], np.arange(ranked[0] if len(ranked) else 0), side="right")
        self.starts = np.concatenate(([0], np.cumsum(self.active)))
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        self.sequence = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(len(self.sequence)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        #: Where each element, in sequence order, stands in step order.
        self.place = self.starts[step] + rank[self.sequence]

    def by_step(self, elements: np.ndarray) -> np.ndarray:
        laid = np.empty_like(elements)
        laid[self.place] = elements
        return laid

    def forward(self, weights: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward values and the scale of each element, both in step order.

        ``weights`` (in step order) is each element's weight in every state. The logs of a
        sequence's scales add up to the log of its total weight.
        """
        ahead = np.empty_like(weights)
        scales = np.empty(len(weights), weights.dtype)
        before = None
        for start, n in zip(self.starts[:-1].tolist(), self.active.tolist()):
            now = weights[start : start + n] * (first if before is None else before[:n] @ move)
            scale = now.sum(axis=1)
            now /= scale[:, None]
            ahead[start : start + n] = now
            scales[start : start + n] = scale
            before = now
        return ahead, scales

    def backward(
        self, weights: np.ndarray, move: np.ndarray, ahead: np.ndarray, scales: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Posterior of every element's state (in step order), and expected moves between states."""
        posterior = ahead.copy()
        moves = np.zeros_like(move)
        behind = None
        for t in range(len(self.active) - 1, -1, -1):
            start, n = self.starts[t], self.active[t]
            now = np.ones((n, len(move)), weights.dtype)
            if behind is not None:
                m = len(behind)
                now[:m] = behind @ move.T
                moves += ahead[start : start + m].T @ behind
            posterior[start : start + n] *= now
            behind = now * weights[start : start + n] / scales[start : start + n, None]
        return posterior, moves * move

    def log_totals(self, scales: np.ndarray) -> np.ndarray:
        """Log of each sequence's total weight."""
        logs = np.log(scales[self.place].astype(np.float64))
        return np.bincount(self.sequence, weights=logs, minlength=len(self.order))
