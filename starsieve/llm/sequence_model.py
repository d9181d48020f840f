"""Linear-chain conditional random field in numpy, for batches of short sequences.

Each step of a sequence has the same small number of features, given as ids.
Sequences are padded to one length; ``sizes`` says how long each really is.
"""

from __future__ import annotations

import numpy as np


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainModel:
    """Weights for (feature, label) and for pairs of neighbouring labels."""

    def __init__(self, n_features: int, n_labels: int):
        self.emit = np.zeros((n_features, n_labels))
        self.move = np.zeros((n_labels, n_labels))

    def fit(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.3, prior: float = 0.02) -> None:
        """Maximise the labels' likelihood under a Gaussian prior, by AdaGrad.

        ``features`` is (sequences, steps, features per step), ``labels`` (sequences, steps).
        """
        n, length, _ = features.shape
        inside = np.arange(length) < sizes[:, None]
        truth = np.eye(self.emit.shape[1])[labels] * inside[..., None]
        squares = [np.full(w.shape, 1e-6) for w in (self.emit, self.move)]
        for _ in range(steps):
            score = self.emit[features].sum(axis=2)
            forward, backward = np.zeros_like(score), np.zeros_like(score)
            forward[:, 0] = score[:, 0]
            for t in range(1, length):
                step = score[:, t] + _logsumexp(forward[:, t - 1, :, None] + self.move, 1)
                forward[:, t] = np.where(inside[:, t, None], step, forward[:, t - 1])
            for t in range(length - 2, -1, -1):
                step = _logsumexp(self.move + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where(inside[:, t + 1, None], step, 0)
            total = _logsumexp(forward[:, -1], 1)
            expected = np.exp(forward + backward - total[:, None, None]) * inside[..., None]
            change = np.zeros_like(self.emit)
            np.add.at(change, features, (truth - expected)[:, :, None, :])
            pairs = np.exp(forward[:, :-1, :, None] + self.move + (score + backward)[:, 1:, None, :] - total[:, None, None, None])
            move = np.einsum("ntl,ntm->lm", truth[:, :-1], truth[:, 1:]) - (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))
            for weights, gradient, square in zip((self.emit, self.move), (change, move), squares):
                gradient = gradient - prior * weights
                square += gradient ** 2
                weights += rate * gradient / np.sqrt(square)

    def decode(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The likeliest labels of each sequence (Viterbi), all sequences at once."""
        n, length, _ = features.shape
        score = self.emit[features].sum(axis=2)
        best, back = score[:, 0], np.zeros(score.shape, np.int8)
        for t in range(1, length):
            paths = best[:, :, None] + self.move
            step = paths.max(axis=1) + score[:, t]
            inside = (t < sizes)[:, None]
            back[:, t] = np.where(inside, paths.argmax(axis=1), np.arange(score.shape[2]))
            best = np.where(inside, step, best)
        labels = np.zeros((n, length), np.int64)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            labels[:, t - 1] = back[np.arange(n), t, labels[:, t]]
        return labels
