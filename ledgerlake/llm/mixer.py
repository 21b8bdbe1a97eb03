"""Logistic mixing of bit predictions, as in context-mixing compressors."""

from __future__ import annotations

import numpy as np


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


class Mixer:
    """Combines several predictions of a bit with weights chosen by a gate.

    ``learn`` goes through the bits in order, a short run at a time: it mixes,
    compares with the bits and moves the weights.  A refinement follows: a map
    from what was mixed to how often the bit was really set, also kept for each
    gate, whose answer is averaged with the mixer's.
    """

    STEPS = np.linspace(-12, 12, 33)

    def __init__(self, inputs: int, gates: int):
        self.weights = np.full((gates, inputs), 1.0 / inputs)
        self.slopes = np.full((gates, inputs), 100.0)
        # How often each mixed value came up, and with the bit set.
        self.seen = np.full((gates, len(self.STEPS), 2), 4.0)
        self.seen[:, :, 1] *= squash(self.STEPS)

    def _mixed(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Weighted sums of the inputs, stretched chances as they are."""
        return np.einsum("ij,ij->i", x, self.weights[gate])

    def _step(self, mixed: np.ndarray) -> np.ndarray:
        last = len(self.STEPS) - 1
        return np.clip((mixed - self.STEPS[0]) * (last / (self.STEPS[-1] - self.STEPS[0])) + 0.5, 0, last).astype(np.int64)

    def learn(self, x: np.ndarray, gate: np.ndarray, bit: np.ndarray, weight: np.ndarray | None = None,
              run: int = 1024, rate: float = 0.05) -> None:
        """``weight``: how often each row happened."""
        weight = np.ones(len(x)) if weight is None else weight
        gates = len(self.weights)
        steps = np.zeros(len(x), np.int64)
        for i in range(0, len(x), run):
            xs, gs, bs, ws = x[i:i + run], gate[i:i + run], bit[i:i + run], weight[i:i + run]
            mixed = self._mixed(xs, gs)
            p = squash(mixed)
            slope = np.stack([np.bincount(gs, ws * (bs - p) * column, gates) for column in xs.T], axis=1)
            # Steps get shorter as slopes add up, so rare and frequent gates both settle.
            self.slopes += slope * slope
            self.weights += rate * slope / np.sqrt(self.slopes)
            steps[i:i + run] = self._step(mixed)
        place = gate * len(self.STEPS) + steps
        for k, n in enumerate((weight, weight * bit)):
            self.seen[:, :, k] += np.bincount(place, n, gates * len(self.STEPS)).reshape(gates, -1)

    def lessons(self) -> np.ndarray:
        """What was learned, a row for each gate, in numbers that add up over mixers taught apart (see ``adopt``)."""
        seen = self.seen - Mixer(self.weights.shape[1], len(self.weights)).seen
        return np.concatenate([self.weights * seen[:, :, 0].sum(axis=1, keepdims=True), seen.reshape(len(seen), -1)], axis=1)

    def adopt(self, lessons: np.ndarray) -> None:
        """Take over the summed lessons of other mixers: each weight is their average by the bits they learned from."""
        inputs = self.weights.shape[1]
        seen = lessons[:, inputs:].reshape(self.seen.shape)
        bits = seen[:, :, 0].sum(axis=1, keepdims=True)
        self.weights = np.where(bits > 0.5, lessons[:, :inputs] / np.maximum(bits, 1), self.weights)
        self.seen = self.seen + seen

    def predict(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The chance of each bit to be 1."""
        mixed = self._mixed(x, gate)
        refined = (self.seen[:, :, 1] / self.seen[:, :, 0])[gate, self._step(mixed)]
        return np.clip((squash(mixed) + refined) / 2, 1e-6, 1 - 1e-6)
