"""A small bidirectional LSTM in numpy that labels every item of a sequence."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(pre: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """States (rows, time, HIDDEN) for gate inputs (rows, time, 4 HIDDEN), and what the gradient needs."""
    rows, time, _ = pre.shape
    h = c = np.zeros((rows, HIDDEN), np.float32)
    states, kept = np.empty((rows, time, HIDDEN), np.float32), []
    for t in range(time):
        z = pre[:, t] + h @ recurrent
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, last = c, h
        c = f * c + i * new
        out = np.tanh(c)
        h = o * out
        states[:, t] = h
        kept.append((i, f, o, new, before, out, last))
    return states, kept


def _gradient(d_states: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of the recurrent weights."""
    rows, time, _ = d_states.shape
    d_pre, d_recurrent = np.empty((rows, time, 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    dh = dc = np.zeros((rows, HIDDEN), np.float32)
    for t in reversed(range(time)):
        i, f, o, new, before, out, last = kept[t]
        dh = dh + d_states[:, t]
        dc = dc + dh * o * (1 - out * out)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new * new)], axis=1)
        d_pre[:, t] = dz
        d_recurrent += last.T @ dz
        dh, dc = dz @ recurrent.T, dc * f
    return d_pre, d_recurrent


def _turned(lengths: np.ndarray, time: int) -> np.ndarray:
    """Positions that reverse every sequence within its own length; padding stays behind."""
    t = np.arange(time)
    return np.where(t < lengths[:, None], lengths[:, None] - 1 - t, t)


class SequenceLabeller:
    """Reads a sequence in both directions and gives each item the log odds of being wanted."""

    def __init__(self, width: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {
            "input": rng.normal(0, 0.05, (width, 8 * HIDDEN)), "shift": np.zeros(8 * HIDDEN),
            "ahead": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), "back": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)),
            "out": rng.normal(0, 0.2, 2 * HIDDEN), "constant": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.weights["shift"][[*range(HIDDEN, 2 * HIDDEN), *range(5 * HIDDEN, 6 * HIDDEN)]] = 1

    def gate_inputs(self, items: np.ndarray) -> np.ndarray:
        return items @ self.weights["input"] + self.weights["shift"]

    def _read(self, pre: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        w, turn = self.weights, _turned(lengths, pre.shape[1])[:, :, None]
        ahead, kept_a = _run(pre[:, :, :4 * HIDDEN], w["ahead"])
        back, kept_b = _run(np.take_along_axis(pre[:, :, 4 * HIDDEN:], turn, 1), w["back"])
        states = np.concatenate([ahead, np.take_along_axis(back, turn, 1)], axis=2)
        return states @ w["out"] + w["constant"], (states, kept_a, kept_b, turn)

    def label(self, pre: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds for every item of sequences that lie one after the other in ``pre`` (see :meth:`gate_inputs`).

        Sequences of similar length are read together, so padding at most doubles the work.
        """
        begins, odds = np.cumsum(lengths) - lengths, np.empty(len(pre), np.float32)
        classes = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for k in np.unique(classes[lengths > 0]):
            rows = np.flatnonzero((classes == k) & (lengths > 0))
            n = lengths[rows]
            inside = np.arange(n.max()) < n[:, None]
            place = (begins[rows][:, None] + np.arange(n.max()))[inside]
            padded = np.zeros((*inside.shape, pre.shape[1]), np.float32)
            padded[inside] = pre[place]
            odds[place] = self._read(padded, n)[0][inside]
        return odds

    def fit(self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], steps: int = 400, rows: int = 32,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam on random batches; ``labels`` are 1 for wanted items and 0 for others."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(sequences), rows)
            lengths = np.array([len(sequences[i]) for i in chosen])
            x = np.zeros((rows, lengths.max(), sequences[0].shape[1]), np.float32)
            y, inside = np.zeros(x.shape[:2], np.float32), np.arange(lengths.max()) < lengths[:, None]
            for row, i in enumerate(chosen):
                x[row, :lengths[row]], y[row, :lengths[row]] = sequences[i], labels[i]
            odds, (states, kept_a, kept_b, turn) = self._read(self.gate_inputs(x), lengths)
            wrong = np.where(inside, _sigmoid(odds) - y, 0) / inside.sum()
            d_states = wrong[:, :, None] * self.weights["out"]
            d_ahead, d_a = _gradient(d_states[:, :, :HIDDEN], kept_a, self.weights["ahead"])
            d_back, d_b = _gradient(np.take_along_axis(d_states[:, :, HIDDEN:], turn, 1), kept_b, self.weights["back"])
            d_pre = np.concatenate([d_ahead, np.take_along_axis(d_back, turn, 1)], axis=2)[inside]
            slopes = {"input": x[inside].T @ d_pre, "shift": d_pre.sum(0), "ahead": d_a, "back": d_b,
                      "out": (wrong[:, :, None] * states).sum((0, 1)), "constant": wrong.sum(keepdims=True)[0]}
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope * slope
                self.weights[k] = (self.weights[k] - pace * (first[k] / (1 - 0.9 ** step))
                                   / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
