"""A gated recurrent layer in numpy: an input table of (symbol, 3 units) and recurrent weights (units, 3 units)."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(
    inputs: np.ndarray, turn: np.ndarray, data: np.ndarray, mask: np.ndarray, state: np.ndarray | None = None
) -> tuple[np.ndarray, list]:
    """States (steps, rows, units) from `state` on, and what the gradient needs. Masked steps keep the state."""
    units, states, trace = len(turn), [], []
    state = np.zeros((len(data), units), np.float32) if state is None else state
    for t in range(data.shape[1]):
        given, kept = inputs[data[:, t]], state @ turn
        gates = _sigmoid(given[:, : 2 * units] + kept[:, : 2 * units])
        reset, update = gates[:, :units], gates[:, units:] * mask[:, t, None]
        new = np.tanh(given[:, 2 * units :] + reset * kept[:, 2 * units :])
        trace.append((state, reset, update, new, kept[:, 2 * units :]))
        state = state + update * (new - state)
        states.append(state)
    return np.array(states), trace


def backward(
    symbols: int, turn: np.ndarray, data: np.ndarray, mask: np.ndarray, trace: list, slopes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights, back through time."""
    units = len(turn)
    given, turned = np.zeros((symbols, 3 * units), np.float32), np.zeros_like(turn)
    later, steps = np.zeros_like(slopes[0]), np.empty((*data.T.shape, 3 * units), np.float32)
    for t in range(data.shape[1] - 1, -1, -1):
        state, reset, update, new, kept = trace[t]
        slope = slopes[t] + later
        to_new = slope * update * (1 - new**2)
        to_update = slope * (new - state) * update * (1 - update) * mask[:, t, None]
        to_reset = to_new * kept * reset * (1 - reset)
        steps[t, :, :units], steps[t, :, units : 2 * units], steps[t, :, 2 * units :] = to_reset, to_update, to_new
        back = np.hstack([to_reset, to_update, to_new * reset])
        turned += state.T @ back
        later = slope * (1 - update) + back @ turn.T
    order = np.argsort(data.T, axis=None, kind="stable")
    found, starts = np.unique(data.T.ravel()[order], return_index=True)
    given[found] = np.add.reduceat(steps.reshape(-1, 3 * units)[order], starts)
    return given, turned


class Adam:
    """Gradient descent with a step size of its own for every value."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.first, self.second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def update(self, slopes: list[np.ndarray]) -> None:
        self.step += 1
        for value, slope, m, v in zip(self.values, slopes, self.first, self.second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-6)
