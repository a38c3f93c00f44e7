"""A small causal self-attention language model in numpy: training on windows of classes, and fast scoring.

A window holds ``CONTEXT`` earlier inputs and ``STEP`` inputs whose next class is
predicted. Every prediction sees all inputs of the window up to its own.
"""

from __future__ import annotations

import numpy as np

CONTEXT, STEP = 16, 32
WINDOW = CONTEXT + STEP
#: Predictions whose classes are weighed at a time, so that they fit a processor's cache.
ROWS = 256
#: A key is visible to a query unless it comes later.
VISIBLE = np.arange(WINDOW)[None, :] <= np.arange(CONTEXT, WINDOW)[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(-1, keepdims=True)
    return x


def _across(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The gradient of a weight matrix from its inputs and its outputs' gradients."""
    return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])


class AttentionModel:
    """One attention layer and one hidden layer over ``classes`` inputs, the last of which is padding."""

    def __init__(self, frequencies: np.ndarray, width: int = 32, hidden: int = 64) -> None:
        rng, classes, self.taken = np.random.default_rng(0), len(frequencies), 0
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "inputs": draw(classes + 1, width) * 4,
            "places": draw(WINDOW, width),
            "query": draw(width, width),
            "key": draw(width, width),
            "value": draw(width, width) * np.float32(0.3),
            "up": draw(width, hidden),
            "down": draw(hidden, width) * np.float32(0.3),
            "out": draw(width, classes) * np.float32(0.3),
            "bias": np.log((frequencies + 1) / (frequencies + 1).sum()).astype(np.float32),
        }

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss and gradients for windows ``x`` and their next classes ``y``, negative where there is none."""
        w, scale = self.weights, np.float32(self.weights["query"].shape[0] ** -0.5)
        seen = w["inputs"][x] + w["places"]
        asked = seen[:, CONTEXT:]
        query, key, value = asked @ w["query"], seen @ w["key"], seen @ w["value"]
        attention = _softmax(np.where(VISIBLE, query @ key.transpose(0, 2, 1) * scale, np.float32(-1e9)))
        mixed = asked + attention @ value
        hidden = np.maximum(mixed @ w["up"], 0)
        last = mixed + hidden @ w["down"]
        loss, d_last, d_weights, d_bias = self._predicted(last.reshape(-1, last.shape[-1]), y.ravel())
        d_last = d_last.reshape(last.shape)
        d_hidden = (d_last @ w["down"].T) * (hidden > 0)
        d_mixed = d_last + d_hidden @ w["up"].T
        d_attention = d_mixed @ value.transpose(0, 2, 1)
        d_attention = attention * (d_attention - (d_attention * attention).sum(-1, keepdims=True)) * scale
        d_query, d_key, d_value = d_attention @ key, d_attention.transpose(0, 2, 1) @ query, attention.transpose(0, 2, 1) @ d_mixed
        d_seen = d_key @ w["key"].T + d_value @ w["value"].T
        d_seen[:, CONTEXT:] += d_mixed + d_query @ w["query"].T
        d_inputs = np.zeros_like(w["inputs"])
        for k in range(d_seen.shape[-1]):
            d_inputs[:, k] = np.bincount(x.ravel(), d_seen[..., k].ravel(), len(d_inputs))
        return loss, {
            "inputs": d_inputs,
            "places": d_seen.sum(0),
            "query": _across(asked, d_query),
            "key": _across(seen, d_key),
            "value": _across(seen, d_value),
            "up": _across(mixed, d_hidden),
            "down": _across(hidden, d_last),
            "out": d_weights,
            "bias": d_bias,
        }

    def _predicted(self, last: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Mean loss of the last layer, and the gradients of its inputs, weights and bias."""
        weights, bias, real = self.weights["out"], self.weights["bias"], y >= 0
        loss, d_last, d_weights, d_bias = 0.0, np.empty_like(last), np.zeros_like(weights), np.zeros_like(bias)
        for start in range(0, len(y), ROWS):
            rows = slice(start, start + ROWS)
            likely = _softmax(last[rows] @ weights + bias)
            at = (np.flatnonzero(real[rows]), y[rows][real[rows]])
            loss -= float(np.log(np.maximum(likely[at], 1e-12)).sum())
            likely[at] -= 1
            likely *= (real[rows, None] / max(real.sum(), 1)).astype(likely.dtype)
            d_last[rows] = likely @ weights.T
            d_weights += last[rows].T @ likely
            d_bias += likely.sum(0)
        return loss / max(int(real.sum()), 1), d_last, d_weights, d_bias

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 800, batch: int = 64, rate: float = 3e-3) -> None:
        """Fit the weights to windows drawn at random, by steps of a falling rate."""
        rng, self.taken = np.random.default_rng(1), 0
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            self._step(x[rows], y[rows], rate * (1 - step / (steps + 1)))

    def train_on_all(self, x: np.ndarray, y: np.ndarray, batch: int = 64, rate: float = 5e-4) -> None:
        """Fit the weights further to every window once; successive calls go on from each other."""
        order = np.random.default_rng(1).permutation(len(x))
        for start in range(0, len(x), batch):
            rows = order[start : start + batch]
            self._step(x[rows], y[rows], rate * len(rows) / batch)

    def _step(self, x: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One step of Adam."""
        if not self.taken:
            self.mean, self.square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        self.taken += 1
        now = rate * np.sqrt(1 - 0.98**self.taken) / (1 - 0.9**self.taken)
        for k, g in self.gradients(x, y)[1].items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.02 * (g * g - self.square[k])
            self.weights[k] -= (now * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)

    def prepare(self) -> None:
        """Small tables of what each input and each place contribute, so that scoring only looks them up and adds."""
        w, scale = self.weights, np.float32(self.weights["query"].shape[0] ** -0.5)
        self.inputs, self.places = (np.hstack([w[k] @ w["key"], w[k] @ w["value"], w[k] @ w["query"] * scale, w[k]]) for k in ("inputs", "places"))
        self.room = {}

    def _room(self, name: str, *shape: int) -> np.ndarray:
        """Memory that successive calls share: new pages for each call would cost more than the arithmetic."""
        size = int(np.prod(shape))
        if name not in self.room or self.room[name].size < size:
            self.room[name] = np.empty(size, np.float32)
        return self.room[name][:size].reshape(shape)

    def score(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Natural log-probabilities of the next classes ``y`` of windows ``x``; places without one hold any number."""
        w, width, n = self.weights, self.weights["query"].shape[0], len(x)
        found = np.take(self.inputs, x, axis=0, out=self._room("inputs", n, WINDOW, 4 * width), mode="clip")
        found += self.places
        keys, values = found[..., :width], found[..., width : 2 * width]
        queries, seen = found[:, CONTEXT:, 2 * width : 3 * width], found[:, CONTEXT:, 3 * width :]
        attention = np.matmul(queries, keys.transpose(0, 2, 1), out=self._room("attention", n, STEP, WINDOW))
        np.exp(attention, out=attention)
        attention *= VISIBLE
        mixed = np.matmul(attention, values, out=self._room("mixed", n, STEP, width))
        mixed /= attention.sum(-1, keepdims=True)
        mixed += seen
        mixed = mixed.reshape(-1, width)
        hidden = np.matmul(mixed, w["up"], out=self._room("hidden", n * STEP, w["up"].shape[1]))
        np.maximum(hidden, 0, out=hidden)
        mixed += hidden @ w["down"]
        goal, found = np.maximum(y, 0).ravel(), np.empty(n * STEP, np.float32)
        for start in range(0, len(found), ROWS):
            rows = slice(start, start + ROWS)
            out = np.matmul(mixed[rows], w["out"], out=self._room("out", len(found[rows]), len(w["bias"])))
            out += w["bias"]
            found[rows] = out[np.arange(len(out)), goal[rows]]
            found[rows] -= np.log(np.exp(out, out=out) @ np.ones(out.shape[1], np.float32))
        # Rounding may put a certain class just above zero.
        return np.minimum(found, 0).reshape(y.shape)
