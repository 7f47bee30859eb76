"""A small bidirectional LSTM in numpy that labels every element of padded sequences."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BiLstm:
    """One binary label for each step, from the steps before and after it."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"v": random.normal(0, 0.1, 2 * hidden), "a": np.zeros(1)}
        for way in "fb":
            bias = np.zeros(4 * hidden)
            bias[hidden : 2 * hidden] = 1  # remember at first
            self.weights |= {f"x{way}": random.normal(0, 0.1, (inputs, 4 * hidden)), f"h{way}": random.normal(0, 0.2, (hidden, 4 * hidden)), f"b{way}": bias}

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, keep: bool):
        steps, n, size = x.shape[0], x.shape[1], self.hidden
        inputs = x @ self.weights[f"x{way}"] + self.weights[f"b{way}"]
        h, c = np.zeros((n, size)), np.zeros((n, size))
        out, kept = np.zeros((steps, n, size)), [None] * steps
        for t in range(steps) if way == "f" else reversed(range(steps)):
            gates = inputs[t] + h @ self.weights[f"h{way}"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
            g, m = np.tanh(gates[:, 3 * size :]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep:
                kept[t] = (i, f, o, g, c, h, squashed)
            c, h = np.where(m, new, c), np.where(m, o * squashed, h)
            out[t] = h
        return out, kept

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probabilities [step, sequence] for inputs [step, sequence, feature]."""
        both = np.concatenate([self._run(way, x, mask, False)[0] for way in "fb"], axis=2)
        return _sigmoid(both @ self.weights["v"] + self.weights["a"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Weighted log loss and its gradient by backpropagation through time."""
        runs = {way: self._run(way, x, mask, True) for way in "fb"}
        both = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        p = _sigmoid(both @ self.weights["v"] + self.weights["a"])
        total = max(weight.sum(), 1e-9)
        loss = -(weight * np.log(np.where(label == 1, p, 1 - p) + 1e-12)).sum() / total
        slope = weight * (p - label) / total
        found = {"v": np.einsum("tn,tnk->k", slope, both), "a": slope.sum().reshape(1)}
        size = self.hidden
        for number, way in enumerate("fb"):
            out_slope = slope[:, :, None] * self.weights["v"][number * size : (number + 1) * size]
            gate_slopes, hs = np.zeros((*mask.shape, 4 * size)), np.zeros((*mask.shape, size))
            dh, dc = np.zeros((mask.shape[1], size)), np.zeros((mask.shape[1], size))
            for t in reversed(range(len(x))) if way == "f" else range(len(x)):
                i, f, o, g, c, h, squashed = runs[way][1][t]
                m = mask[t][:, None]
                dh = dh + out_slope[t]
                here = dh * m
                dnew = dc * m + here * o * (1 - squashed**2)
                gates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), here * squashed * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
                gate_slopes[t], hs[t] = gates, h
                dh = dh * ~m + gates @ self.weights[f"h{way}"].T
                dc = dc * ~m + dnew * f
            found[f"x{way}"] = np.tensordot(x, gate_slopes, axes=([0, 1], [0, 1]))
            found[f"h{way}"] = np.tensordot(hs, gate_slopes, axes=([0, 1], [0, 1]))
            found[f"b{way}"] = gate_slopes.sum(axis=(0, 1))
        return loss, found

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01) -> float:
        """Adam over ``(x, mask, label, weight)`` batches; returns the last epoch's mean loss."""
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step, mean = 0, 0.0
        for _ in range(epochs):
            losses = []
            for batch in batches:
                step += 1
                loss, slopes = self.gradients(*batch)
                losses.append(loss)
                for k, g in slopes.items():
                    g = np.clip(g, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            mean = float(np.mean(losses)) if losses else 0.0
        return mean
