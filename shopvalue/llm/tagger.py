"""A character tagger: a bidirectional LSTM with CRF transitions, in numpy.

Characters are reduced to classes (digit, lower case, upper case, other
letters, each ASCII symbol).  Training minimises the negative log-likelihood of
labelled windows with Adam; decoding finds the best label path of each window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WINDOW = 64
PAD, DIGIT, LOWER, UPPER, OTHER = range(5)
_CLASS = np.full(129, OTHER, np.int64)
_CLASS[:128] = [DIGIT if chr(c).isdigit() else LOWER if chr(c).islower() else UPPER if chr(c).isupper() else 5 + c % 64 for c in range(128)]
N_CLASSES = 5 + 64


def char_classes(text: str) -> np.ndarray:
    """The class of each code point."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights by name; ``n_labels`` includes 0 for plain text."""

    n_labels: int
    hidden: int = 16
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            draw, h = np.random.default_rng(self.seed), self.hidden
            for side in "fb":  # forward, backward
                self.weights[f"in_{side}"] = draw.normal(0, 0.3, (N_CLASSES, 4 * h))
                self.weights[f"rec_{side}"] = draw.normal(0, h**-0.5, (h, 4 * h))
            self.weights |= {"out": draw.normal(0, 0.3, (2 * h, self.n_labels)), "bias": np.zeros(self.n_labels)}
            self.weights["step"] = np.zeros((self.n_labels, self.n_labels))

    def _run(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states for time-major classes ``x``, in reading order of ``side``."""
        n = self.hidden
        h = c = np.zeros((x.shape[1], n))
        out = np.empty((len(x), x.shape[1], n))
        for t, seen in enumerate(x):
            gates = self.weights[f"in_{side}"][seen] + h @ self.weights[f"rec_{side}"]
            act = _sigmoid(gates[:, : 3 * n])
            new, before, last = np.tanh(gates[:, 3 * n :]), c, h
            c = act[:, :n] * c + act[:, n : 2 * n] * new
            squashed = np.tanh(c)
            h = act[:, 2 * n :] * squashed
            out[t] = h
            if keep is not None:
                keep.append((act, new, before, squashed, last))
        return out

    def _back(self, x: np.ndarray, side: str, kept: list, d_out: np.ndarray, grad: dict[str, np.ndarray]) -> None:
        n = self.hidden
        d_h = d_c = np.zeros(d_out.shape[1:])
        for t in range(len(x) - 1, -1, -1):
            act, new, before, squashed, last = kept[t]
            forget, write, show = act[:, :n], act[:, n : 2 * n], act[:, 2 * n :]
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * show * (1 - squashed**2)
            d_act = np.concatenate([d_c * before, d_c * new, d_h * squashed], axis=1) * act * (1 - act)
            d_gates = np.concatenate([d_act, d_c * write * (1 - new**2)], axis=1)
            np.add.at(grad[f"in_{side}"], x[t], d_gates)
            grad[f"rec_{side}"] += last.T @ d_gates
            d_h, d_c = d_gates @ self.weights[f"rec_{side}"].T, d_c * forget

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss and gradient for time-major windows ``x`` with labels ``y``."""
        w, (length, size) = self.weights, x.shape
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._run(x, "f", kept["f"]), self._run(x[::-1], "b", kept["b"])[::-1]], axis=2)
        scores, step = both @ w["out"] + w["bias"], w["step"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        d_scores = np.exp(ahead + behind - total[:, None])
        rows, column = np.arange(size), np.arange(length)[:, None]
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        grad["step"] = pairs.sum((0, 1))
        np.add.at(grad["step"], (y[:-1], y[1:]), -1)
        right = scores[column, rows, y].sum(0) + step[y[:-1], y[1:]].sum(0)
        d_scores[column, rows, y] -= 1
        grad["bias"], grad["out"] = d_scores.sum((0, 1)), np.einsum("tbh,tbk->hk", both, d_scores)
        d_both = d_scores @ w["out"].T
        self._back(x, "f", kept["f"], d_both[:, :, : self.hidden], grad)
        self._back(x[::-1], "b", kept["b"], d_both[::-1, :, self.hidden :], grad)
        return float((total - right).mean()), {k: g / size for k, g in grad.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02) -> float:
        """Fit to windows (one per row); returns the last loss."""
        draw, loss = np.random.default_rng(self.seed), 0.0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for i in range(1, steps + 1):
            some = draw.integers(0, len(x), batch)
            loss, grad = self.gradient(x[some].T, y[some].T)
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                size = rate * (1 - 0.9 * i / steps)
                self.weights[k] -= size * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
        return loss

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best label path of each window (one per row)."""
        x, w = x.T, self.weights
        both = np.concatenate([self._run(x, "f"), self._run(x[::-1], "b")[::-1]], axis=2)
        scores = both @ w["out"] + w["bias"]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(x)):
            options = best[:, :, None] + w["step"]
            came[t] = options.argmax(1)
            best = options.max(1) + scores[t]
        path = np.empty(x.shape, np.int8)
        path[-1] = best.argmax(1)
        for t in range(len(x) - 1, 0, -1):
            path[t - 1] = came[t][np.arange(x.shape[1]), path[t]]
        return path.T
