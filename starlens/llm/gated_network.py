"""A bidirectional gated recurrent network over bytes that labels every byte,
with its training by backpropagation through time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 64  # bytes that one pass of the network sees
PADDING = 0

# Capital letters of ASCII read as small ones.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of WINDOW bytes, and the text of each row. The
    last row of a text is padded; an empty text has no row."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = -(-sizes // WINDOW)
    out = np.zeros(int(rows.sum()) * WINDOW, np.uint8)
    starts = (np.cumsum(rows) - rows) * WINDOW
    for text, start in zip(texts, starts.tolist()):
        out[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return _FOLD[out].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


@dataclass
class ByteLabeller:
    """``weights``: per direction the input table ("x", with biases), the
    recurrent matrix ("h") and the output matrix ("o"), and the output bias.
    The columns of "x" and "h" are update gate, reset gate and candidate."""

    weights: dict[str, np.ndarray]
    labels: list[str]

    @classmethod
    def fresh(cls, labels: list[str], hidden: int, rng: np.random.Generator) -> ByteLabeller:
        weights = {"bias": np.zeros(len(labels), np.float32)}
        for side in ("f", "b"):
            weights[f"x{side}"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            weights[f"h{side}"] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)
            weights[f"o{side}"] = rng.normal(0, hidden ** -0.5, (hidden, len(labels))).astype(np.float32)
        return cls(weights, labels)

    def _step(self, side: str, code: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        n = state.shape[1]
        given = self.weights[f"x{side}"].take(code, axis=0)
        back = state @ self.weights[f"h{side}"]
        gates = _sigmoid(given[:, :2 * n] + back[:, :2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        candidate = 2 * _sigmoid(2 * (given[:, 2 * n:] + reset * back[:, 2 * n:])) - 1  # tanh
        return candidate + update * (state - candidate), update, reset, candidate, back[:, 2 * n:]

    def _run(self, side: str, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Position and state after it, in reading order of ``side``. Features
        are rows here, so that each operation runs over adjacent memory."""
        n, many = self.weights["hf"].shape[0], codes.shape[1]
        given = -np.ascontiguousarray(self.weights[f"x{side}"].T)
        back = -np.ascontiguousarray(self.weights[f"h{side}"].T)
        given[2 * n:] *= 2  # tanh(x) = 2 / (1 + exp(-2 x)) - 1
        back[2 * n:] *= 2
        state = np.zeros((n, many), np.float32)
        gates, inner = np.empty((3 * n, many), np.float32), np.empty((3 * n, many), np.float32)
        update, reset, candidate = gates[:n], gates[n:2 * n], gates[2 * n:]
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            np.take(given, codes[t], axis=1, out=gates, mode="clip")
            np.matmul(back, state, out=inner)
            gates[:2 * n] += inner[:2 * n]
            for part, more in ((gates[:2 * n], None), (candidate, inner[2 * n:])):
                if more is not None:
                    more *= reset
                    part += more
                np.exp(part, out=part)
                part += 1
                np.reciprocal(part, out=part)
            candidate *= 2
            candidate -= 1
            state -= candidate
            state *= update
            state += candidate
            if side == "b":  # start at the text's own last byte
                state *= codes[t] != PADDING
            yield t, state

    def label(self, rows: np.ndarray) -> np.ndarray:
        """Per row the label probabilities, summed over its bytes."""
        codes = np.ascontiguousarray(rows.T).astype(np.intp)
        forward = np.empty((WINDOW, len(self.labels), len(rows)), np.float32)
        for t, state in self._run("f", codes):
            np.matmul(self.weights["of"].T, state, out=forward[t])
        total = np.zeros((len(self.labels), len(rows)), np.float32)
        for t, state in self._run("b", codes):
            found = forward[t]
            found += self.weights["ob"].T @ state
            found += self.weights["bias"][:, None]
            found -= found.max(axis=0)
            np.exp(found, out=found)
            found *= (codes[t] != PADDING) / found.sum(axis=0)
            total += found
        return total.T.astype(np.float64)

    def gradients(self, rows: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all bytes, and its gradient for each weight."""
        w, codes = self.weights, rows.T
        n, many = w["hf"].shape[0], len(rows)
        states = {side: np.zeros((WINDOW, many, n), np.float32) for side in "fb"}
        kept: dict[tuple[str, int], tuple] = {}
        order = {"f": range(WINDOW), "b": range(WINDOW - 1, -1, -1)}
        for side in "fb":
            state = np.zeros((many, n), np.float32)
            for t in order[side]:
                new, *parts = self._step(side, codes[t], state)
                new *= (codes[t] != PADDING)[:, None]
                kept[side, t] = (state, *parts)
                states[side][t] = state = new
        real = (codes != PADDING)
        scores = states["f"] @ w["of"] + states["b"] @ w["ob"] + w["bias"]
        found = _softmax(scores.reshape(-1, len(self.labels))).reshape(scores.shape)
        right = found[:, np.arange(many), truth]
        loss = float(-(np.log(right + 1e-9) * real).sum() / real.sum())
        found[:, np.arange(many), truth] -= 1
        found *= real[..., None] / real.sum()
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["bias"] = found.sum(axis=(0, 1))
        for side in "fb":
            grads[f"o{side}"] = np.einsum("tbn,tbl->nl", states[side], found, optimize=True)
            direct = found @ w[f"o{side}"].T
            later = np.zeros((many, n), np.float32)
            for t in reversed(order[side]):
                state, update, reset, candidate, back = kept[side, t]
                d = (direct[t] + later) * real[t][:, None]
                d_candidate = d * (1 - update) * (1 - candidate ** 2)
                d_update = d * (state - candidate) * update * (1 - update)
                d_reset = d_candidate * back * reset * (1 - reset)
                given = np.concatenate([d_update, d_reset, d_candidate], axis=1)
                inner = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
                np.add.at(grads[f"x{side}"], codes[t], given)
                grads[f"h{side}"] += state.T @ inner
                later = d * update + inner @ w[f"h{side}"].T
        return loss, grads


def train(texts: list[bytes], labels: list[str], hidden: int = 8, steps: int = 240, batch: int = 128,
          rate: float = 0.02, seed: int = 5) -> ByteLabeller:
    """Fit a network by Adam. Each step draws as many windows of each label."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    model = ByteLabeller.fresh(names, hidden, rng)
    rows, owner = windows(texts)
    truth = np.searchsorted(names, np.array(labels))[owner]
    pools = [np.flatnonzero(truth == k) for k in range(len(names))]
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(pool, max(1, batch // len(names))) for pool in pools if len(pool)])
        _, grads = model.gradients(rows[chosen], truth[chosen])
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model.weights[k] -= now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model
