"""A character tagger in NumPy: a bidirectional LSTM whose outputs are joined by CRF transitions."""

from __future__ import annotations

import numpy as np

CHARACTERS = 98


def character_codes(points: np.ndarray) -> np.ndarray:
    """Printable ASCII has a code each; other white space, letters beyond ASCII and the rest share three."""
    codes = np.where((points >= 32) & (points < 127), points - 31, np.where(points > 127, 96, 97))
    return np.where((points >= 9) & (points <= 13), 1, codes).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SpanTagger:
    """Tags every character of equally long windows; ``weights`` is all that has to be shipped."""

    def __init__(self, tags: int, embedding: int = 12, hidden: int = 20, seed: int = 7, weights: dict | None = None) -> None:
        self.hidden, self.tags = hidden, tags
        if weights is None:
            rng = np.random.default_rng(seed)
            shapes = {"embed": (CHARACTERS, embedding), "out": (2 * hidden, tags), "moves": (tags, tags), "bias": (tags,)}
            for way in "fb":
                shapes |= {f"in_{way}": (embedding, 4 * hidden), f"back_{way}": (hidden, 4 * hidden), f"bias_{way}": (4 * hidden,)}
            weights = {k: rng.normal(0, 0.25, x) if len(x) > 1 else np.zeros(x) for k, x in shapes.items()}
        self.weights = weights

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over ``x[time, window]``, and what its gradient needs."""
        size, steps = self.hidden, []
        h = c = np.zeros((x.shape[1], size))
        given = x @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
        states = np.empty((*x.shape[:2], size))
        for t in range(len(x)):
            gates = given[t] + h @ self.weights[f"back_{way}"]
            opened = _sigmoid(gates[:, : 3 * size])
            new = np.tanh(gates[:, 3 * size :])
            i, f, o = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            steps.append((h, before, i, f, o, new, squashed))
            h = states[t] = o * squashed
        return states, steps

    def _run_back(self, x: np.ndarray, way: str, steps: list, slope: np.ndarray, found: dict) -> np.ndarray:
        back = self.weights[f"back_{way}"]
        to_gates = np.empty((*x.shape[:2], 4 * self.hidden))
        dh = dc = np.zeros((x.shape[1], self.hidden))
        found[f"back_{way}"] = np.zeros_like(back)
        for t in reversed(range(len(x))):
            h, before, i, f, o, new, squashed = steps[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - squashed**2)
            gates = (dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2))
            to_gates[t] = np.concatenate(gates, axis=1)
            found[f"back_{way}"] += h.T @ to_gates[t]
            dh, dc = to_gates[t] @ back.T, dc * f
        found[f"in_{way}"] = np.einsum("tne,tng->eg", x, to_gates)
        found[f"bias_{way}"] = to_gates.sum(axis=(0, 1))
        return to_gates @ self.weights[f"in_{way}"].T

    def _scores(self, codes: np.ndarray) -> tuple:
        x = self.weights["embed"][codes.T]
        ahead, kept = self._run(x, "f")
        behind, kept_back = self._run(x[::-1], "b")
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, x, kept, kept_back

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags of some windows, and its gradient by weight."""
        scores, states, x, kept, kept_back = self._scores(codes)
        length, windows, _ = scores.shape
        moves, tags, rows = self.weights["moves"], tags.T, np.arange(windows)
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in reversed(range(length - 1)):
            beta[t] = _log_sum((beta[t + 1] + scores[t + 1])[:, None, :] + moves, 2)
        total = _log_sum(alpha[-1], 1)
        right = scores[np.arange(length)[:, None], rows, tags].sum() + moves[tags[:-1], tags[1:]].sum()
        slope = np.exp(alpha + beta - total[:, None])
        slope[np.arange(length)[:, None], rows, tags] -= 1
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (beta + scores)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        slope, found = slope / windows, {"moves": pairs / windows}
        found |= {"out": np.einsum("tnh,tnk->hk", states, slope), "bias": slope.sum(axis=(0, 1))}
        to_states = slope @ self.weights["out"].T
        to_x = self._run_back(x, "f", kept, to_states[:, :, : self.hidden], found)
        to_x += self._run_back(x[::-1], "b", kept_back, to_states[::-1, :, self.hidden :], found)[::-1]
        found["embed"] = np.zeros_like(self.weights["embed"])
        np.add.at(found["embed"], codes.T, to_x)
        return float(total.sum() - right) / windows, found

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 160, windows: int = 32, rate: float = 0.02, seed: int = 7) -> None:
        """Adam over random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(x) for k, x in self.weights.items()}
        second = {k: np.zeros_like(x) for k, x in self.weights.items()}
        for step in range(1, steps + 1 if len(codes) else 1):
            chosen = rng.integers(0, len(codes), windows)
            for k, slope in self.slopes(codes[chosen], tags[chosen])[1].items():
                slope = np.clip(slope, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                size = rate * (1 - step / (steps + 1)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = self.weights[k] - size * first[k] / (1 - 0.9**step)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most probable tags of each window."""
        scores = self._scores(codes)[0]
        length, windows, _ = scores.shape
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, length):
            ways = best[:, :, None] + self.weights["moves"]
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty((length, windows), np.uint8)
        tags[-1] = best.argmax(axis=1)
        for t in reversed(range(1, length)):
            tags[t - 1] = came[t][np.arange(windows), tags[t]]
        return tags.T
