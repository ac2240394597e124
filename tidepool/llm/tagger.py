"""A small bidirectional LSTM over characters with a CRF on top, trained and run in numpy on batches of equal windows."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
CODES = 130  # ASCII, anything else, and padding


def encode_window(text: str, size: int) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.pad(np.minimum(codes, 128), (0, size - len(codes)), constant_values=129)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Tags for every character of a window; tag 0 is outside, 2 k + 1 begins kind k, and 2 k + 2 goes on with it."""

    def __init__(self, kinds: int, seed: int = 0):
        random, self.tags = np.random.default_rng(seed), 2 * kinds + 1
        self.params = {}
        for way in "fb":
            self.params |= {f"{way}x": random.normal(0, 0.2, (CODES, 4 * HIDDEN)), f"{way}h": random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), f"{way}o": random.normal(0, 0.2, (HIDDEN, self.tags))}
        self.params |= {"bias": np.zeros(self.tags), "moves": np.zeros((self.tags, self.tags))}

    def _run(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states by step, and what the way back needs; ``codes`` are steps by windows."""
        table, own = self.params[f"{way}x"], self.params[f"{way}h"]
        h = c = np.zeros((codes.shape[1], HIDDEN))
        states, kept = [], []
        for now in codes:
            gates = table[now] + h @ own
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, before, last = np.tanh(gates[:, 3 * HIDDEN :]), c, h
            c = f * c + i * g
            t = np.tanh(c)
            h = o * t
            states.append(h)
            kept.append((i, f, o, g, before, t, last))
        return np.array(states), kept

    def _back(self, codes: np.ndarray, way: str, kept: list, errors: np.ndarray, gradients: dict) -> None:
        own, dh, dc = self.params[f"{way}h"], 0.0, 0.0
        dx, dw = np.zeros_like(self.params[f"{way}x"]), np.zeros_like(own)
        for now, (i, f, o, g, before, t, last), error in zip(codes[::-1], kept[::-1], errors[::-1], strict=True):
            dh = error + dh
            dc = dh * o * (1 - t * t) + dc
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], 1)
            np.add.at(dx, now, gates)
            dw += last.T @ gates
            dh, dc = gates @ own.T, dc * f
        gradients[f"{way}x"], gradients[f"{way}h"] = dx, dw

    def emissions(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores of the tags, steps by windows by tags."""
        p = self.params
        forth, kept = self._run(codes, "f")
        back, kept_back = self._run(codes[::-1], "b")
        return forth @ p["fo"] + back[::-1] @ p["bo"] + p["bias"], (forth, kept, back, kept_back)

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02) -> Tagger:
        """Adam on the CRF's negative log likelihood; rows are windows."""
        random, step = np.random.default_rng(1), 0
        means, squares = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for _ in range(-(-steps * batch // len(windows))):
            order = random.permutation(len(windows))
            for at in range(0, len(order), batch):
                pick = order[at : at + batch]
                step += 1
                for k, g in self._gradients(windows[pick].T, tags[pick].T).items():
                    g = np.clip(g / len(pick), -1, 1)
                    means[k] += 0.1 * (g - means[k])
                    squares[k] += 0.01 * (g * g - squares[k])
                    self.params[k] -= rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        scores, (forth, kept, back, kept_back) = self.emissions(codes)
        moves, steps, n = self.params["moves"], len(codes), np.arange(codes.shape[1])

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

        before, after = np.empty_like(scores), np.zeros_like(scores)
        before[0] = scores[0]
        for t in range(1, steps):
            before[t] = scores[t] + total(before[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            after[t] = total(moves + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        whole = total(before[-1], 1)
        errors = np.exp(before + after - whole[:, None])
        dmoves = np.zeros_like(moves)
        for t in range(1, steps):
            dmoves += np.exp(before[t - 1][:, :, None] + moves + (scores[t] + after[t])[:, None, :] - whole[:, None, None]).sum(0)
            np.subtract.at(dmoves, (tags[t - 1], tags[t]), 1)
            errors[t, n, tags[t]] -= 1
        errors[0, n, tags[0]] -= 1
        gradients = {"bias": errors.sum((0, 1)), "moves": dmoves, "fo": np.tensordot(forth, errors, ((0, 1), (0, 1))), "bo": np.tensordot(back[::-1], errors, ((0, 1), (0, 1)))}
        self._back(codes, "f", kept, errors @ self.params["fo"].T, gradients)
        self._back(codes[::-1], "b", kept_back, (errors @ self.params["bo"].T)[::-1], gradients)
        return gradients

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores, _ = self.emissions(windows.T)
        best, came = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + self.params["moves"]
            came.append(ways.argmax(1))
            best = ways.max(1) + now
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(windows)), tags[-1]])
        return np.array(tags[::-1]).T
