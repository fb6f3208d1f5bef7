"""A log-bilinear language model over word classes, trained by noise-contrastive estimation."""

from __future__ import annotations

import numpy as np

ORDER, SIZE, NOISE, BATCH = 3, 16, 64, 2048
PRIOR = 5.0  # pull of the word vectors towards 0


def _added(rows: np.ndarray, to: np.ndarray, n: int) -> np.ndarray:
    """A table of n rows with each of `rows` added to the one it goes to."""
    cells = (to[:, None] * SIZE + np.arange(SIZE)).ravel()
    return np.bincount(cells, rows.ravel(), n * SIZE).reshape(n, SIZE)


class LogBilinear:
    """Predicts the unit of a word from the units of the ORDER words before it.

    The context's vectors, each scaled for its distance, add up to a prediction
    whose product with a unit's vector, plus its bias, is the unit's log weight.
    """

    def __init__(self, shares: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.shares = np.maximum(shares, 1e-9) / np.maximum(shares, 1e-9).sum()
        self.bias = np.log(np.maximum(shares, 1e-9)).astype(np.float32)
        self.context = rng.normal(0, 0.1, (len(shares) + 1, SIZE)).astype(np.float32)  # the last row stands before a text
        self.output = rng.normal(0, 0.1, (len(shares), SIZE)).astype(np.float32)
        self.scale = np.ones((ORDER, SIZE), np.float32)
        self.squares = [np.full_like(w, 1e-6) for w in self.weights()]

    def weights(self) -> tuple[np.ndarray, ...]:
        return self.bias, self.context, self.output, self.scale

    def predict(self, before: np.ndarray) -> np.ndarray:
        return sum(self.context[before[:, j]] * self.scale[j] for j in range(ORDER))

    def log_probabilities(self, before: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Natural logs for several units per context (one column each), normalised over all units."""
        out = np.empty(units.shape, np.float32)
        for i in range(0, len(before), BATCH):
            z = self.predict(before[i : i + BATCH]) @ self.output.T + self.bias
            z -= z.max(1, keepdims=True)
            own = np.take_along_axis(z, units[i : i + BATCH], 1)
            out[i : i + BATCH] = own - np.log(np.exp(z, out=z).sum(1, keepdims=True))
        return out

    def fit(self, before: np.ndarray, units: np.ndarray, rate: float, total: int, rng: np.random.Generator) -> None:
        """Tell each word, once, from NOISE units drawn by their shares, in steps scaled per weight; `total` words are learned from in all."""
        offset = np.log(NOISE * self.shares).astype(np.float32)
        order = rng.permutation(len(units))
        for i in range(0, len(order), BATCH):
            own, past = units[order[i : i + BATCH]], before[order[i : i + BATCH]]
            noise = rng.choice(len(self.shares), NOISE, p=self.shares)
            guess, met, drawn = self.predict(past), self.output[own], self.output[noise]
            true = 1 / (1 + np.exp(np.clip(offset[own] - np.einsum("ij,ij->i", guess, met) - self.bias[own], -30, 30))) - 1
            false = guess @ drawn.T
            false += self.bias[noise] - offset[noise]
            np.clip(false, -30, 30, out=false)
            np.exp(np.negative(false, out=false), out=false)
            false += 1
            np.reciprocal(false, out=false)
            back = true[:, None] * met + false @ drawn
            by_place = [_added(back, past[:, j], len(self.context)) for j in range(ORDER)]
            units_met = np.r_[own, noise]
            slopes = (
                np.bincount(units_met, np.r_[true, false.sum(0)], len(self.bias)),
                sum(g * s for g, s in zip(by_place, self.scale)),
                _added(np.r_[true[:, None] * guess, false.T @ guess], units_met, len(self.output)),
                np.stack([(g * self.context).sum(0) for g in by_place]),
            )
            for w, s, g in zip(self.weights(), self.squares, slopes):
                g = g / len(own) + (PRIOR / total * w if w is self.context or w is self.output else 0)
                s += g**2
                w -= (rate * g / np.sqrt(s)).astype(np.float32)

    def state(self) -> np.ndarray:
        """All weights, and below them the sums of squared slopes."""
        return np.stack([np.concatenate([x.ravel() for x in part]) for part in (self.weights(), self.squares)]).astype(np.float64)

    def restore(self, state: np.ndarray) -> None:
        for part, values in zip((self.weights(), self.squares), state):
            for x, v in zip(part, np.split(values, np.cumsum([x.size for x in part])[:-1])):
                x[:] = v.reshape(x.shape)
