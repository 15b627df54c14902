"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy.

Arrays keep features first and windows last, so that the gates of all
windows lie next to each other.  Both directions run together: the second
one reads the windows backwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters that the tagger tells apart; 0 is the edge of a text, 1 any other ASCII and 2 any other character.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0 \n.@-_+()[],:/%#"
N_CODES = len(ALPHABET) + 3
EDGE = 0

_CODES = np.full(256, 2, dtype=np.uint8)
_CODES[:128] = 1
for _i, _c in enumerate(ALPHABET):
    _CODES[ord(_c)] = _i + 3
    _CODES[ord(_c.upper())] = _i + 3
_CODES[ord("1") : ord("9") + 1] = _CODES[ord("0")]


def encode(text: str) -> np.ndarray:
    """One code per character: letters without case, all digits alike."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _CODES[np.minimum(points, 255)]


@dataclass
class Tagger:
    """Weights: input table and recurrence of both directions, emission, its constants, and CRF transitions.

    Gates come in the order input, forget, output, candidate.  The first
    three are halved, since sigmoid(x) = (1 + tanh(x / 2)) / 2.
    """

    table: np.ndarray
    recur: np.ndarray
    emit: np.ndarray
    constant: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls, n_tags: int, hidden: int, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 0.3, (2, 4 * hidden, N_CODES))
        table[:, hidden : 2 * hidden] += 0.5
        return cls(
            table,
            rng.normal(0, 0.5 / np.sqrt(hidden), (2, 4 * hidden, hidden)),
            rng.normal(0, 0.3, (2, n_tags, hidden)),
            np.zeros(n_tags),
            np.eye(n_tags),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.table, self.recur, self.emit, self.constant, self.moves]

    def for_tagging(self) -> Tagger:
        """A single-precision copy in which the edge of a text clears the state.

        It holds twice the state and twice the output, which saves halving
        every gate; the weights that read them are halved instead.
        """
        table = self.table.copy()
        table[:, : 3 * self.recur.shape[2], EDGE] = -20
        parts = [table.transpose(0, 2, 1), self.recur / 2, self.emit / 2, self.constant, self.moves]
        return Tagger(*[np.ascontiguousarray(p, dtype=np.float32) for p in parts])

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Scores (position, tag, window) for codes (position, window); for copies made by ``for_tagging``."""
        length, n = codes.shape
        hidden, tags = self.recur.shape[2], len(self.constant)
        codes = codes.astype(np.intp)
        scores = np.empty((length, tags, n), dtype=np.float32)
        scores[:] = self.constant[:, None]
        h = np.zeros((2, hidden, n), dtype=np.float32)
        c, tanh_c, new = np.zeros_like(h), np.empty_like(h), np.empty_like(h)
        read = np.empty((2, n, 4 * hidden), dtype=np.float32)
        z = np.empty((2, 4 * hidden, n), dtype=np.float32)
        for t in range(length):
            back = length - 1 - t
            np.take(self.table[0], codes[t], axis=0, out=read[0], mode="clip")
            np.take(self.table[1], codes[back], axis=0, out=read[1], mode="clip")
            np.matmul(self.recur, h, out=z)
            z += read.transpose(0, 2, 1)
            np.tanh(z, out=z)
            gates = z[:, : 3 * hidden]
            gates += 1
            c *= gates[:, hidden : 2 * hidden]
            c *= 0.5
            np.multiply(gates[:, :hidden], z[:, 3 * hidden :], out=new)
            c += new
            np.multiply(c, 0.5, out=tanh_c)
            np.tanh(tanh_c, out=tanh_c)
            np.multiply(gates[:, 2 * hidden :], tanh_c, out=h)
            scores[t] += self.emit[0] @ h[0]
            scores[back] += self.emit[1] @ h[1]
        return scores

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """Best tag sequence (position, window) of every window under emissions and transitions.

        Tag 0 is "outside".  Where no stretch of other tags can outweigh
        entering and leaving it, the all-outside path is the best one, and
        the window needs no search.
        """
        scores = self.emissions(codes)
        over = self.moves - self.moves[0, 0]
        enter, stay, leave = float(over[0, 1:].max()), float(over[1:, 1:].max()), float(over[1:, 0].max())
        gain = scores[:, 1:].max(axis=1) - scores[:, 0]
        # The best stretch that ends at each character; one that starts or ends with the window moves once less.
        stretch = gain[0].copy()
        best = stretch + leave
        for t in range(1, len(gain)):
            stretch += stay
            np.maximum(stretch, enter, out=stretch)
            stretch += gain[t]
            np.maximum(best, stretch + leave, out=best)
        open_windows = np.flatnonzero(np.maximum(best, stretch) > 0)
        tags = np.zeros(codes.shape, dtype=np.uint8)
        if len(open_windows):
            tags[:, open_windows] = self._viterbi(np.ascontiguousarray(scores[:, :, open_windows]))
        return tags

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        length, _, n = scores.shape
        came = np.empty(scores.shape, dtype=np.uint8)
        best = scores[0]
        for t in range(1, length):
            paths = best[:, None, :] + self.moves[:, :, None]
            came[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[t]
        path = np.empty((length, n), dtype=np.uint8)
        path[-1] = best.argmax(axis=0)
        columns = np.arange(n)
        for t in range(length - 1, 0, -1):
            path[t - 1] = came[t][path[t], columns]
        return path


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_gradients(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log-likelihood of tag sequences and its gradients, by back-propagation through time."""
    length, n = codes.shape
    hidden, n_tags = model.recur.shape[2], len(model.constant)
    steps = []
    h = c = np.zeros((2, hidden, n))
    scores = np.tile(model.constant[:, None], (length, 1, n))
    for t in range(length):
        x = np.stack([codes[t], codes[length - 1 - t]])
        z = np.stack([model.table[0][:, x[0]], model.table[1][:, x[1]]]) + model.recur @ h
        a = np.tanh(z)
        i, f, o = ((1 + a[:, k * hidden : (k + 1) * hidden]) / 2 for k in range(3))
        g, before, h_before = a[:, 3 * hidden :], c, h
        c = f * c + i * g
        tanh_c = np.tanh(c)
        h = o * tanh_c
        steps.append((x, a, i, f, o, g, before, h_before, tanh_c, h))
        scores[t] += model.emit[0] @ h[0]
        scores[length - 1 - t] += model.emit[1] @ h[1]

    moves = model.moves[:, :, None]
    ahead = np.empty_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = _log_sum(ahead[t - 1][:, None] + moves, 0) + scores[t]
    total = _log_sum(ahead[-1], 0)
    behind = np.zeros_like(scores)
    d_moves = np.zeros_like(model.moves)
    for t in range(length - 1, 0, -1):
        onward = moves + (scores[t] + behind[t])[None]
        behind[t - 1] = _log_sum(onward, 1)
        d_moves += np.exp(ahead[t - 1][:, None] + onward - total).sum(axis=2)
    d_scores = np.exp(ahead + behind - total)
    at, windows = np.arange(length)[:, None], np.arange(n)
    gold = scores[at, tags, windows].sum() + model.moves[tags[:-1], tags[1:]].sum()
    d_scores[at, tags, windows] -= 1
    np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)

    d_table, d_recur, d_emit = (np.zeros_like(p) for p in (model.table, model.recur, model.emit))
    d_h = d_c = np.zeros((2, hidden, n))
    for t in range(length - 1, -1, -1):
        x, a, i, f, o, g, before, h_before, tanh_c, h = steps[t]
        d_e = np.stack([d_scores[t], d_scores[length - 1 - t]])
        d_emit += d_e @ h.transpose(0, 2, 1)
        d_h = d_h + model.emit.transpose(0, 2, 1) @ d_e
        d_c = d_c + d_h * o * (1 - tanh_c**2)
        d_a = np.concatenate([d_c * g / 2, d_c * before / 2, d_h * tanh_c / 2, d_c * i], axis=1)
        d_z = d_a * (1 - a**2)
        d_recur += d_z @ h_before.transpose(0, 2, 1)
        for side in (0, 1):
            one_hot = np.zeros((n, N_CODES))
            one_hot[windows, x[side]] = 1
            d_table[side] += d_z[side] @ one_hot
        d_h = model.recur.transpose(0, 2, 1) @ d_z
        d_c = d_c * f
    return float(total.sum() - gold) / n, [d / n for d in (d_table, d_recur, d_emit, d_scores.sum(axis=(0, 2)), d_moves)]


def train(codes: np.ndarray, tags: np.ndarray, n_tags: int, hidden: int = 8, steps: int = 500, batch: int = 96, seed: int = 3) -> Tagger:
    """Fit a tagger by Adam on windows (position, window) with their tags."""
    model = Tagger.new(n_tags, hidden, seed)
    rng = np.random.default_rng(seed)
    mean = [np.zeros_like(p) for p in model.parts()]
    square = [np.zeros_like(p) for p in model.parts()]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, codes.shape[1], batch)
        _, gradients = loss_and_gradients(model, codes[:, chosen], tags[:, chosen])
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradients))
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for part, g, m, s in zip(model.parts(), gradients, mean, square, strict=True):
            g = g * min(1, 5 / max(norm, 1e-9))
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model
