"""A bidirectional LSTM over characters with a linear-chain CRF on top, in plain numpy.

Two LSTMs read a window of characters, one from each end.  Their states at a
character give a score for each label, and a table of transitions scores
neighbouring labels.  Training maximises the likelihood of whole label sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# ASCII characters have their own weights; all others share one entry.
OTHER = 128
BATCH, RATE = 64, 0.02


def characters(texts: list[str]) -> np.ndarray:
    """Texts of one length as (time, text) numbers."""
    data = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(len(texts), -1)
    return np.minimum(data, OTHER).astype(np.intp).T


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _summed(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class TaggingNetwork:
    """Weights; the first axis of ``inputs, state, output`` is the reading direction.

    ``inputs`` (2, 4 x units, characters) and ``state`` (2, 4 x units, units) feed the
    input, forget and output gates and the new content; ``output`` (2, labels, units)
    gives scores; ``moves`` (labels, labels) scores each label after each other.
    """

    inputs: np.ndarray
    state: np.ndarray
    output: np.ndarray
    moves: np.ndarray

    @classmethod
    def fresh(cls, units: int, labels: int, seed: int = 0) -> TaggingNetwork:
        random = np.random.default_rng(seed)
        normal = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
        return cls(
            normal(0.3, 2, 4 * units, OTHER + 1), normal(units**-0.5, 2, 4 * units, units),
            normal(units**-0.5, 2, labels, units), normal(0.1, labels, labels),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.output, self.moves]

    def scores(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores (time, label, window) of characters (time, window); ``trace`` collects the steps."""
        steps, n = data.shape
        units = self.state.shape[2]
        state = content = np.zeros((2, units, n), np.float32)
        out = np.zeros((steps, self.moves.shape[0], n), np.float32)
        for t in range(steps):
            read = np.stack([self.inputs[0].take(data[t], axis=1), self.inputs[1].take(data[steps - 1 - t], axis=1)])
            mixed = read + self.state @ state
            gates, new = _sigmoid(mixed[:, : 3 * units]), np.tanh(mixed[:, 3 * units :])
            before = state, content
            content = gates[:, units : 2 * units] * content + gates[:, :units] * new
            shown = np.tanh(content)
            state = gates[:, 2 * units :] * shown
            if trace is not None:
                trace.append((*before, gates, new, shown, state))
            labels = self.output @ state
            out[t] += labels[0]
            out[steps - 1 - t] += labels[1]
        return out

    def _chain_error(self, scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss of label sequences, and its slopes by scores and by moves, from sums over all sequences."""
        steps, n = labels.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _summed(ahead[t - 1][:, None] + self.moves[:, :, None], 0) + scores[t]
        for t in reversed(range(steps - 1)):
            behind[t] = _summed(self.moves[:, :, None] + (scores[t + 1] + behind[t + 1])[None], 1)
        total = _summed(ahead[-1], 0)
        error = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:-1, :, None] + self.moves[:, :, None] + (scores + behind)[1:, None] - total).sum(axis=(0, 3))
        window = np.arange(n)
        time = np.arange(steps)[:, None]
        right = scores[time, labels, window].sum() + self.moves[labels[:-1], labels[1:]].sum()
        error[time, labels, window] -= 1
        np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
        return float(total.sum() - right) / n, error / n, pairs / n

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean loss of windows with a label for each character, and its slopes by all weights."""
        steps, n = data.shape
        units = self.state.shape[2]
        trace: list = []
        loss, error, moves = self._chain_error(self.scores(data, trace), labels)
        inputs, state, output, _ = (np.zeros_like(w) for w in self.weights())
        read = np.empty((2, 4 * units, steps, n), np.float32)
        back = carried = np.zeros((2, units, n), np.float32)
        for t in reversed(range(steps)):
            before, content, gates, new, shown, after = trace[t]
            here = np.stack([error[t], error[steps - 1 - t]])
            output += here @ after.transpose(0, 2, 1)
            back = back + self.output.transpose(0, 2, 1) @ here
            carried = carried + back * gates[:, 2 * units :] * (1 - shown * shown)
            slopes = np.concatenate([carried * new, carried * content, back * shown], axis=1) * gates * (1 - gates)
            mixed = np.concatenate([slopes, carried * gates[:, :units] * (1 - new * new)], axis=1)
            read[:, :, t] = mixed
            state += mixed @ before.transpose(0, 2, 1)
            back = self.state.transpose(0, 2, 1) @ mixed
            carried = carried * gates[:, units : 2 * units]
        for side, order in enumerate((data, data[::-1])):
            hot = np.zeros((steps * n, OTHER + 1), np.float32)
            hot[np.arange(steps * n), order.ravel()] = 1
            inputs[side] = read[side].reshape(4 * units, -1) @ hot
        return loss, [inputs, state, output, moves]

    def decode(self, data: np.ndarray) -> np.ndarray:
        """The likeliest label sequence (time, window) of each window."""
        scores = self.scores(data)
        best, came = scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + self.moves[:, :, None]
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        labels = [best.argmax(axis=0)]
        for step in reversed(came):
            labels.append(step[labels[-1], np.arange(data.shape[1])])
        return np.array(labels[::-1])


def train(data: np.ndarray, labels: np.ndarray, n_labels: int, units: int, updates: int, seed: int = 0) -> TaggingNetwork:
    """Fit a network with Adam to windows (time, window) with a label for each character."""
    network = TaggingNetwork.fresh(units, n_labels, seed)
    random = np.random.default_rng(seed)
    means, squares = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    for step in range(1, updates + 1):
        some = random.integers(0, data.shape[1], BATCH)
        _, slopes = network.gradients(data[:, some], labels[:, some])
        rate = RATE * (1 - step / (updates + 1))
        for w, g, m, s in zip(network.weights(), slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network
