"""A small bidirectional recurrent network that labels every byte of a text.

Two gated recurrent units read a segment of bytes, one from each end.  Their
states at a byte together give the probabilities of its label.  Everything is
plain numpy; training is backpropagation through time with Adam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BATCH, RATE, DECAY = 256, 0.02, 0.99


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class ByteNetwork:
    """Weights; the first axis of all but ``offset`` is the reading direction.

    ``inputs`` (2, 3 x units, 256) is what each byte adds to the update gate, the
    reset gate and the new state; ``state`` (2, 3 x units, units) and ``bias``
    (2, units, 1) what the last state adds; ``output`` (2, labels, units) and
    ``offset`` (labels, 1) turn states into scores.
    """

    inputs: np.ndarray
    state: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, units: int, labels: int, seed: int) -> ByteNetwork:
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        return cls(
            normal(2, 3 * units, 256, scale=0.5),
            normal(2, 3 * units, units, scale=units**-0.5),
            np.zeros((2, units, 1), np.float32),
            normal(2, labels, units, scale=units**-0.5),
            np.zeros((labels, 1), np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.bias, self.output, self.offset]

    def scores(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores (time, label, segment) of bytes (time, segment); ``trace`` collects the steps."""
        steps, n = data.shape
        data = data.astype(np.intp)
        units = self.bias.shape[1]
        state = np.zeros((2, units, n), np.float32)
        out = np.empty((steps, len(self.offset), n), np.float32)
        out[:] = self.offset
        for t in range(steps):
            read = np.stack([self.inputs[0].take(data[t], axis=1), self.inputs[1].take(data[steps - 1 - t], axis=1)])
            carried = self.state @ state
            gates = _sigmoid(read[:, : 2 * units] + carried[:, : 2 * units])
            update, reset = gates[:, :units], gates[:, units:]
            recalled = carried[:, 2 * units :] + self.bias
            new = np.tanh(read[:, 2 * units :] + reset * recalled)
            if trace is not None:
                trace.append((state, update, reset, recalled, new))
            state = new + update * (state - new)
            labels = self.output @ state
            out[t] += labels[0]
            out[steps - 1 - t] += labels[1]
        return out

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy of all bytes' labels, each segment having one label."""
        steps, n = data.shape
        units = self.bias.shape[1]
        trace: list = []
        error = probabilities(self.scores(data, trace))
        error[:, labels, np.arange(n)] -= 1
        error /= steps * n
        inputs, state, bias, output, offset = grads = [np.zeros_like(w) for w in self.weights()]
        offset += error.sum(axis=(0, 2))[:, None]
        read = np.empty((2, 3 * units, steps, n), np.float32)
        back = np.zeros((2, units, n), np.float32)
        for t in reversed(range(steps)):
            before, update, reset, recalled, new = trace[t]
            here = np.stack([error[t], error[steps - 1 - t]])
            after = new + update * (before - new)
            output += here @ after.transpose(0, 2, 1)
            back += self.output.transpose(0, 2, 1) @ here
            d_new = back * (1 - update) * (1 - new * new)
            d_update = back * (before - new) * update * (1 - update)
            d_reset = d_new * recalled * reset * (1 - reset)
            carried = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            read[:, :, t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            state += carried @ before.transpose(0, 2, 1)
            bias += carried[:, 2 * units :].sum(axis=2, keepdims=True)
            back = back * update + self.state.transpose(0, 2, 1) @ carried
        for side, order in enumerate((data, data[::-1])):
            hot = np.zeros((steps * n, 256), np.float32)
            hot[np.arange(steps * n), order.ravel()] = 1
            inputs[side] = read[side].reshape(3 * units, -1) @ hot
        return grads


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Of the labels, which are the second axis."""
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(segments: np.ndarray, labels: np.ndarray, n_labels: int, units: int, updates: int, seed: int = 0) -> ByteNetwork:
    """Fit a network to ``segments`` (segment, time) of bytes with one label each."""
    network = ByteNetwork.fresh(units, n_labels, seed)
    random = np.random.default_rng(seed)
    means = [np.zeros_like(w) for w in network.weights()]
    squares = [np.zeros_like(w) for w in network.weights()]
    for step in range(1, updates + 1):
        some = random.integers(0, len(segments), BATCH)
        rate = RATE * DECAY ** (step * 300 / updates)
        for w, g, m, s in zip(network.weights(), network.gradients(segments[some].T, labels[some]), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network
