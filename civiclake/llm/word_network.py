"""A GRU language model that predicts the next token with a class-factored softmax (Goodman, 2001).

Token ids are assigned by descending frequency and split into equal-sized classes. A token's probability is
P(class) * P(token | class), so a prediction costs about twice the square root of the vocabulary size.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from civiclake.llm.batches import sizes_to_offsets
from civiclake.llm.gru import Adam, Gru, Weights, embedding_gradient, random_matrix

_MAX_LANES = 384
_MIN_UPDATES_PER_STREAM = 48
_SYMBOLS_PER_WINDOW = 1 << 12
_MAX_SAFE_LOGIT = 60
_MIN_PROBABILITY = float(np.finfo(np.float32).tiny)


@dataclass
class WordNetwork:
    """A GRU language model. `end` is the end-of-document token, which is also the next document's first input."""

    weights: Weights
    end: int

    @classmethod
    def untrained(
        cls, counts: np.ndarray, end: int, units: int, seed: int
    ) -> "WordNetwork":
        """Initialise a unigram model from `counts` (class, member), so that training only has to learn context."""
        rng = np.random.default_rng(seed)
        counts = np.maximum(counts, 1e-6)
        class_weights = np.zeros((len(counts), units + 1), np.float32)
        member_weights = np.zeros((*counts.shape, units + 1), np.float32)
        class_weights[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        member_weights[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        layers = {
            "embedding": random_matrix(rng, counts.size, units),
            "class": class_weights,
            "member": member_weights,
        }
        return cls(layers | Gru.initial_weights(rng, "gru", units, units), end)

    def as_vector(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> "WordNetwork":
        chunks = np.split(
            vector,
            sizes_to_offsets([values.size for values in self.weights.values()])[1:-1],
        )
        weights = {
            name: chunk.reshape(values.shape)
            for (name, values), chunk in zip(self.weights.items(), chunks)
        }
        return WordNetwork(weights, self.end)

    def learn(
        self, streams: Iterable[np.ndarray], window: int, learning_rate: float
    ) -> int:
        """Train in place on streams of concatenated documents, and return the number of tokens processed.

        Each stream is reshaped into parallel sequences (lanes) for truncated backpropagation through time: hidden
        states carry over between windows, but gradients don't.
        """
        optimizer, num_tokens = Adam(self.weights), 0
        for stream in streams:
            num_lanes = int(
                np.clip(
                    len(stream) // (window * _MIN_UPDATES_PER_STREAM), 1, _MAX_LANES
                )
            )
            # The last lane wraps around to the start of the stream, so that no token is dropped.
            targets = np.resize(stream, (num_lanes, -(-len(stream) // num_lanes))).T
            inputs = np.resize(np.roll(stream, 1), targets.T.shape).T
            state = None
            for start in range(0, len(targets), window):
                time_slice = slice(start, start + window)
                gradients, state = self.gradients(
                    inputs[time_slice], targets[time_slice], state
                )
                optimizer.step(gradients, learning_rate)
            num_tokens += len(stream)
        return num_tokens

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray | None
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean negative log-likelihood of one window (time, lane), and its final state."""
        gru = Gru(self.weights, "gru", training=True)
        states = gru.forward(
            self.weights["embedding"].take(inputs, axis=0), state, inputs != self.end
        )
        d_hidden, gradients = _HierarchicalSoftmax(
            self.weights, _flatten_with_bias(states), targets.ravel()
        ).backward()
        d_inputs, gru_grads = gru.backward(
            np.ascontiguousarray(d_hidden.reshape(*inputs.shape, -1).transpose(0, 2, 1))
        )
        gradients["embedding"] = embedding_gradient(
            self.weights["embedding"], inputs, d_inputs
        )
        return gradients | gru_grads, states[-1]

    def log10_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each document. A document keeps its lane and hidden state across windows."""
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        prev_tokens = np.roll(tokens, 1)
        gru = Gru(self.weights, "gru")
        totals, step = np.zeros(len(lengths)), 0
        state = np.zeros(
            (self.weights["embedding"].shape[1], len(lengths)),
            self.weights["embedding"].dtype,
        )
        while num_lanes := np.count_nonzero(lengths > step):
            steps = np.arange(
                step,
                min(
                    step + _SYMBOLS_PER_WINDOW // num_lanes + 1, lengths[num_lanes // 2]
                ),
            )[:, None]
            positions = starts[:num_lanes] + steps
            inputs = self.weights["embedding"].take(
                prev_tokens.take(positions, mode="clip"), axis=0
            )
            states = gru.forward(inputs, state[:, :num_lanes])
            valid_idx = np.flatnonzero(steps < lengths[:num_lanes])
            softmax = _HierarchicalSoftmax(
                self.weights,
                _flatten_with_bias(states).take(valid_idx, axis=0),
                tokens[positions.take(valid_idx)],
            )
            totals[longest_first[:num_lanes]] += np.bincount(
                valid_idx % num_lanes, softmax.log10_probabilities(), num_lanes
            )
            state, step = states[-1], step + len(steps)
        return totals


def _flatten_with_bias(states: np.ndarray) -> np.ndarray:
    """Flatten states to one row per time step and lane, appending a column of ones for the bias."""
    rows = np.ones((len(states), states.shape[2], states.shape[1] + 1), states.dtype)
    rows[:, :, :-1] = states.transpose(0, 2, 1)
    return rows.reshape(-1, rows.shape[2])


class _Softmax:
    """Row-wise softmax of `logits`. Normalisation is deferred, as dividing the much smaller products is cheaper."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray, weights: np.ndarray):
        # Hidden states lie in [-1, 1], so the L1 norm of the weights bounds the logits. Shift only if exp can overflow.
        if np.abs(weights).sum(axis=-1).max() > _MAX_SAFE_LOGIT:
            logits -= logits.max(axis=1, keepdims=True)
        self._odds = np.exp(logits, out=logits)
        self._target_places = np.arange(0, logits.size, logits.shape[1]) + targets
        self.totals = self._odds @ np.ones(logits.shape[1], logits.dtype)

    def of_targets(self) -> np.ndarray:
        return self._odds.take(self._target_places) / self.totals

    def errors(self) -> np.ndarray:
        """Return the gradient of the logits, scaled by `totals`. Overwrites the probabilities in place."""
        self._odds.ravel()[self._target_places] -= self.totals
        return self._odds


class _HierarchicalSoftmax:
    """Class and member softmaxes for given targets. Rows are sorted by target class, so each class takes one matmul."""

    def __init__(self, weights: Weights, hidden: np.ndarray, targets: np.ndarray):
        self._weights = weights
        class_size = weights["member"].shape[1]
        self._order = np.argsort(
            (targets // class_size).astype(np.uint16), kind="stable"
        )
        self._hidden = hidden.take(self._order, axis=0)
        classes, members = np.divmod(targets.take(self._order), class_size)
        offsets = sizes_to_offsets(np.bincount(classes)).tolist()
        self._groups = [
            (class_id, slice(*rows))
            for class_id, rows in enumerate(pairwise(offsets))
            if rows[0] < rows[1]
        ]
        self._of_class = _Softmax(
            self._hidden @ weights["class"].T.copy(), classes, weights["class"]
        )
        logits = np.empty((len(targets), class_size), hidden.dtype)
        member_weights = weights["member"].swapaxes(1, 2).copy()
        for class_id, rows in self._groups:
            np.dot(self._hidden[rows], member_weights[class_id], out=logits[rows])
        self._of_member = _Softmax(logits, members, weights["member"])

    def log10_probabilities(self) -> np.ndarray:
        probabilities = np.empty(len(self._order))
        probabilities[self._order] = (
            self._of_class.of_targets() * self._of_member.of_targets()
        )
        return np.log10(np.maximum(probabilities, _MIN_PROBABILITY))

    def backward(self) -> tuple[np.ndarray, Weights]:
        """Return the gradients of the hidden states (excluding the bias column) and of both output layers."""
        row_weight = 1 / len(self._order)
        class_scale = row_weight / self._of_class.totals[:, None]
        member_scale = row_weight / self._of_member.totals[:, None]
        d_logits = self._of_member.errors()
        scaled_hidden = self._hidden * member_scale
        d_sorted = np.empty_like(self._hidden[:, :-1])
        d_member = np.zeros_like(self._weights["member"])
        for class_id, rows in self._groups:
            np.dot(d_logits[rows].T, scaled_hidden[rows], out=d_member[class_id])
            np.matmul(
                d_logits[rows],
                self._weights["member"][class_id, :, :-1],
                out=d_sorted[rows],
            )
        d_logits = self._of_class.errors()
        d_hidden = np.empty_like(d_sorted)
        d_hidden[self._order] = (
            d_sorted * member_scale
            + d_logits @ self._weights["class"][:, :-1] * class_scale
        )
        return d_hidden, {
            "class": d_logits.T @ (self._hidden * class_scale),
            "member": d_member,
        }
