"""A gated recurrent unit (Cho et al., 2014) with backpropagation through time, plus training utilities.

Sequences are processed in batches. Inputs have shape (time, batch, feature) and hidden states (time, unit, batch), so
that each gate is contiguous in memory.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def random_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


class Gru:
    """A single pass of a GRU layer, using the weights prefixed with `name`.

    Weight rows are stacked in the order: update gate, reset gate, candidate state.
    """

    def __init__(self, weights: Weights, name: str, training: bool = False):
        self._names = [f"{name}.{suffix}" for suffix in ("input", "recurrent", "bias")]
        self._input, self._recurrent, self._bias = (weights[key] for key in self._names)
        self._tape = [] if training else None

    @staticmethod
    def initial_weights(
        rng: np.random.Generator, name: str, input_size: int, hidden_size: int
    ) -> Weights:
        bias = np.zeros((3 * hidden_size, 1), np.float32)
        # Spread the update gate biases so that units initially retain state over different timescales.
        bias[:hidden_size, 0] = np.linspace(-0.5, 1.5, hidden_size)
        return {
            f"{name}.input": random_matrix(rng, 3 * hidden_size, input_size),
            f"{name}.recurrent": random_matrix(rng, 3 * hidden_size, hidden_size) / 2,
            f"{name}.bias": bias,
        }

    def forward(
        self,
        inputs: np.ndarray,
        state: np.ndarray | None = None,
        carry_mask: np.ndarray | None = None,
    ):
        """Return the hidden state after each time step.

        Where `carry_mask` (time, batch) is false, the sequence's state is reset to zero before that step.
        """
        hidden_size = self._recurrent.shape[1]
        states = np.empty((len(inputs), hidden_size, inputs.shape[1]), inputs.dtype)
        state = np.zeros_like(states[0]) if state is None else state
        for t, new_state in enumerate(states):
            step_mask = None if carry_mask is None else carry_mask[t]
            state = state if step_mask is None else state * step_mask
            preact = self._input @ inputs[t].T
            hidden_proj = self._recurrent @ state
            preact += self._bias
            gates = preact[: 2 * hidden_size]
            candidate = preact[2 * hidden_size :]
            gates += hidden_proj[: 2 * hidden_size]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which cannot overflow.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[hidden_size:] * hidden_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            if self._tape is not None:
                self._tape.append(
                    (
                        inputs[t],
                        step_mask,
                        state,
                        gates,
                        candidate,
                        hidden_proj[2 * hidden_size :],
                    )
                )
            np.subtract(state, candidate, out=new_state)
            new_state *= gates[:hidden_size]
            new_state += candidate
            state = new_state
        return states

    def backward(self, d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Backpropagate the hidden state gradients and return the input and weight gradients.

        No gradient is propagated to the initial state.
        """
        hidden_size = self._recurrent.shape[1]
        d_input_weights, d_recurrent_weights, d_bias = map(
            np.zeros_like, (self._input, self._recurrent, self._bias)
        )
        d_preact = np.empty((3 * hidden_size, d_states.shape[2]), d_states.dtype)
        d_inputs, d_carry = [], 0
        for d_state in d_states[::-1]:
            step_input, step_mask, prev_state, gates, candidate, hidden_proj = (
                self._tape.pop()
            )
            d_state = d_state + d_carry
            d_preact[2 * hidden_size :] = (
                d_state * (1 - gates[:hidden_size]) * (1 - candidate * candidate)
            )
            d_preact[hidden_size : 2 * hidden_size] = (
                d_preact[2 * hidden_size :] * hidden_proj
            )
            d_preact[:hidden_size] = d_state * (prev_state - candidate)
            d_preact[: 2 * hidden_size] *= 2 * gates * (1 - gates)
            d_input_weights += d_preact @ step_input
            d_bias += d_preact.sum(axis=1, keepdims=True)
            d_inputs.append(d_preact.T @ self._input)
            d_preact[2 * hidden_size :] *= gates[hidden_size:]
            d_recurrent_weights += d_preact @ prev_state.T
            d_carry = d_state * gates[:hidden_size] + self._recurrent.T @ d_preact
            if step_mask is not None:
                d_carry *= step_mask
        return np.stack(d_inputs[::-1]), dict(
            zip(self._names, (d_input_weights, d_recurrent_weights, d_bias))
        )


def embedding_gradient(
    embedding: np.ndarray, token_ids: np.ndarray, d_inputs: np.ndarray
) -> np.ndarray:
    token_ids = token_ids.ravel().astype(np.intp)
    columns = [
        np.bincount(token_ids, column, len(embedding))
        for column in d_inputs.reshape(len(token_ids), -1).T
    ]
    return np.stack(columns, axis=1).astype(embedding.dtype)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis=axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=axis, keepdims=True)
    return logits


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Clips the global gradient norm to `max_norm`; updates `weights` in place."""

    def __init__(self, weights: Weights, max_norm: float = 1.0):
        self._weights = weights
        self._max_norm = max_norm
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        norm = (
            sum(float(np.vdot(gradient, gradient)) for gradient in gradients.values())
            ** 0.5
        )
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            if norm > self._max_norm:
                gradient = gradient * (self._max_norm / norm)
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
