"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated and delimited by ``offsets``, as in ``arrays``. They are batched by timestep,
longest first, so no padding is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tianguis.llm.arrays import lengths_to_offsets, sigmoid

DIRECTIONS = ("forward", "backward")
UNLABELLED = -1


def _iter_timesteps(offsets: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield the row indices for each timestep. Finished sequences are dropped from the end of the batch."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first_rows, stride = (
        (offsets[:-1][order], 1)
        if direction == "forward"
        else (offsets[1:][order] - 1, -1)
    )
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return (first_rows[:n] + stride * step for step, n in enumerate(n_active.tolist()))


class BiLSTM:
    """A dense embedding layer, an LSTM in each direction, and a linear output layer over all three."""

    def __init__(
        self,
        input_dim: int,
        embedding_dim: int = 32,
        hidden_dim: int = 16,
        seed: int = 0,
        dtype: type = np.float32,
    ):
        shapes = {
            "embed": (input_dim, embedding_dim),
            "output": (embedding_dim + 2 * hidden_dim, 1),
        }
        shapes |= dict.fromkeys(
            DIRECTIONS, (embedding_dim + hidden_dim, 4 * hidden_dim)
        )
        rng = np.random.default_rng(seed)
        self.weights: dict[str, np.ndarray] = {}
        for name, (n_in, n_out) in shapes.items():
            self.weights[name] = (
                rng.standard_normal((n_in, n_out)) / n_in**0.5
            ).astype(dtype)
            self.weights[f"{name}_bias"] = np.zeros(n_out, dtype)
        self._n_hidden = hidden_dim
        # Gate order is input, forget, output. Initialize the forget bias to 1 so that the gate starts open.
        for direction in DIRECTIONS:
            self.weights[f"{direction}_bias"][hidden_dim : 2 * hidden_dim] = 1

    def _dense(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Apply the embedding layer. It needs no sequence context, so rows can be processed in chunks."""
        return np.tanh(self._dense("embed", inputs))

    def _read(
        self,
        embedded: np.ndarray,
        offsets: np.ndarray,
        direction: str,
        tape: list | None = None,
    ) -> np.ndarray:
        n = self._n_hidden
        states = np.empty((len(embedded), n), embedded.dtype)
        state = cell = np.zeros((len(offsets) - 1, n), embedded.dtype)
        for rows in _iter_timesteps(offsets, direction):
            inputs = np.concatenate([embedded[rows], state[: len(rows)]], axis=1)
            prev_cell = cell[: len(rows)]
            preactivations = self._dense(direction, inputs)
            gates = sigmoid(preactivations[:, : 3 * n])
            candidate = np.tanh(preactivations[:, 3 * n :])
            cell = gates[:, :n] * candidate + gates[:, n : 2 * n] * prev_cell
            tanh_cell = np.tanh(cell)
            states[rows] = state = gates[:, 2 * n :] * tanh_cell
            if tape is not None:
                tape.append((rows, inputs, prev_cell, gates, candidate, tanh_cell))
        return states

    def log_odds(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 at every timestep, given the whole sequence."""
        states = [self._read(embedded, offsets, direction) for direction in DIRECTIONS]
        return self._dense("output", np.hstack([embedded, *states]))[:, 0]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the cross-entropy summed over labelled timesteps, by backpropagation through time."""
        n = self._n_hidden
        grads = {name: np.zeros_like(values) for name, values in self.weights.items()}

        def backprop_dense(
            name: str, layer_inputs: np.ndarray, error: np.ndarray
        ) -> np.ndarray:
            grads[name] += layer_inputs.T @ error
            grads[f"{name}_bias"] += error.sum(axis=0)
            return error @ self.weights[name].T

        embedded = self.embed(inputs)
        tapes = {direction: [] for direction in DIRECTIONS}
        states = [
            self._read(embedded, offsets, direction, tape)
            for direction, tape in tapes.items()
        ]
        features = np.hstack([embedded, *states])
        error = (sigmoid(self._dense("output", features)) - labels[:, None]) * (
            labels[:, None] != UNLABELLED
        )
        d_features = backprop_dense("output", features, error.astype(features.dtype))
        d_embedded, *d_states = np.split(d_features, [-2 * n, -n], axis=1)

        for direction, d_state in zip(DIRECTIONS, d_states, strict=True):
            d_next_state, d_next_cell = np.zeros(
                (2, len(offsets) - 1, n), embedded.dtype
            )
            for rows, step_inputs, prev_cell, gates, candidate, tanh_cell in reversed(
                tapes[direction]
            ):
                d_output = d_state[rows] + d_next_state[: len(rows)]
                d_cell = (
                    d_output * gates[:, 2 * n :] * (1 - tanh_cell**2)
                    + d_next_cell[: len(rows)]
                )
                d_gates = (
                    np.hstack(
                        [d_cell * candidate, d_cell * prev_cell, d_output * tanh_cell]
                    )
                    * gates
                    * (1 - gates)
                )
                d_candidate = d_cell * gates[:, :n] * (1 - candidate**2)
                d_inputs = backprop_dense(
                    direction,
                    step_inputs,
                    np.concatenate([d_gates, d_candidate], axis=1),
                )
                d_embedded[rows] += d_inputs[:, :-n]
                d_next_state[: len(rows)], d_next_cell[: len(rows)] = (
                    d_inputs[:, -n:],
                    d_cell * gates[:, n : 2 * n],
                )
        backprop_dense("embed", inputs, d_embedded * (1 - embedded**2))
        return grads

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        n_steps: int,
        batch_size: int = 32,
        seed: int = 0,
    ) -> None:
        """Train on (inputs, labels) sequences with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            inputs, labels = zip(
                *(examples[i] for i in rng.integers(len(examples), size=batch_size)),
                strict=True,
            )
            offsets = lengths_to_offsets([len(seq_labels) for seq_labels in labels])
            step_size = (
                0.02
                * (1 - step / (n_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                np.concatenate(inputs), offsets, np.concatenate(labels)
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
