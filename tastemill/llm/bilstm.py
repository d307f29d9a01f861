"""A bidirectional LSTM for binary sequence labelling over ragged arrays."""

from typing import NamedTuple

import numpy as np

from tastemill.llm.adam import Weights, sigmoid
from tastemill.llm.arrays import timestep_indices

_DIRECTIONS = ("forward", "backward")


class _StepCache(NamedTuple):
    positions: np.ndarray
    seen: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray


def init_weights(n_inputs: int, width: int, rng: np.random.Generator) -> Weights:
    """Initialize a projection to ``width``, an LSTM of that width per direction, and a logistic head over all three."""

    def sample_normal(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (n_rows, n_columns))

    weights = {
        "embed": sample_normal(n_inputs, width, 0.05),
        "read": sample_normal(3 * width, 1, 0.1),
    }
    for direction in _DIRECTIONS:
        weights[direction] = sample_normal(2 * width, 4 * width, (2 * width) ** -0.5)
        # Layout: input, forget and output gates, then the cell candidate. A forget bias of 1 helps retain cell state.
        weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], width)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict(weights: Weights, projected: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each element's positive-class probability. ``projected`` is ``inputs @ weights["embed"]``."""
    return sigmoid(
        _compute_hidden_states(weights, np.tanh(projected), offsets) @ weights["read"]
    )[:, 0]


def gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    embedded = np.tanh(inputs @ weights["embed"])
    caches = {direction: [] for direction in _DIRECTIONS}
    hidden_states = _compute_hidden_states(weights, embedded, offsets, caches)
    d_logits = (sigmoid(hidden_states @ weights["read"]) - labels[:, None]) / len(
        labels
    )
    d_embedded, *d_outputs = np.split(d_logits * weights["read"].T, 3, axis=1)
    grads = {"read": hidden_states.T @ d_logits}
    width = embedded.shape[1]
    for direction, d_output in zip(_DIRECTIONS, d_outputs):
        d_hidden_next, d_cell_next = np.zeros((2, len(offsets), width), inputs.dtype)
        d_preactivations, lstm_inputs = (
            np.empty((len(inputs), n_blocks * width), inputs.dtype)
            for n_blocks in (4, 2)
        )
        for step in reversed(caches[direction]):
            batch_size = len(step.positions)
            input_gate, forget_gate, output_gate = (
                step.gates[:, gate * width : (gate + 1) * width] for gate in range(3)
            )
            d_hidden = d_hidden_next[:batch_size] + d_output[step.positions]
            d_cell = d_cell_next[:batch_size] + d_hidden * output_gate * (
                1 - step.squashed**2
            )
            d_gates = np.hstack(
                [
                    d_cell * step.proposal,
                    d_cell * step.cell_before,
                    d_hidden * step.squashed,
                ]
            )
            d_step_preactivations = np.hstack(
                [
                    d_gates * step.gates * (1 - step.gates),
                    d_cell * input_gate * (1 - step.proposal**2),
                ]
            )
            d_hidden_next[:batch_size], d_cell_next[:batch_size] = (
                d_step_preactivations @ weights[direction][width:].T,
                d_cell * forget_gate,
            )
            d_preactivations[step.positions], lstm_inputs[step.positions] = (
                d_step_preactivations,
                step.seen,
            )
        grads |= {
            direction: lstm_inputs.T @ d_preactivations,
            f"{direction}_bias": d_preactivations.sum(axis=0),
        }
        d_embedded += d_preactivations @ weights[direction][:width].T
    return grads | {"embed": inputs.T @ (d_embedded * (1 - embedded**2))}


def _compute_hidden_states(
    weights: Weights,
    embedded: np.ndarray,
    offsets: np.ndarray,
    caches: dict[str, list[_StepCache]] | None = None,
) -> np.ndarray:
    """Concatenate each embedding with both LSTM outputs, saving activations for backprop in ``caches`` if given."""
    width = embedded.shape[1]
    outputs = np.empty((2, *embedded.shape), embedded.dtype)
    for direction, output in zip(_DIRECTIONS, outputs):
        hidden = cell = np.zeros((len(offsets), width), embedded.dtype)
        for positions in timestep_indices(offsets, backward=direction == "backward"):
            lstm_inputs = np.hstack([embedded[positions], hidden[: len(positions)]])
            prev_cell = cell[: len(positions)]
            preactivations = (
                lstm_inputs @ weights[direction] + weights[f"{direction}_bias"]
            )
            gates = sigmoid(preactivations[:, : 3 * width])
            cell_candidate = np.tanh(preactivations[:, 3 * width :])
            cell = (
                gates[:, :width] * cell_candidate
                + gates[:, width : 2 * width] * prev_cell
            )
            cell_tanh = np.tanh(cell)
            output[positions] = hidden = gates[:, 2 * width :] * cell_tanh
            if caches:
                caches[direction].append(
                    _StepCache(
                        positions,
                        lstm_inputs,
                        gates,
                        cell_candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
    return np.hstack([embedded, *outputs])
