"""A small bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are concatenated as rows of ``inputs`` and delimited by ``offsets``. They are processed
as one batch, in both directions at once, without padding.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tenantry.llm.batches import counts_to_offsets
from tenantry.llm.boosting import sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = np.array([[0], [1]])


def init_weights(
    n_inputs: int, dense: int, hidden: int, random: np.random.Generator
) -> Weights:
    """Randomly initialise the dense layer, the LSTM gates for both directions and the output layer.

    The output layer takes the dense activations and both hidden states as input.
    """
    shapes = {
        "dense": (n_inputs, dense),
        "gates": (2, dense + hidden, 4 * hidden),
        "output": (dense + 2 * hidden, 1),
    }
    weights = {
        name: random.normal(0, shape[-2] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    weights |= {
        f"{name}_bias": np.zeros((*shape[:-2], 1, shape[-1]))
        for name, shape in shapes.items()
    }
    # Initialise the forget gate bias to 1 so that cell state is retained early in training.
    weights["gates_bias"][..., :hidden] = 1
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict(weights: Weights, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of ``inputs``."""
    return sigmoid(
        _encode(weights, inputs, offsets) @ weights["output"] + weights["output_bias"]
    ).ravel()


def compute_gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    tape, n_dense = [], weights["dense"].shape[1]
    encoded = _encode(weights, inputs, offsets, tape)
    d_logits = (
        sigmoid(encoded @ weights["output"] + weights["output_bias"]) - labels[:, None]
    ) / len(labels)
    d_dense, d_outputs = np.hsplit(d_logits @ weights["output"].T, [n_dense])
    d_outputs = np.stack(np.hsplit(d_outputs, 2))
    d_state, d_cell = np.zeros(
        (2, 2, len(offsets) - 1, d_outputs.shape[2]), encoded.dtype
    )
    d_lstm_inputs = np.zeros((2, *d_dense.shape), encoded.dtype)
    d_gates = np.zeros_like(weights["gates"])
    d_gates_bias = np.zeros_like(weights["gates_bias"])
    for (
        rows,
        gate_inputs,
        forget_gate,
        input_gate,
        output_gate,
        candidate,
        prev_cell,
        cell_tanh,
    ) in reversed(tape):
        n_active = rows.shape[1]
        d_new_state = d_outputs[_DIRECTIONS, rows] + d_state[:, :n_active]
        d_new_cell = d_cell[:, :n_active] + d_new_state * output_gate * (
            1 - cell_tanh**2
        )
        d_preactivations = [
            d_new_cell * prev_cell * forget_gate * (1 - forget_gate),
            d_new_cell * candidate * input_gate * (1 - input_gate),
            d_new_state * cell_tanh * output_gate * (1 - output_gate),
            d_new_cell * input_gate * (1 - candidate**2),
        ]
        d_preactivations = np.concatenate(d_preactivations, axis=2)
        d_gates += gate_inputs.mT @ d_preactivations
        d_gates_bias += d_preactivations.sum(axis=1, keepdims=True)
        d_gate_inputs = d_preactivations @ weights["gates"].mT
        d_lstm_inputs[_DIRECTIONS, rows], d_state[:, :n_active] = (
            d_gate_inputs[..., :n_dense],
            d_gate_inputs[..., n_dense:],
        )
        d_cell[:, :n_active] = d_new_cell * forget_gate
    d_dense = (d_dense + d_lstm_inputs.sum(axis=0)) * (encoded[:, :n_dense] > 0)
    return {
        "dense": inputs.T @ d_dense,
        "dense_bias": d_dense.sum(axis=0, keepdims=True),
        "gates": d_gates,
        "gates_bias": d_gates_bias,
        "output": encoded.T @ d_logits,
        "output_bias": d_logits.sum(axis=0, keepdims=True),
    }


def fit(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int = 500,
    batch_size: int = 32,
) -> Weights:
    """Train on ``(inputs, labels)`` pairs using Adam with linear learning rate decay. Training is deterministic."""
    random = np.random.default_rng(0)
    weights = init_weights(sequences[0][0].shape[1], dense=32, hidden=16, random=random)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        inputs, labels = zip(
            *(sequences[i] for i in random.integers(len(sequences), size=batch_size)),
            strict=True,
        )
        gradients = compute_gradients(
            weights,
            np.concatenate(inputs),
            counts_to_offsets([*map(len, labels)]),
            np.concatenate(labels),
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-7)
            )
    return weights


def _iter_time_steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each time step.

    Sequences are sorted by descending length, so the active ones always form a prefix of the batch.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][order]
    lengths = np.diff(offsets)[order]
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
    ):
        yield np.stack(
            [
                starts[:n_active] + step,
                starts[:n_active] + lengths[:n_active] - 1 - step,
            ]
        )


def _encode(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return each row's dense activations concatenated with its forward and backward hidden states.

    If ``tape`` is given, the intermediate values needed for backpropagation are appended to it.
    """
    dense = np.maximum(inputs @ weights["dense"] + weights["dense_bias"], 0)
    hidden = weights["gates"].shape[2] // 4
    state = cell = np.zeros((2, len(offsets) - 1, hidden), dense.dtype)
    outputs = np.zeros((2, len(inputs), hidden), dense.dtype)
    for rows in _iter_time_steps(offsets):
        prev_cell = cell[:, : rows.shape[1]]
        gate_inputs = np.concatenate([dense[rows], state[:, : rows.shape[1]]], axis=2)
        preactivations = gate_inputs @ weights["gates"] + weights["gates_bias"]
        gates = sigmoid(preactivations[..., : 3 * hidden])
        candidate = np.tanh(preactivations[..., 3 * hidden :])
        forget_gate = gates[..., :hidden]
        input_gate = gates[..., hidden : 2 * hidden]
        output_gate = gates[..., 2 * hidden :]
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        outputs[_DIRECTIONS, rows] = state = output_gate * cell_tanh
        if tape is not None:
            tape.append(
                (
                    rows,
                    gate_inputs,
                    forget_gate,
                    input_gate,
                    output_gate,
                    candidate,
                    prev_cell,
                    cell_tanh,
                )
            )
    return np.concatenate([dense, *outputs], axis=1)
