"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Both directions run in one loop: arrays have a direction axis of size two, and the second direction reads its window
in reverse. The gate order is reset, update, candidate (Cho et al., 2014).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_ADAM_DECAYS = 0.9, 0.99


class Network(NamedTuple):
    inputs: np.ndarray
    """Input weights, indexed by (gate, 256 * direction + byte, unit)."""
    recurrent: np.ndarray
    """Recurrent weights, indexed by (gate, direction, previous state unit, unit)."""
    readout: np.ndarray
    """Output weights, indexed by (direction, class, unit)."""
    bias: np.ndarray
    """Output bias of shape (classes, 1). The last axis broadcasts over windows."""


def init_network(num_classes: int, units: int, rng: np.random.Generator) -> Network:
    return Network(
        inputs=rng.normal(0, 0.1, (3, 512, units)).astype(np.float32),
        recurrent=rng.normal(0, units**-0.5, (3, 2, units, units)).astype(np.float32),
        readout=rng.normal(0, units**-0.5, (2, num_classes, units)).astype(np.float32),
        bias=np.zeros((num_classes, 1), np.float32),
    )


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs`` with axes (step, direction, window)."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _scaled_sigmoid_inplace(values: np.ndarray, scale: float) -> None:
    """Compute ``scale * sigmoid(scale * x)`` in place. With a scale of 2, this equals ``tanh(x) + 1``."""
    values *= -scale
    np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _step(
    network: Network, input_ids: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next hidden state, the gate activations, and the candidate's recurrent term before reset gating."""
    gates = network.inputs.take(input_ids, axis=1)
    hidden_proj = state @ network.recurrent
    gates[:2] += hidden_proj[:2]
    _scaled_sigmoid_inplace(gates[:2], 1)
    reset, update, candidate = gates
    candidate += reset * hidden_proj[2]
    _scaled_sigmoid_inplace(candidate, 2)
    candidate -= 1
    return candidate + update * (state - candidate), gates, hidden_proj[2]


def _softmax(direction_logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Align the forward and backward logits by position, sum them with the bias, and apply softmax."""
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(axis=1, keepdims=True)


def _initial_state(network: Network, windows: np.ndarray) -> np.ndarray:
    return np.zeros((2, len(windows), network.inputs.shape[-1]), network.inputs.dtype)


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with axes (position, class, window), given a matrix with one byte window per row."""
    state = _initial_state(network, windows)
    direction_logits = np.empty(
        (windows.shape[1], 2, len(network.bias), len(windows)), state.dtype
    )
    with np.errstate(over="ignore"):
        for step, input_ids in enumerate(_input_indices(windows)):
            state, _, _ = _step(network, input_ids, state)
            np.matmul(network.readout, state.mT, out=direction_logits[step])
    return _softmax(direction_logits, network.bias)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Network:
    """Compute gradients of each position's cross-entropy against its window's label, weighted by window and position."""
    input_ids = _input_indices(windows)
    states = [_initial_state(network, windows)]
    activations = []
    with np.errstate(over="ignore"):
        for step_ids in input_ids:
            state, gates, candidate_proj = _step(network, step_ids, states[-1])
            states.append(state)
            activations.append((gates, candidate_proj))
    states = np.stack(states)

    d_logits = _softmax(network.readout @ states[1:].mT, network.bias)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= weights.T[:, None]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_outputs = d_direction_logits.mT @ network.readout

    d_gates = np.empty((len(input_ids), 3, *states[0].shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(input_ids))):
        ((reset, update, candidate), candidate_proj), prev_state = (
            activations[step],
            states[step],
        )
        d_state += d_outputs[step]
        d_candidate = d_state * (1 - update)
        d_gates[step, 2] = d_candidate_preact = d_candidate * (
            1 - candidate * candidate
        )
        d_gates[step, 1] = d_candidate * (prev_state - candidate) * update
        d_gates[step, 0] = d_candidate_preact * candidate_proj * reset * (1 - reset)
        d_hidden_proj = d_gates[step].copy()
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ network.recurrent.mT).sum(axis=0)

    d_inputs = np.empty_like(network.inputs)
    for gate, unit in np.ndindex(3, d_inputs.shape[-1]):
        d_inputs[gate, :, unit] = np.bincount(
            input_ids.ravel(), d_gates[:, gate, ..., unit].ravel(), 512
        )
    return Network(
        d_inputs,
        d_recurrent,
        (d_direction_logits @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> None:
    """Train the network in place using Adam with gradient norm clipping.

    Each step consumes one learning rate and one batch of ``compute_gradients`` arguments.
    """
    beta1, beta2 = _ADAM_DECAYS
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in _ADAM_DECAYS
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        grads = compute_gradients(network, *batch)
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - beta1) * (grad / clip_divisor - m)
            v += (1 - beta2) * (np.square(grad / clip_divisor) - v)
            param -= (
                lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-7)
            )
