"""NumPy implementation of a bidirectional GRU (Cho et al. 2014) for byte-level sequence labeling.

Text windows are processed in batches. Token arrays are time-major, with one row per position and
one column per window.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token for positions past the end of the text. It leaves the hidden state unchanged.
PAD = 256

LEARNING_RATE = 0.03
MAX_GRADIENT_NORM = 1.0

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """Model weights. The first three fields have one entry per direction. Gate order is update, reset, candidate."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    state: np.ndarray


def init_network(n_labels: int, hidden_size: int, rng: np.random.Generator) -> Network:
    embedding = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
    # Bias the update gates for initial time scales of 1 to about 20 bytes, and force them to zero for padding.
    embedding[:, 0] += np.linspace(-1.5, 1, hidden_size)
    embedding[:, 0, PAD] = -1000
    recurrent, readout = (
        rng.normal(0, hidden_size**-0.5, (2, *shape, hidden_size))
        for shape in ((3, hidden_size), (n_labels,))
    )
    bias = np.zeros((n_labels, 1))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (embedding, recurrent, readout, bias)
        )
    )


def predict_position_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape ``(n_positions, n_labels, n_windows)``."""
    logits = np.tile(network.bias, (len(tokens), 1, tokens.shape[1]))
    for direction, order in enumerate(_DIRECTION_SLICES):
        for position_logits, step in zip(
            logits[order], _forward_steps(network, direction, tokens[order])
        ):
            position_logits += network.readout[direction] @ step.state.T
    return _softmax(logits)


def loss_and_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean cross-entropy over non-padding positions, and its gradients by backpropagation through time."""
    passes = [
        list(_forward_steps(network, direction, tokens[order]))
        for direction, order in enumerate(_DIRECTION_SLICES)
    ]
    states = [
        np.stack([step.state for step in steps])[order]
        for steps, order in zip(passes, _DIRECTION_SLICES)
    ]
    errors = _softmax(
        network.bias
        + sum(readout @ state.mT for readout, state in zip(network.readout, states))
    )
    loss_weights = ((tokens != PAD) / (tokens != PAD).sum()).astype(errors.dtype)
    positions, windows = np.indices(tokens.shape)
    loss = -float(
        (np.log(errors[positions, labels, windows] + 1e-30) * loss_weights).sum()
    )
    errors[positions, labels, windows] -= 1
    errors *= loss_weights[:, None]

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = errors.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTION_SLICES):
        grads.readout[direction] = (errors @ states[direction]).sum(axis=0)
        state_grads = errors[order].mT @ network.readout[direction]
        gate_grads, recurrent_grad = _backward(
            network.recurrent[direction], passes[direction], state_grads
        )
        grads.recurrent[direction] = recurrent_grad
        one_hot = (np.arange(PAD + 1)[:, None] == tokens[order].ravel()).astype(
            errors.dtype
        )
        grads.embedding[direction] = one_hot @ gate_grads.reshape(3, tokens.size, -1)
    return loss, grads


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray]], n_steps: int
) -> None:
    """Train in place on ``(tokens, labels)`` batches using Adam, with the learning rate decaying linearly to zero."""
    first_moments, second_moments = (
        Network(*map(np.zeros_like, network)) for _ in range(2)
    )
    for step, (tokens, labels) in zip(range(1, n_steps + 1), batches):
        _, grads = loss_and_gradients(network, tokens, labels)
        clip_factor = max(
            np.sqrt(sum((grad**2).sum() for grad in grads)) / MAX_GRADIENT_NORM, 1
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_factor - first_moment)
            second_moment += 0.01 * ((grad / clip_factor) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward_steps(
    network: Network, direction: int, tokens: np.ndarray
) -> Iterator[_Step]:
    embedding = network.embedding[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((tokens.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for step_tokens in tokens:
        prev_state = state
        gates = embedding.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent
        # The update and reset gates are sigmoids, computed in place as (1 + tanh) / 2.
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = candidate - prev_state
        state *= update
        state += prev_state
        yield _Step(prev_state, hidden_proj[2], gates, state)


def _backward(
    recurrent: np.ndarray, steps: list[_Step], state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients to the gate inputs at each position and to the recurrent weights."""
    gate_grads = np.empty((3, *state_grads.shape), recurrent.dtype)
    recurrent_grad = np.zeros_like(recurrent)
    grad_from_next = 0
    for position in reversed(range(len(steps))):
        prev_state, hidden_proj, (update, reset, candidate), _ = steps[position]
        state_grad = state_grads[position] + grad_from_next
        candidate_grad = state_grad * update * (1 - candidate**2)
        update_grad = state_grad * (candidate - prev_state) * 2 * update * (1 - update)
        reset_grad = candidate_grad * hidden_proj * 2 * reset * (1 - reset)
        gate_grads[:, position] = hidden_proj_grads = np.array(
            [update_grad, reset_grad, candidate_grad]
        )
        hidden_proj_grads[2] *= reset
        recurrent_grad += prev_state.T @ hidden_proj_grads
        grad_from_next = state_grad * (1 - update) + (
            hidden_proj_grads @ recurrent.mT
        ).sum(axis=0)
    return gate_grads, recurrent_grad


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
