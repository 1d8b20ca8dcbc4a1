"""A small bidirectional GRU that predicts class probabilities for every byte of a sequence.

The gates use a hard sigmoid and the candidate state uses softsign, which are much cheaper than sigmoid
and tanh. Both directions are computed in a single array, with the second reading the bytes in reverse.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

BYTE_VALUES = 256
UPDATE, RESET, CANDIDATE = range(3)

# Lower bound on gate activations, so that the hidden state always forgets distant context.
MIN_GATE = 0.125

# Number of bytes used to estimate the hidden state at a window boundary, and the tolerance for convergence.
WARMUP_STEPS = 128
STATE_TOLERANCE = 1e-3


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    inputs: np.ndarray  # (gate, direction * byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)


def init_weights(num_classes: int, num_units: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, with the update and reset gates centred on 0.5."""
    shapes = (
        (3, 2 * BYTE_VALUES, num_units),
        (3, 2, num_units, num_units),
        (2, num_classes, num_units),
        (num_classes, 1),
    )
    weights = Weights(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    weights.inputs[:CANDIDATE] += 0.5
    return weights


def predict(weights: Weights, sequences: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (position, class, sequence) for a matrix with one byte sequence per row."""
    return _predict_probabilities(
        weights, _forward(weights, _to_input_indices(sequences))
    )


def predict_chained(
    weights: Weights, windows: np.ndarray, continues: np.ndarray, at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Predict on long sequences split into ``windows``, where ``continues`` marks those that extend the previous one.

    Windows run in batches of ``at_once``, starting from estimates of their neighbours' final hidden states. Any
    window whose estimate was wrong is rerun from the computed states until all converge. Each batch yields its
    window indices and probabilities, so later results for a window supersede earlier ones.
    """

    def split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
        return [
            indices[start : start + at_once]
            for start in range(0, len(indices), at_once)
        ]

    def propagate_states() -> np.ndarray:
        forward_states = np.roll(final_states[0], 1, axis=0)
        backward_states = final_states[1] * continues[:, None]
        return np.stack(
            [forward_states * continues[:, None], np.roll(backward_states, -1, axis=0)]
        )

    final_states = np.zeros(
        (2, len(windows), weights.inputs.shape[-1]), weights.inputs.dtype
    )
    for batch in split_into_batches(np.flatnonzero(continues | np.roll(continues, -1))):
        final_states[:, batch] = _forward(
            weights, _to_input_indices(windows[batch])[-WARMUP_STEPS:]
        )[-1]
    initial_states = propagate_states()
    stale_indices = np.arange(len(windows))
    while len(stale_indices):
        for batch in split_into_batches(stale_indices):
            states = _forward(
                weights,
                _to_input_indices(windows[batch]),
                entering=initial_states[:, batch],
            )
            final_states[:, batch] = states[-1]
            yield batch, _predict_probabilities(weights, states)
        propagated_states = propagate_states()
        stale_indices = np.flatnonzero(
            np.abs(propagated_states - initial_states).max(axis=(0, 2))
            > STATE_TOLERANCE
        )
        initial_states[:, stale_indices] = propagated_states[:, stale_indices]


def compute_gradients(
    weights: Weights,
    sequences: np.ndarray,
    labels: np.ndarray,
    loss_mask: np.ndarray,
    entering: np.ndarray | int = 0,
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the masked mean cross-entropy through time, returning the gradients and final hidden states."""
    input_indices = _to_input_indices(sequences)
    cache = []
    states = _forward(weights, input_indices, cache, entering)
    d_logits = _predict_probabilities(weights, states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= loss_mask.T[:, None] / max(loss_mask.sum(), 1)
    d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_directional_logits.mT @ weights.outputs

    d_inputs, d_hidden_proj = np.empty(
        (2, len(input_indices), 3, *states.shape[1:]), states.dtype
    )
    d_next_state = np.zeros_like(states[0])
    for step in reversed(range(len(input_indices))):
        (update, reset, candidate), candidate_proj = cache[step]
        d_state = d_states[step] + d_next_state
        d_gates = d_inputs[step]
        d_gates[UPDATE] = (
            d_state * (candidate - states[step]) * ((update > MIN_GATE) & (update < 1))
        )
        d_gates[CANDIDATE] = d_state * update * (1 - np.abs(candidate)) ** 2
        d_gates[RESET] = (
            d_gates[CANDIDATE] * candidate_proj * ((reset > MIN_GATE) & (reset < 1))
        )
        d_hidden_proj[step] = d_gates
        d_hidden_proj[step, CANDIDATE] *= reset
        d_next_state = d_state * (1 - update) + (
            d_hidden_proj[step] @ weights.recurrent.mT
        ).sum(axis=0)

    num_units = states.shape[-1]
    flat_indices = (input_indices[..., None] * num_units + np.arange(num_units)).ravel()
    d_input_weights = [
        np.bincount(flat_indices, d_inputs[:, gate].ravel(), weights.inputs[gate].size)
        for gate in range(3)
    ]
    grads = Weights(
        inputs=np.reshape(d_input_weights, weights.inputs.shape),
        recurrent=(states[:-1, None].mT @ d_hidden_proj).sum(axis=0),
        outputs=(d_directional_logits @ states[1:]).sum(axis=0),
        bias=d_logits.sum(axis=(0, 2))[:, None],
    )
    return grads, states[-1]


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, ...]],
    steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train ``weights`` in place with Adam and linear learning rate decay. Batches hold ``compute_gradients`` inputs.

    Each batch starts from the previous batch's final hidden states, which usually come from a different class. This
    teaches the network to switch classes instead of keeping its initial prediction for the rest of a long sequence.
    """
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in weights] for _ in range(2)
    )
    states = np.zeros((2, 1, 1))
    for step, (sequences, labels, loss_mask) in zip(range(1, steps + 1), batches):
        grads, states = compute_gradients(
            weights, sequences, labels, loss_mask, states[:, : len(sequences)]
        )
        clip_divisor = max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def _to_input_indices(sequences: np.ndarray) -> np.ndarray:
    """Convert byte sequences to row indices into ``Weights.inputs``, with shape (step, direction, sequence)."""
    forward_indices = sequences.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([forward_indices, forward_indices[::-1] + BYTE_VALUES], axis=1)
    )


def _forward(
    weights: Weights,
    input_indices: np.ndarray,
    steps: list | None = None,
    entering: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the initial hidden state and the state after each step. ``steps`` collects activations for backpropagation."""
    scalar_type = weights.inputs.dtype.type
    states = np.zeros(
        (len(input_indices) + 1, *input_indices.shape[1:], weights.inputs.shape[-1]),
        scalar_type,
    )
    states[0] = entering
    for step_indices, state, next_state in zip(input_indices, states, states[1:]):
        gates = weights.inputs.take(step_indices, axis=1)
        hidden_proj = state @ weights.recurrent
        update_and_reset = gates[:CANDIDATE]
        candidate = gates[CANDIDATE]
        update_and_reset += hidden_proj[:CANDIDATE]
        update_and_reset.clip(
            scalar_type(MIN_GATE), scalar_type(1), out=update_and_reset
        )
        candidate += gates[RESET] * hidden_proj[CANDIDATE]
        candidate /= 1 + np.abs(candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= gates[UPDATE]
        next_state += state
        if steps is not None:
            steps.append((gates, hidden_proj[CANDIDATE]))
    return states


def _predict_probabilities(weights: Weights, states: np.ndarray) -> np.ndarray:
    directional_logits = weights.outputs @ states[1:].mT
    logits = directional_logits[:, 0] + directional_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
