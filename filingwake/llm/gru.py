"""Executor-side NumPy kernels for the language model: a gated recurrent unit (GRU) with a class-factored softmax.

A symbol's id is its class times `CLASS_SIZE` plus its index within the class, and its probability is
P(class | state) * P(index | class, state). This requires 128 outputs per token instead of 4,096.

Sequences are batched into parallel lanes. The last axis of an array is the lane or token axis.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from filingwake.llm import arrays

N_CLASSES = CLASS_SIZE = 64
N_SYMBOLS = N_CLASSES * CLASS_SIZE

# End-of-document symbol. It is also the first input of the next document, and resets the hidden state.
END = 0

_MAX_TRAINING_LANES = 256
_MIN_UPDATES = 250
_SCORING_LANES = 512
_TOKENS_PER_SCORING_WINDOW = 4096
_ADAM_MOMENTUM = 0.9
_ADAM_DECAY = 0.99
_ADAM_EPSILON = 1e-5


class Weights(NamedTuple):
    """Model parameters. Gates are stacked as reset, update, candidate; each output layer's last column is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_place: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def like(self, flat_params: np.ndarray) -> "Weights":
        """Return weights of the same shapes as these, as views into `flat_params`."""
        chunks = np.split(flat_params, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(
                chunk.reshape(param.shape)
                for chunk, param in zip(chunks, self, strict=True)
            )
        )


def init_weights(counts: np.ndarray, width: int, seed: int) -> Weights:
    """Initialize the gates randomly and the output layers to predict the unigram distribution of `counts`."""
    rng = np.random.default_rng(seed)
    counts = counts.reshape(N_CLASSES, CLASS_SIZE) + 1e-9
    class_weights = np.zeros((N_CLASSES, width + 1))
    in_class_weights = np.zeros((N_CLASSES, CLASS_SIZE, width + 1))
    class_weights[:, -1] = np.log(counts.sum(1) / counts.sum())
    in_class_weights[:, :, -1] = np.log(counts / counts.sum(1, keepdims=True))
    gate_bias = np.zeros((3 * width, 1))
    # Vary the update gate bias so that the units' initial timescales range from one token to dozens.
    gate_bias[width : 2 * width, 0] = np.linspace(-1, 3, width)
    gate_weights = rng.normal(0, width**-0.5, (2, 3 * width, width))
    params = [
        rng.normal(0, 0.3, (N_SYMBOLS, width)),
        *gate_weights,
        gate_bias,
        class_weights,
        in_class_weights,
    ]
    return Weights(*(param.astype(np.float32) for param in params))


class _ForwardTrace(NamedTuple):
    embedded: np.ndarray
    goes_on: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


def _forward_pass(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> _ForwardTrace:
    """Run the GRU over a window of inputs, shaped (steps, lanes), starting from `state`."""
    width = len(state)
    embedded = weights.embedding[inputs]
    state_mask = (inputs != END).astype(state.dtype)
    gates = weights.from_input @ embedded.transpose(0, 2, 1) + weights.gate_bias
    state_projs = np.empty_like(gates)
    prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
    for step in range(len(inputs)):
        state = np.multiply(state, state_mask[step], out=prev_states[step])
        state_proj = np.matmul(weights.from_state, state, out=state_projs[step])
        sigmoid_gates = gates[step, : 2 * width]
        candidate = gates[step, 2 * width :]
        sigmoid_gates[:] = 0.5 + 0.5 * np.tanh(
            0.5 * (sigmoid_gates + state_proj[: 2 * width])
        )
        np.tanh(
            candidate + sigmoid_gates[:width] * state_proj[2 * width :], out=candidate
        )
        state = np.add(
            candidate, sigmoid_gates[width:] * (state - candidate), out=states[step]
        )
    return _ForwardTrace(embedded, state_mask, prev_states, gates, state_projs, states)


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for a window. Tokens are sorted by class so each class needs one matmul."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        classes, in_class_indices = np.divmod(targets.ravel(), CLASS_SIZE)
        self.order = np.argsort(classes, kind="stable")
        self.classes, self.places = classes[self.order], in_class_indices[self.order]
        self.groups = [
            (self.classes[a], slice(a, b))
            for a, b in pairwise(arrays.run_offsets(self.classes).tolist())
        ]
        features = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        features[:, :, :-1] = states.transpose(0, 2, 1)
        self.features = features.reshape(targets.size, -1).take(self.order, axis=0)

        self.class_odds = weights.to_class @ self.features.T
        self.place_odds = np.empty((CLASS_SIZE, targets.size), states.dtype)
        for class_id, tokens in self.groups:
            np.matmul(
                weights.to_place[class_id],
                self.features[tokens].T,
                out=self.place_odds[:, tokens],
            )
        self.log_probabilities = np.empty(targets.shape)
        sorted_log_probs = _softmax_in_place(
            self.class_odds, self.classes
        ) + _softmax_in_place(self.place_odds, self.places)
        self.log_probabilities.ravel()[self.order] = sorted_log_probs


def _softmax_in_place(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the log probability of each column's target."""
    logits -= logits.max(0)
    target_logits = logits[targets, np.arange(len(targets))]
    exp_sums = np.exp(logits, out=logits).sum(0)
    logits *= 1 / exp_sums
    return target_logits - np.log(exp_sums)


def compute_window_gradient(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return a window's mean negative log-likelihood, its gradient truncated at the window start, and the final state."""
    width = len(state)
    trace = _forward_pass(weights, inputs, state)
    output = _HierarchicalSoftmax(weights, trace.states, targets)

    d_class_logits = output.class_odds
    d_in_class_logits = output.place_odds
    d_class_logits[output.classes, np.arange(targets.size)] -= 1
    d_in_class_logits[output.places, np.arange(targets.size)] -= 1
    d_in_class_weights = np.zeros_like(weights.to_place)
    d_features = d_class_logits.T @ weights.to_class
    for class_id, tokens in output.groups:
        d_in_class_weights[class_id] = (
            d_in_class_logits[:, tokens] @ output.features[tokens]
        )
        d_features[tokens] += (
            d_in_class_logits[:, tokens].T @ weights.to_place[class_id]
        )
    d_states = np.empty_like(d_features)
    d_states[output.order] = d_features
    d_states = d_states.reshape(*targets.shape, -1)[:, :, :-1].transpose(0, 2, 1)

    # Derivatives of the new state w.r.t. the gate pre-activations; the loop scales them by each step's upstream gradient.
    reset, update, candidate = np.split(trace.gates, 3, axis=1)
    candidate_deriv = (1 - update) * (1 - candidate * candidate)
    update_deriv = (trace.before - candidate) * update * (1 - update)
    reset_deriv = candidate_deriv * trace.recalled[:, 2 * width :] * reset * (1 - reset)
    d_input_projs = np.stack([reset_deriv, update_deriv, candidate_deriv], axis=1)
    d_state_projs = np.stack(
        [reset_deriv, update_deriv, candidate_deriv * reset], axis=1
    )
    d_state = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        d_state += d_states[step]
        d_input_projs[step] *= d_state
        d_state_projs[step] *= d_state
        d_state = d_state * update[step] + weights.from_state.T @ d_state_projs[
            step
        ].reshape(3 * width, -1)
        d_state *= trace.goes_on[step]
    d_input_projs = d_input_projs.reshape(trace.gates.shape)
    d_state_projs = d_state_projs.reshape(trace.gates.shape)

    d_embedding = np.zeros_like(weights.embedding)
    flat_indices = inputs.astype(np.intp)[:, :, None] * width + np.arange(width)
    np.add.at(
        d_embedding.ravel(),
        flat_indices.ravel(),
        (d_input_projs.transpose(0, 2, 1) @ weights.from_input).ravel(),
    )
    grads = (
        d_embedding,
        (d_input_projs @ trace.embedded).sum(0),
        (d_state_projs @ trace.before.transpose(0, 2, 1)).sum(0),
        d_input_projs.sum(0).sum(1, keepdims=True),
        d_class_logits @ output.features,
        d_in_class_weights,
    )
    return (
        -output.log_probabilities.mean(),
        Weights(*(grad / targets.size for grad in grads)),
        trace.states[-1],
    )


def train(
    weights: Weights, symbols: np.ndarray, window: int, learning_rate: float
) -> Weights:
    """Run one epoch of Adam over concatenated documents, truncating backpropagation through time at `window` tokens."""
    n_lanes = int(
        np.clip(len(symbols) // (window * _MIN_UPDATES), 1, _MAX_TRAINING_LANES)
    )
    # Pad the last lane by wrapping around to the start of the text.
    stream = np.resize(symbols, -(len(symbols) // -n_lanes) * n_lanes)
    inputs, targets = (
        sequence.reshape(n_lanes, -1).T
        for sequence in (np.insert(stream[:-1], 0, END), stream)
    )

    flat_params = weights.flat()
    weights = weights.like(flat_params)
    first_moment, second_moment = np.zeros((2, len(flat_params)), flat_params.dtype)
    state = np.zeros((weights.from_state.shape[1], n_lanes), flat_params.dtype)
    windows = list(_windows(len(inputs), window))
    # Smaller batches give noisier gradients, so scale the learning rate down when there are few lanes.
    peak_lr = learning_rate * (n_lanes / _MAX_TRAINING_LANES) ** 0.5
    for iteration, steps in enumerate(windows):
        _, gradient, state = compute_window_gradient(
            weights, inputs[steps], targets[steps], state
        )
        gradient = gradient.flat()
        first_moment += (1 - _ADAM_MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _ADAM_DECAY) * (
            gradient * gradient + _ADAM_EPSILON**2 - second_moment
        )
        bias_correction = (1 - _ADAM_DECAY ** (iteration + 1)) ** 0.5 / (
            1 - _ADAM_MOMENTUM ** (iteration + 1)
        )
        flat_params -= (
            peak_lr
            * (1 - iteration / len(windows))
            * bias_correction
            * first_moment
            / np.sqrt(second_moment)
        )
    return weights


def compute_log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each document's total log-likelihood (natural log), carrying the hidden state across windows."""
    lengths = np.diff(offsets)
    n_lanes = int(min(_SCORING_LANES, len(symbols) // lengths.max()))
    # Pack documents greedily, longest first, appending each to the shortest lane.
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    start_steps, doc_lanes = np.empty((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths).tolist():
        start_steps[doc_index], doc_lanes[doc_index] = lane_length, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (lane_length + int(lengths[doc_index]), lane))
    flat_indices = arrays.concat_ranges(start_steps, lengths) * n_lanes + np.repeat(
        doc_lanes, lengths
    )
    packed = np.full((max(lane_heap)[0] + 1, n_lanes), END, symbols.dtype)
    inputs, targets = packed[:-1], packed[1:]
    targets.ravel()[flat_indices] = symbols

    log_probs = np.empty(targets.shape, np.float32)
    state = np.zeros((weights.from_state.shape[1], n_lanes), weights.from_state.dtype)
    for steps in _windows(len(inputs), _TOKENS_PER_SCORING_WINDOW // n_lanes):
        states = _forward_pass(weights, inputs[steps], state).states
        log_probs[steps], state = (
            _HierarchicalSoftmax(weights, states, targets[steps]).log_probabilities,
            states[-1],
        )
    return arrays.row_sums(log_probs.ravel()[flat_indices], offsets, np.float64)


def _windows(n_steps: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_steps, size))
