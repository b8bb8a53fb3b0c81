"""A GRU language model over a small symbol vocabulary, with a class-factored softmax.

The input is a token stream in which each document ends with ``END_SYMBOL``, which also resets the hidden state.
The stream is split into sequences that run as a batch, one window at a time, carrying state between windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillsight.llm.adam import Adam

END_SYMBOL = 0
# Sized so that the intermediate arrays fit in the CPU cache.
_TOKENS_PER_WINDOW = 8192
_MIN_UPDATES_PER_EPOCH = 100


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Symbol ``s`` is member ``s % members`` of class ``s // members``."""

    hidden: int = 16
    classes: int = 32
    members: int = 32
    backpropagation_steps: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.members


class _Weights(NamedTuple):
    """Views into a flat parameter array. The last column of each output matrix is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray

    @staticmethod
    def shapes(shape: NetworkShape) -> list[tuple[int, ...]]:
        hidden = shape.hidden
        recurrent_shapes = [
            (shape.symbols, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        return [
            *recurrent_shapes,
            (shape.classes, hidden + 1),
            (shape.classes, shape.members, hidden + 1),
        ]

    @classmethod
    def within(cls, values: np.ndarray, shape: NetworkShape) -> "_Weights":
        shapes = cls.shapes(shape)
        parts = np.split(values, np.cumsum([np.prod(dims) for dims in shapes]))
        return cls(*(part.reshape(dims) for part, dims in zip(parts, shapes)))


class _ForwardCache(NamedTuple):
    """A window's activations, cached for the backward pass. Arrays are indexed by (step, unit, sequence)."""

    embedded: np.ndarray
    carried: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Network:
    """A GRU that stores its weights in the flat array ``values`` to simplify parameter averaging."""

    def __init__(self, shape: NetworkShape, values: np.ndarray):
        self.shape = shape
        self.values = values.astype(np.float32)
        self._weights = _Weights.within(self.values, shape)

    def __reduce__(self):
        return Network, (self.shape, self.values)

    @classmethod
    def untrained(cls, shape: NetworkShape, frequencies: np.ndarray) -> "Network":
        """Initialise a network that predicts the given unigram frequencies regardless of context."""
        n_params = sum(np.prod(dims) for dims in _Weights.shapes(shape))
        network = cls(shape, np.random.default_rng(0).normal(0, 0.1, n_params))
        weights = network._weights
        freqs_by_class = frequencies.reshape(shape.classes, shape.members)
        weights.to_class[:], weights.to_member[:] = 0, 0
        weights.to_class[:, -1], weights.to_member[..., -1] = np.log(
            freqs_by_class.sum(axis=1)
        ), np.log(freqs_by_class)
        # Spread the update gate biases so initial memory timescales range from a couple of tokens to a few dozen.
        weights.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            0, 3, shape.hidden
        )
        return network

    def train(self, stream: np.ndarray, optimiser: Adam, learning_rate: float) -> None:
        """Train for one epoch, with one update per window of ``backpropagation_steps``."""
        steps = self.shape.backpropagation_steps
        batch_size = np.clip(
            len(stream) // (steps * _MIN_UPDATES_PER_EPOCH),
            1,
            _TOKENS_PER_WINDOW // steps,
        )
        offsets = len(stream) * np.arange(batch_size + 1) // batch_size
        for inputs, positions, mask, cache in self._read(stream, offsets, steps):
            optimiser.step(
                [
                    self._gradient(inputs, stream[positions], mask, cache)
                    / len(positions)
                ],
                learning_rate,
            )

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, given the preceding tokens in its document."""
        split_points = np.linspace(
            0, len(stream), _TOKENS_PER_WINDOW // self.shape.backpropagation_steps + 1
        )
        log_probs = np.zeros(len(stream), np.float32)
        for _, positions, mask, cache in self._read(
            stream, np.unique(offsets[np.searchsorted(offsets, split_points)])
        ):
            output = _SoftmaxOutput(
                self._weights, cache.states, mask, stream[positions]
            )
            log_probs[positions[output.order]] = output.log_likelihoods
        return log_probs

    def _read(
        self, stream: np.ndarray, offsets: np.ndarray, steps: int | None = None
    ) -> Iterator[tuple]:
        """Yield each window's inputs by (step, sequence), target positions, valid-token mask and forward cache."""
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[:-1][longest_first]
        ends = offsets[1:][longest_first]
        state = np.zeros((self.shape.hidden, len(starts)), np.float32)
        while batch_size := np.count_nonzero(starts < ends):
            length = min(steps or _TOKENS_PER_WINDOW // batch_size, ends[0] - starts[0])
            positions = starts[:batch_size] + np.arange(length)[:, None]
            mask = positions < ends[:batch_size]
            # The stream ends with END_SYMBOL, so wrapping around supplies the input for its first token.
            inputs = stream.take(positions - 1, mode="wrap")
            cache = self._forward(inputs, state[:, :batch_size])
            yield inputs, positions[mask], mask, cache
            starts, state = starts + length, cache.states[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, hidden = self._weights, self.shape.hidden
        embedded = weights.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        gates = weights.from_input @ embedded
        gates += weights.gate_bias
        state_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), np.float32)
        for step, state_mask in enumerate((inputs != END_SYMBOL).astype(np.float32)):
            prev_state = np.multiply(state, state_mask, out=prev_states[step])
            state_proj = np.matmul(
                weights.from_state, prev_state, out=state_projs[step]
            )
            sigmoid_gates = gates[step, : 2 * hidden]
            candidate = gates[step, 2 * hidden :]
            sigmoid_gates += state_proj[: 2 * hidden]
            # The reset and update gates use sigmoid(2x), computed as (tanh(x) + 1) / 2.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[:hidden] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[hidden:] * (prev_state - candidate),
                out=states[step],
            )
        return _ForwardCache(
            embedded, prev_states, state_projs[:, 2 * hidden :], gates, states
        )

    def _gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        cache: _ForwardCache,
    ) -> np.ndarray:
        """Compute the gradient of a window's negative log-likelihood, truncating backpropagation at its start."""
        weights, hidden = self._weights, self.shape.hidden
        flat_gradient = np.zeros_like(self.values)
        gradient = _Weights.within(flat_gradient, self.shape)
        d_outputs = _SoftmaxOutput(weights, cache.states, mask, targets).backward(
            gradient
        )
        d_gates, d_state_projs = np.empty((2, *cache.gates.shape), np.float32)
        state_mask = (inputs != END_SYMBOL).astype(np.float32)
        d_recurrent = 0
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step].reshape(3, hidden, -1)
            d_reset, d_update, d_candidate = d_gates[step].reshape(3, hidden, -1)
            d_state = d_outputs[step] + d_recurrent
            d_prev_state = d_state * update
            d_candidate_out = d_state - d_prev_state
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_state_projs[step, 2 * hidden :]
            )
            np.multiply(
                d_candidate_proj * cache.recalled[step], 2 - 2 * reset, out=d_reset
            )
            np.multiply(
                d_candidate_out * (cache.carried[step] - candidate),
                2 * update,
                out=d_update,
            )
            d_state_projs[step, : 2 * hidden] = d_gates[step, : 2 * hidden]
            d_recurrent = (
                d_prev_state + weights.from_state.T @ d_state_projs[step]
            ) * state_mask[step]
        gradient.from_state[:] = (d_state_projs @ cache.carried.transpose(0, 2, 1)).sum(
            axis=0
        )
        gradient.from_input[:] = (d_gates @ cache.embedded.transpose(0, 2, 1)).sum(
            axis=0
        )
        gradient.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = weights.from_input.T @ d_gates
        symbols = inputs.ravel().astype(np.intp)
        for unit in range(hidden):
            gradient.embedding[:, unit] = np.bincount(
                symbols, d_embedded[:, unit].ravel(), self.shape.symbols
            )
        return flat_gradient


class _SoftmaxOutput:
    """Class and member softmaxes for a window. ``order`` sorts tokens by class to batch the matrix products."""

    def __init__(
        self,
        weights: _Weights,
        states: np.ndarray,
        mask: np.ndarray,
        targets: np.ndarray,
    ):
        n_classes, n_members, n_features = weights.to_member.shape
        self.order = np.argsort(targets // n_members, kind="stable")
        class_ids, member_ids = np.divmod(
            targets[self.order].astype(np.intp), n_members
        )
        # Indices of each token's class and member in the flattened probability matrices.
        self._targets = [
            rows * len(targets) + np.arange(len(targets))
            for rows in (class_ids, member_ids)
        ]
        self._weights, self._valid, self._cells = (
            weights,
            mask,
            np.flatnonzero(mask)[self.order],
        )
        states_with_bias = np.ones((*mask.shape, n_features), np.float32)
        states_with_bias[..., :-1] = states.transpose(0, 2, 1)
        self._features = states_with_bias.reshape(-1, n_features).take(
            self._cells, axis=0
        )
        class_offsets = np.searchsorted(class_ids, np.arange(n_classes + 1)).tolist()
        self._parts = list(map(slice, class_offsets, class_offsets[1:]))

        self._chances = weights.to_class @ self._features.T, np.empty(
            (n_members, len(targets)), np.float32
        )
        for matrix, class_slice in zip(weights.to_member, self._parts):
            np.matmul(
                matrix,
                self._features[class_slice].T,
                out=self._chances[1][:, class_slice],
            )
        self.log_likelihoods = sum(map(_softmax_in_place, self._chances, self._targets))

    def backward(self, gradient: _Weights) -> np.ndarray:
        """Write the output matrix gradients to ``gradient`` and return the hidden state gradients."""
        d_class, d_member = self._chances
        for d_logits, target_indices in zip(self._chances, self._targets):
            d_logits.ravel()[target_indices] -= 1
        gradient.to_class[:] = d_class @ self._features
        d_states = d_class.T @ self._weights.to_class[:, :-1]
        for matrix, d_matrix, class_slice in zip(
            self._weights.to_member[..., :-1], gradient.to_member, self._parts
        ):
            np.matmul(
                d_member[:, class_slice], self._features[class_slice], out=d_matrix
            )
            d_states[class_slice] += d_member[:, class_slice].T @ matrix
        token_indices = np.zeros(self._valid.shape, np.intp)
        token_indices.put(self._cells, np.arange(len(self._cells)))
        d_padded_states = d_states.take(token_indices, axis=0)
        d_padded_states[~self._valid] = 0
        return np.ascontiguousarray(d_padded_states.transpose(0, 2, 1))


def _softmax_in_place(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the targets' log probabilities."""
    logits -= logits.max(axis=0)
    target_logits = logits.take(targets)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / exp_sums
    return target_logits - np.log(exp_sums)
