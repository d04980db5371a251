"""A single-task GRU language model (Cho et al., 2014) with a class-factored softmax.

Token ``t`` is member ``t % n_members`` of class ``t // n_members``, and its probability is
``P(class) * P(member | class)`` (Goodman, 2001). Windows have shape (time steps, batch size).
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Precedes each document's first token. It resets the hidden state and uses the last embedding row.
START_TOKEN = -1

BPTT_WINDOW = 32
_MAX_BATCH_SIZE = 256
_MIN_UPDATES = 64


class Network(NamedTuple):
    """Model parameters or their gradients. Gates are stacked as update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, dim: int, seed: int) -> "Network":
        """Initialize a network to predict the unigram ``frequencies``, shaped (classes, members)."""
        n_classes, n_members = frequencies.shape
        rng = np.random.default_rng(seed)
        class_totals = frequencies.sum(axis=1, keepdims=True)
        # Units with a negative update gate bias change slowly and can retain document-level context.
        gate_bias = [[-np.linspace(0, 4, dim)], [np.zeros(dim)], [np.zeros(dim)]]
        params = (
            rng.normal(0, 0.3, (frequencies.size + 1, dim)),
            rng.normal(0, dim**-0.5, (3, dim, dim)),
            rng.normal(0, 0.5 * dim**-0.5, (3, dim, dim)),
            np.array(gate_bias),
            np.zeros((n_classes, dim)),
            np.log(class_totals / class_totals.sum()),
            np.zeros((n_classes, n_members, dim)),
            np.log(frequencies / class_totals)[..., None],
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        """Flatten all parameters into a new vector."""
        return np.concatenate([param.ravel() for param in self])

    def viewing(self, flat_params: np.ndarray) -> "Network":
        """Return a network of the same shape whose parameters are views of ``flat_params``."""
        views = np.split(flat_params, np.cumsum([param.size for param in self])[:-1])
        return Network(*(view.reshape(param.shape) for view, param in zip(views, self)))

    def empty_state(self, batch_size: int) -> np.ndarray:
        """Return an all-zero initial hidden state."""
        return np.zeros((batch_size, self.embedding.shape[1]), self.embedding.dtype)


class ForwardPass:
    """A forward pass over one window that caches activations for backpropagation."""

    def __init__(
        self, net: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ):
        self._net, self._inputs = net, inputs.ravel()
        self._goes_on = (inputs != START_TOKEN)[..., None].astype(state.dtype)
        self._embedded = net.embedding[inputs]
        self._gates = self._embedded[:, None] @ net.from_input + net.gate_bias
        step_buffers = np.empty((3, *self._embedded.shape), state.dtype)
        self._before, self._recalled, self._states = step_buffers
        for step, gates in enumerate(self._gates):
            state = np.multiply(state, self._goes_on[step], out=self._before[step])
            state_proj = state @ net.from_state
            gates[:2] = 0.5 + 0.5 * np.tanh(0.5 * (gates[:2] + state_proj[:2]))
            gates[2] = np.tanh(gates[2] + gates[1] * state_proj[2])
            self._recalled[step] = state_proj[2]
            state = np.add(state, gates[0] * (gates[2] - state), out=self._states[step])
        self.state = state
        self.log_likelihoods = self._predict(targets.ravel()).reshape(targets.shape)

    def _predict(self, targets: np.ndarray) -> np.ndarray:
        """Return target log probabilities. Sorting by class allows one matrix product per class."""
        net = self._net
        self._order = np.argsort(targets, kind="stable")
        self._classes, self._members = np.divmod(
            targets[self._order], net.to_member.shape[1]
        )
        self._sorted = self._states.reshape(len(targets), -1).take(self._order, axis=0)
        self._of_class = net.to_class @ self._sorted.T + net.class_bias
        self._of_member = np.empty(
            (net.to_member.shape[1], len(targets)), self._sorted.dtype
        )
        for class_id, token_idx in self._by_class():
            logits = net.to_member[class_id] @ self._sorted[token_idx].T
            self._of_member[:, token_idx] = logits + net.member_bias[class_id]
        log_probs = np.empty(len(targets))
        log_probs[self._order] = _softmax(self._of_class, self._classes)
        log_probs[self._order] += _softmax(self._of_member, self._members)
        return log_probs

    def _by_class(self) -> Iterator[tuple[int, slice]]:
        class_ids, starts = np.unique(self._classes, return_index=True)
        return zip(class_ids, map(slice, starts, [*starts[1:], None]))

    def gradient(self) -> Network:
        """Return the gradient of the mean loss, truncated at the window start. Call only once."""
        net = self._net
        grad = Network(*map(np.zeros_like, self._net))
        d_outputs = self._output_gradient(grad)
        d_gates, d_state_proj = np.empty((2, *self._gates.shape), self._gates.dtype)
        state_weights_t = net.from_state.swapaxes(1, 2).copy()
        d_next = 0
        for step in reversed(range(len(self._gates))):
            (update, reset, candidate), d_step_gates = self._gates[step], d_gates[step]
            d_state = d_next + d_outputs[step]
            d_candidate = d_state * update
            d_step_gates[2] = d_candidate * (1 - candidate * candidate)
            d_step_gates[0] = (
                d_candidate * (1 - update) * (candidate - self._before[step])
            )
            d_state_proj[step, 2] = d_step_gates[2] * reset
            d_step_gates[1] = d_state_proj[step, 2] * (1 - reset) * self._recalled[step]
            d_state_proj[step, :2] = d_step_gates[:2]
            d_next = (
                d_state
                - d_candidate
                + (d_state_proj[step] @ state_weights_t).sum(axis=0)
            )
            d_next *= self._goes_on[step]

        grad.from_state[:] = (self._before.swapaxes(1, 2)[:, None] @ d_state_proj).sum(
            axis=0
        )
        grad.from_input[:] = (self._embedded.swapaxes(1, 2)[:, None] @ d_gates).sum(
            axis=0
        )
        grad.gate_bias[:] = d_gates.sum(axis=0).sum(axis=1, keepdims=True)
        d_inputs = (d_gates @ net.from_input.swapaxes(1, 2)).sum(axis=1)
        dim = net.embedding.shape[1]
        flat_indices = self._inputs.astype(np.intp)[:, None] * dim + np.arange(dim)
        np.add.at(grad.embedding.ravel(), flat_indices.ravel(), d_inputs.ravel())
        return Network(*(param_grad / len(self._inputs) for param_grad in grad))

    def _output_gradient(self, grad: Network) -> np.ndarray:
        """Write the output layer gradients to ``grad`` and return the hidden state gradients."""
        net = self._net
        token_idx = np.arange(len(self._order))
        self._of_class[self._classes, token_idx] -= 1
        self._of_member[self._members, token_idx] -= 1
        grad.to_class[:] = self._of_class @ self._sorted
        grad.class_bias[:] = self._of_class.sum(axis=1, keepdims=True)
        d_sorted = self._of_class.T @ net.to_class
        for class_id, token_idx in self._by_class():
            d_logits = self._of_member[:, token_idx]
            grad.to_member[class_id] = d_logits @ self._sorted[token_idx]
            grad.member_bias[class_id] = d_logits.sum(axis=1, keepdims=True)
            d_sorted[token_idx] += d_logits.T @ net.to_member[class_id]
        d_states = np.empty_like(d_sorted)
        d_states[self._order] = d_sorted
        return d_states.reshape(self._states.shape)


class Trainer:
    """Trains a copy of a network using Adam and truncated backpropagation through time."""

    def __init__(self, initial_net: Network, learning_rate: float) -> None:
        self.values, self.tokens = initial_net.flat(), 0
        self._net = initial_net.viewing(self.values)
        self._rate = learning_rate
        self._mean, self._square = np.zeros((2, len(self.values)), np.float32)
        self._updates = 0

    def learn(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one pass over concatenated documents of the given ``lengths``, as a batch."""
        batch_size = int(
            np.clip(len(tokens) // (BPTT_WINDOW * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(seq, shape).T for seq in (_inputs(tokens, lengths), tokens)
        )
        state = self._net.empty_state(batch_size)
        for start in range(0, len(inputs), BPTT_WINDOW):
            steps = slice(start, start + BPTT_WINDOW)
            forward = ForwardPass(
                self._net, inputs[steps].copy(), targets[steps].copy(), state
            )
            self._update(
                forward.gradient().flat(), (batch_size / _MAX_BATCH_SIZE) ** 0.25
            )
            state = forward.state
        self.tokens += len(tokens)

    def _update(self, gradient: np.ndarray, lr_scale: float) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        debias = (1 - 0.999**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        self.values -= (
            lr_scale * self._rate * debias * self._mean / (np.sqrt(self._square) + 1e-6)
        )


def log_likelihoods(
    net: Network, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's natural log-likelihood, carrying hidden state across windows."""
    spans, shape = _pack_sequences(lengths)
    inputs, targets = np.full((2, *shape), START_TOKEN, tokens.dtype)
    for span, doc_tokens in zip(spans, np.split(tokens, np.cumsum(lengths))):
        inputs[span][1:], targets[span] = doc_tokens[:-1], doc_tokens
    state = net.empty_state(shape[1])
    log_probs = np.empty(shape, state.dtype)
    for start in range(0, len(inputs), BPTT_WINDOW):
        steps = slice(start, start + BPTT_WINDOW)
        forward = ForwardPass(net, inputs[steps], targets[steps].clip(min=0), state)
        log_probs[steps], state = forward.log_likelihoods, forward.state
    return np.array([log_probs[span].sum(dtype=float) for span in spans])


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[list[tuple[slice, int]], tuple[int, int]]:
    """Pack documents longest first into the shortest batch column; return spans and batch shape."""
    batch_size = min(_MAX_BATCH_SIZE, lengths.sum() // lengths.max())
    heap = [(0, column) for column in range(batch_size)]
    spans = [None] * len(lengths)
    for doc_idx in np.argsort(-lengths):
        start, column = heap[0]
        spans[doc_idx] = slice(start, start + lengths[doc_idx]), column
        heapq.heapreplace(heap, (start + lengths[doc_idx], column))
    return spans, (max(heap)[0], batch_size)


def _inputs(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    inputs = np.roll(tokens, 1)
    inputs[np.cumsum(lengths) - lengths] = START_TOKEN
    return inputs


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the log probabilities of ``targets``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits /= exp_sums
    return target_logits - np.log(exp_sums)
