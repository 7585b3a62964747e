"""A GRU language model (Cho et al., 2014) with a class-factored softmax, implemented in NumPy.

P(symbol | state) = P(class | state) * P(symbol | class, state), so the cost of a step scales with
the number of classes plus the size of one class instead of the vocabulary size (Goodman, 2001).
Arrays have shape (time, feature, batch).
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from hazemill.llm.arrays import lengths_to_offsets

END = 0
BATCH_SIZE_RANGE = (8, 256)
MIN_UPDATES = 256
SCORING_LANES = 256
SCORED_AT_ONCE = 8192
RMSPROP_DECAY = 0.99
MALLOC_WARMUP_BYTES = 30 << 20


class GruWeights(NamedTuple):
    """Views into a flat parameter vector. Gates are stacked as update, reset and candidate."""

    embedding: np.ndarray
    gate_input: np.ndarray
    gate_state: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class ForwardCache(NamedTuple):
    """Activations cached by the forward pass for backpropagation."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Gru:
    """A GRU language model whose symbol classes are the ranges delimited by `class_offsets`.

    The `END` symbol terminates a document. It is also the first input of the next document and
    resets the hidden state to zero.
    """

    class_offsets: np.ndarray
    embedding_size: int
    hidden_size: int
    flat: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, n_classes: int, embedding_size: int, hidden_size: int
    ):
        """Initialize a model close to the unigram distribution of the positive symbol `counts`.

        Each class covers an equal share of the summed square roots of the counts, so frequent
        symbols, which come first, fall into small classes.
        """
        cumulative_mass = np.cumsum(np.sqrt(counts))
        class_ends = (
            np.searchsorted(
                cumulative_mass,
                cumulative_mass[-1] * np.arange(1, n_classes) / n_classes,
            )
            + 1
        )
        offsets = np.unique([0, *class_ends, len(counts)])
        model = cls(offsets, embedding_size, hidden_size, np.empty(0))
        n_params = sum(map(prod, model._shapes()))
        model = replace(
            model, flat=np.random.default_rng(0).normal(0, 0.1, n_params).astype("f4")
        )
        weights = model.views(model.flat)
        class_counts = np.add.reduceat(counts, offsets[:-1])
        weights.gate_bias[:hidden_size, 0] = np.linspace(-1.5, 0.5, hidden_size)
        weights.classes[:, -1] = np.log(class_counts / counts.sum())
        weights.symbols[:, -1] = np.log(
            counts / np.repeat(class_counts, np.diff(offsets))
        )
        return model

    def views(self, flat: np.ndarray) -> GruWeights:
        """Split a flat weight or gradient vector into named views.

        The last column of each output layer holds its bias.
        """
        shapes = self._shapes()
        parts = np.split(flat, np.cumsum([prod(shape) for shape in shapes[:-1]]))
        return GruWeights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def trained(self, symbols: np.ndarray, steps: int, learning_rate: float) -> "Gru":
        """Return a copy trained with RMSprop for one epoch over the concatenated documents.

        Backpropagation through time is truncated to `steps` symbols, while the hidden state
        carries over between windows.
        """
        _raise_malloc_threshold()
        batch_size = int(
            np.clip(len(symbols) // (steps * MIN_UPDATES), *BATCH_SIZE_RANGE)
        )
        seq_len = -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(x, (batch_size, seq_len)).T
            for x in (np.roll(symbols, 1), symbols)
        )
        model = replace(self, flat=self.flat.copy())
        state = self._zero_state(batch_size)
        grad_sq_avg = np.zeros_like(self.flat)
        for iteration, start in enumerate(range(0, seq_len, steps), 1):
            window = slice(start, start + steps)
            _, gradient, state = model.gradient(inputs[window], targets[window], state)
            grad_sq_avg += (1 - RMSPROP_DECAY) * (
                gradient * gradient + 1e-2 - grad_sq_avg
            )
            step_size = (
                learning_rate
                * (1 - start / seq_len)
                * (1 - RMSPROP_DECAY**iteration) ** 0.5
            )
            np.subtract(
                model.flat, step_size * gradient / np.sqrt(grad_sq_avg), out=model.flat
            )
        return model

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, carrying the state across windows."""
        _raise_malloc_threshold()
        weights = self.views(self.flat)
        lengths = np.diff(offsets)
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(lengths))
        length_order = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), SCORING_LANES):
            docs = length_order[batch_start : batch_start + SCORING_LANES]
            state, start = self._zero_state(len(docs)), 0
            while len(docs := docs[lengths[docs] > start]):
                stop = min(start + SCORED_AT_ONCE // len(docs), lengths[docs[0]])
                steps = np.arange(start, stop)[:, None]
                positions = np.minimum(offsets[docs] + steps, len(symbols) - 1)
                states = self._forward(
                    weights, inputs[positions], state[:, : len(docs)]
                ).states
                log_p, _ = self._predict(weights, states, symbols[positions])
                totals[docs] += np.sum(
                    log_p, axis=0, dtype=float, where=steps < lengths[docs]
                )
                state, start = states[-1], stop
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's negative log-likelihood, its gradient and the final hidden state."""
        weights = self.views(self.flat)
        flat_gradient = np.zeros_like(self.flat)
        gradient = self.views(flat_gradient)
        cache = self._forward(weights, inputs, state)
        log_p, d_states = self._predict(weights, cache.states, targets, gradient)

        update, reset, candidate = np.split(cache.gates, 3, axis=1)
        retention = 1 - update
        d_candidate = candidate * candidate
        np.subtract(1, d_candidate, out=d_candidate)
        d_candidate *= update
        d_gates = np.empty((len(inputs), 3, *state.shape), state.dtype)
        d_update, d_reset, d_recurrent = d_gates.swapaxes(0, 1)
        np.multiply(d_candidate, reset, out=d_recurrent)
        np.multiply(cache.states - cache.before, retention, out=d_update)
        np.multiply(d_candidate - d_recurrent, cache.recalled, out=d_reset)
        d_gates[:, :2] *= 2
        d_stacked = d_gates.reshape(cache.gates.shape)
        d_state_next = 0
        for t in reversed(range(len(inputs))):
            d_states[t] += d_state_next
            d_gates[t] *= d_states[t]
            d_state_next = (
                weights.gate_state.T @ d_stacked[t] + d_states[t] * retention[t]
            )
            d_state_next *= cache.carried[t]
        gradient.gate_state[:] = (d_stacked @ cache.before.mT).sum(axis=0)

        np.multiply(d_candidate, d_states, out=d_gates[:, 2])
        gradient.gate_input[:] = (d_stacked @ cache.embedded).sum(axis=0)
        gradient.gate_bias[:, 0] = d_stacked.sum(axis=0).sum(axis=1)
        flat_indices = inputs.astype(np.intp)[..., None] * self.embedding_size
        flat_indices = (flat_indices + np.arange(self.embedding_size)).ravel()
        np.add.at(
            gradient.embedding.ravel(),
            flat_indices,
            (d_stacked.mT @ weights.gate_input).ravel(),
        )
        return -log_p.sum(), flat_gradient, cache.states[-1]

    def _shapes(self) -> list[tuple[int, int]]:
        n_symbols = int(self.class_offsets[-1])
        n_gates = 3 * self.hidden_size
        return [
            (n_symbols, self.embedding_size),
            (n_gates, self.embedding_size),
            (n_gates, self.hidden_size),
            (n_gates, 1),
            (len(self.class_offsets) - 1, self.hidden_size + 1),
            (n_symbols, self.hidden_size + 1),
        ]

    def _zero_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.hidden_size, batch_size), self.flat.dtype)

    def _forward(
        self, weights: GruWeights, inputs: np.ndarray, state: np.ndarray
    ) -> ForwardCache:
        hidden_size = self.hidden_size
        embedded = weights.embedding.take(inputs, axis=0)
        carry_mask = (inputs != END).astype(state.dtype, order="C")
        gates = weights.gate_input @ embedded.mT
        gates += weights.gate_bias
        prev_states, gated_recurrent, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for t, gate in enumerate(gates):
            state = np.multiply(state, carry_mask[t], out=prev_states[t])
            recurrent = weights.gate_state @ state
            update_reset = gate[:-hidden_size]
            candidate = gate[-hidden_size:]
            update_reset += recurrent[:-hidden_size]
            np.tanh(update_reset, out=update_reset)
            update_reset += 1
            update_reset *= 0.5
            candidate += np.multiply(
                update_reset[hidden_size:],
                recurrent[-hidden_size:],
                out=gated_recurrent[t],
            )
            np.tanh(candidate, out=candidate)
            state = np.add(
                state, update_reset[:hidden_size] * (candidate - state), out=states[t]
            )
        return ForwardCache(
            embedded, carry_mask, prev_states, gates, gated_recurrent, states
        )

    def _predict(
        self,
        weights: GruWeights,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: GruWeights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log probabilities and, optionally, the gradient of the states.

        If `gradient` is given, its output layers are filled in place. Otherwise the state gradient
        is None.
        """
        features = np.ones((*targets.shape, self.hidden_size + 1), states.dtype)
        features[..., :-1] = states.mT
        class_sizes = np.diff(self.class_offsets)
        target_class = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        )[targets.ravel()]
        order = np.argsort(target_class, kind="stable")
        features = features.reshape(targets.size, -1).take(order, axis=0)
        sorted_targets = targets.ravel()[order].astype(np.intp)

        log_p, d_class_logits = _softmax(
            weights.classes, features, target_class[order], bool(gradient)
        )

        # Each target has a row of logits over its own class. The rows form one ragged array.
        counts = np.bincount(target_class, minlength=len(class_sizes))
        widths = np.repeat(class_sizes, counts)
        target_offsets = lengths_to_offsets(counts)
        offsets = lengths_to_offsets(widths)
        logits = np.empty(offsets[-1], states.dtype)
        blocks = []
        class_ranges = (
            pairwise(bounds.tolist())
            for bounds in (target_offsets, self.class_offsets, offsets[target_offsets])
        )
        for (start, end), (symbol_start, symbol_end), (logit_start, logit_end) in zip(
            *class_ranges
        ):
            block = logits[logit_start:logit_end].reshape(
                end - start, symbol_end - symbol_start
            )
            np.dot(
                features[start:end],
                weights.symbols[symbol_start:symbol_end].T,
                out=block,
            )
            blocks.append((block, slice(start, end), slice(symbol_start, symbol_end)))
        logits -= np.repeat(np.maximum.reduceat(logits, offsets[:-1]), widths)
        target_indices = (
            offsets[:-1] + sorted_targets - np.repeat(self.class_offsets[:-1], counts)
        )
        log_p += logits[target_indices]
        sum_exp = np.add.reduceat(np.exp(logits, out=logits), offsets[:-1])
        log_p -= np.log(sum_exp)

        if gradient:
            logits *= np.repeat(1 / sum_exp, widths)
            logits[target_indices] -= 1
            d_features = np.empty_like(features)
            for block, target_slice, symbol_slice in blocks:
                np.dot(
                    block.T, features[target_slice], out=gradient.symbols[symbol_slice]
                )
                np.dot(
                    block, weights.symbols[symbol_slice], out=d_features[target_slice]
                )
            gradient.classes[:] = d_class_logits @ features
            d_features += d_class_logits.T @ weights.classes

        inverse_order = np.empty(targets.shape, np.intp)
        inverse_order.ravel()[order] = np.arange(targets.size)
        return log_p[inverse_order], (
            d_features.take(inverse_order, axis=0)[..., :-1].mT.copy()
            if gradient
            else None
        )


def _raise_malloc_threshold() -> None:
    """Allocate and free a large block so glibc stops returning each window's arrays to the OS."""
    np.empty(MALLOC_WARMUP_BYTES, np.uint8)


def _softmax(
    rows: np.ndarray, features: np.ndarray, targets: np.ndarray, with_gradient: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability and, optionally, the loss gradient w.r.t. the logits."""
    logits = rows @ features.T
    target_indices = (targets, np.arange(len(targets)))
    logits -= logits.max(axis=0)
    log_p = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    log_p -= np.log(sum_exp)
    if not with_gradient:
        return log_p, None
    logits *= 1 / sum_exp
    logits[target_indices] -= 1
    return log_p, logits
