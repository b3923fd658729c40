"""A small NumPy neural network that predicts a masked word's class from its left and right context.

The context embeddings feed one hidden layer. The output is a hierarchical softmax, first over groups of classes and
then within the target group, which is exactly normalised at a fraction of the cost of a full softmax.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sensorlake.llm.arrays import sizes_to_offsets

CONTEXT_RADIUS = 2
GROUPS, GROUP_SIZE = 32, 32
NUM_CLASSES = GROUPS * GROUP_SIZE
# Padding for positions beyond either end of a document. It is never a prediction target.
PAD_CLASS = NUM_CLASSES
_EMBEDDING, _HIDDEN = 16, 32
_CONTEXT_OFFSETS = [
    shift for shift in range(2 * CONTEXT_RADIUS + 1) if shift != CONTEXT_RADIUS
]


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray


_LAYER_SHAPES = _Layers(
    embeddings=(NUM_CLASSES + 1, _EMBEDDING),
    hidden=(len(_CONTEXT_OFFSETS), _EMBEDDING, _HIDDEN),
    hidden_bias=(_HIDDEN,),
    groups=(GROUPS, _HIDDEN),
    group_bias=(GROUPS, 1),
    members=(GROUPS, GROUP_SIZE, _HIDDEN),
    member_bias=(GROUPS, GROUP_SIZE, 1),
)
_LAYER_OFFSETS = sizes_to_offsets([math.prod(shape) for shape in _LAYER_SHAPES])


def _unflatten_layers(flat: np.ndarray) -> _Layers:
    """Return per-layer views of a flat weight or gradient vector."""
    return _Layers(
        *(
            flat[start:stop].reshape(shape)
            for start, stop, shape in zip(
                _LAYER_OFFSETS, _LAYER_OFFSETS[1:], _LAYER_SHAPES
            )
        )
    )


def init_weights(class_counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Initialise weights to predict class frequencies regardless of context, as a unigram baseline for training."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(_LAYER_OFFSETS[-1], np.float32)
    layers = _unflatten_layers(weights)
    counts = class_counts.reshape(GROUPS, GROUP_SIZE, 1) + 1.0
    layers.embeddings[:] = rng.normal(0, 0.5, _LAYER_SHAPES.embeddings)
    layers.hidden[:] = rng.normal(
        0, (len(_CONTEXT_OFFSETS) * _EMBEDDING) ** -0.5, _LAYER_SHAPES.hidden
    )
    layers.group_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
    layers.member_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


def to_padded_stream(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert padding around each document's classes so that no context window crosses a document boundary."""
    return np.insert(
        classes.astype(np.int16), np.repeat(offsets, CONTEXT_RADIUS), PAD_CLASS
    )


def iter_stream_chunks(stream: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield chunks of up to ``chunk_size`` positions, each extended with its context on both sides."""
    for start in range(0, len(stream) - 2 * CONTEXT_RADIUS, chunk_size):
        yield stream[start : start + chunk_size + 2 * CONTEXT_RADIUS]


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the log-probabilities at the row indices in ``targets``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / exp_sums
    return target_logits - np.log(exp_sums)


class ForwardPass:
    """The forward pass over one chunk, masking each word in turn."""

    def __init__(self, weights: np.ndarray, chunk: np.ndarray):
        self._weights = weights
        self._stretch = chunk
        layers = _unflatten_layers(weights)
        targets = chunk[CONTEXT_RADIUS:-CONTEXT_RADIUS]
        self._is_word = targets != PAD_CLASS
        # Sort by class so that each group is contiguous and needs only one matrix multiplication. Padding sorts last.
        self._order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(self._is_word)
        ]
        self._group, self._member = np.divmod(
            targets[self._order].astype(np.int64), GROUP_SIZE
        )
        bounds = np.searchsorted(self._group, np.arange(GROUPS + 1))
        self._runs = [
            (group, slice(bounds[group], bounds[group + 1]))
            for group in np.flatnonzero(np.diff(bounds))
        ]

        self._inputs = layers.embeddings.take(chunk, axis=0)
        preactivation = np.tile(layers.hidden_bias, (len(targets), 1))
        for shift, kernel in zip(_CONTEXT_OFFSETS, layers.hidden, strict=True):
            preactivation += self._inputs[shift : shift + len(targets)] @ kernel
        self._hidden = np.tanh(preactivation.take(self._order, axis=0))

        self._groups = layers.groups @ self._hidden.T + layers.group_bias
        self._members = np.empty((GROUP_SIZE, len(self._order)), weights.dtype)
        for group, span in self._runs:
            self._members[:, span] = (
                layers.members[group] @ self._hidden[span].T + layers.member_bias[group]
            )
        self._log_chances = _softmax(self._groups, self._group) + _softmax(
            self._members, self._member
        )

    def log_chances(self) -> np.ndarray:
        """Return the log-probability of each word's class given its context, in input order."""
        log_probs = np.zeros(len(self._is_word))
        log_probs[self._order] = self._log_chances
        return log_probs[self._is_word]

    def gradient(self) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood. Call only once: it overwrites the probabilities."""
        flat_grad = np.zeros_like(self._weights)
        layers = _unflatten_layers(self._weights)
        grads = _unflatten_layers(flat_grad)
        word_indices = np.arange(len(self._order))
        self._groups[self._group, word_indices] -= 1
        self._members[self._member, word_indices] -= 1

        grads.groups[:] = self._groups @ self._hidden
        grads.group_bias[:, 0] = self._groups.sum(axis=1)
        hidden_grad = self._groups.T @ layers.groups
        for group, span in self._runs:
            logit_grad = self._members[:, span]
            grads.members[group] = logit_grad @ self._hidden[span]
            grads.member_bias[group, :, 0] = logit_grad.sum(axis=1)
            hidden_grad[span] += logit_grad.T @ layers.members[group]

        preactivation_grad = np.zeros((len(self._is_word), _HIDDEN), flat_grad.dtype)
        preactivation_grad[self._order] = hidden_grad * (1 - self._hidden**2)
        grads.hidden_bias[:] = (
            np.ones(len(preactivation_grad), flat_grad.dtype) @ preactivation_grad
        )
        input_grad = np.zeros_like(self._inputs)
        for shift, kernel, grad in zip(
            _CONTEXT_OFFSETS, layers.hidden, grads.hidden, strict=True
        ):
            grad[:] = (
                self._inputs[shift : shift + len(preactivation_grad)].T
                @ preactivation_grad
            )
            input_grad[shift : shift + len(preactivation_grad)] += (
                preactivation_grad @ kernel.T
            )
        class_ids = self._stretch.astype(np.int64)
        for grad, values in zip(grads.embeddings.T, input_grad.T, strict=True):
            grad[:] = np.bincount(class_ids, values, NUM_CLASSES + 1)
        return flat_grad


class Adam:
    """The Adam optimiser (Kingma and Ba), using moving averages of the gradient and its square."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights.copy()
        self._rate, self._steps = learning_rate, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)
