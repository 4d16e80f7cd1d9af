"""A small character-level CNN in numpy that scores a string together with its surrounding context.

Characters are embedded and convolved once. The activations are pooled separately over the left context,
the value and the right context. A hidden layer combines them, so value and context features can interact.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mastwatch.llm.calibration import sigmoid
from mastwatch.llm.tasks import lengths_to_offsets

BEFORE_CHARS = 24
VALUE_CHARS = 40
AFTER_CHARS = 10

_SYMBOLS = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.hexdigits,
    string.punctuation,
)
_VALUE_START = BEFORE_CHARS - _KERNEL // 2
_VALUE_END = _VALUE_START + VALUE_CHARS
_REGIONS = (
    slice(_VALUE_START),
    slice(_VALUE_START, _VALUE_END),
    slice(_VALUE_END, None),
)
_TRAINING_BATCH, _SCORING_BATCH = 64, 1024
_LEARNING_RATE = 0.01

Weights = dict[str, np.ndarray]


class Excerpt(NamedTuple):
    before: str
    value: str
    after: str


def encode_windows(excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width symbol windows and their count per excerpt. Long values span several to avoid truncation."""
    windows, counts = [], []
    for before, value, after in excerpts:
        left, right = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0"), after[
            :AFTER_CHARS
        ].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        starts = [*range(0, last_start, VALUE_CHARS), last_start]
        windows += [
            left + value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0") + right
            for start in starts
        ]
        counts.append(len(starts))
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    symbols = np.minimum(code_points, _SYMBOLS - 1).astype(np.uint8)
    return symbols.reshape(-1, BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS), np.array(
        counts, np.int64
    )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the weights randomly, adding character-class indicators to the embeddings."""
    shapes = {
        "filters": (_EMBEDDING * _KERNEL, _FILTERS),
        "hidden": (4 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    weights["embedding"] = rng.normal(0, 0.2, (_SYMBOLS, _EMBEDDING))
    for dimension, characters in enumerate(_CHARACTER_CLASSES):
        weights["embedding"][list(characters.encode()), dimension] += 1
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return each window's logit and a function that backpropagates logit gradients to weight gradients."""
    ngrams = sliding_window_view(windows, _KERNEL, axis=1)
    # A per-window matmul is too small for BLAS to start threads, which would stall on a busy machine.
    patches = (
        weights["embedding"]
        .take(ngrams, axis=0)
        .reshape(len(windows), -1, _KERNEL * _EMBEDDING)
    )
    activations = np.maximum(patches @ weights["filters"] + weights["filters_bias"], 0)
    pooled = np.hstack(
        [
            *(activations[:, region].max(axis=1) for region in _REGIONS),
            activations[:, _REGIONS[1]].mean(axis=1),
        ]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def backward(grad_logits: np.ndarray) -> Weights:
        grad_output = grad_logits[:, None].astype(hidden.dtype)
        grad_hidden = grad_output @ weights["output"].T * (hidden > 0)
        *grad_maxima, grad_mean = np.hsplit(grad_hidden @ weights["hidden"].T, 4)
        grad_activations = np.zeros_like(activations)
        for region, grad in zip(_REGIONS, grad_maxima):
            np.put_along_axis(
                grad_activations[:, region],
                activations[:, region].argmax(axis=1)[:, None],
                grad[:, None],
                axis=1,
            )
        grad_activations[:, _REGIONS[1]] += grad_mean[:, None] / VALUE_CHARS
        grad_conv = grad_activations * (activations > 0)
        grad_embedded = (grad_conv @ weights["filters"].T).reshape(-1, _EMBEDDING)
        symbols = ngrams.ravel().astype(np.intp)
        grads = {
            "embedding": np.column_stack(
                [np.bincount(symbols, column, _SYMBOLS) for column in grad_embedded.T]
            ),
            "filters": (patches.swapaxes(1, 2) @ grad_conv).sum(axis=0),
            "filters_bias": grad_conv.sum(axis=(0, 1)),
        }
        for name, inputs, grad in (
            ("hidden", pooled, grad_hidden),
            ("output", hidden, grad_output),
        ):
            grads[name], grads[f"{name}_bias"] = inputs.T @ grad, grad.sum(axis=0)
        return grads

    return (hidden @ weights["output"] + weights["output_bias"])[:, 0], backward


def train(
    excerpts: Sequence[Excerpt], labels: np.ndarray, steps: int, seed: int = 0
) -> Weights:
    """Minimize cross-entropy with Adam over ``steps`` batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights, (windows, counts) = init_weights(rng), encode_windows(excerpts)
    offsets = lengths_to_offsets(counts)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch = rng.integers(len(excerpts), size=_TRAINING_BATCH)
        logits, backward = forward(
            weights, windows[offsets[batch] + rng.integers(counts[batch])]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in backward(
            (sigmoid(logits) - labels[batch]) / _TRAINING_BATCH
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def score_excerpts(weights: Weights, excerpts: Sequence[Excerpt]) -> np.ndarray:
    """Return the maximum logit across each excerpt's windows."""
    windows, counts = encode_windows(excerpts)
    batches = (
        windows[start : start + _SCORING_BATCH]
        for start in range(0, len(windows), _SCORING_BATCH)
    )
    logits = np.concatenate([[], *(forward(weights, batch)[0] for batch in batches)])
    return np.maximum.reduceat(logits, lengths_to_offsets(counts)[:-1])
