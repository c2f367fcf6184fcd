"""A character-level CNN that classifies secret candidates from their value and surrounding context.

Characters pass through an embedding, a convolution and a ReLU. Each filter is max-pooled and mean-pooled over the left
context, the candidate and the right context, and a hidden layer maps the pooled features to one logit. Candidates are
concatenated into a single sequence, so none is padded or truncated.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from millrace.llm.batches import offsets_from_sizes
from millrace.llm.learning import Adam, Weights, sigmoid

EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 24
REGIONS = 3
POSITIONS_AT_ONCE = 1 << 14
BATCH_SIZE = 32
LEARNING_RATE = 0.01
# There are many pooled features and all are positive, so without scaling one update could deactivate hidden units.
POOLED_SCALE = 0.15
# Negative slope of the leaky ReLU. Without it, nothing is learnt from an example that deactivates every hidden unit.
LEAK = np.float32(0.2)

# Characters in the same class are initialised with similar embeddings. Non-ASCII characters share the last code.
_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
_CODES = 128
_MARGIN = "\0" * (KERNEL // 2)

ValueWithContext = tuple[str, str, str]


def train(
    examples: Sequence[ValueWithContext], labels: np.ndarray, steps: int, seed: int = 0
) -> Weights:
    """Train the network on ``steps`` mini-batches, minimising cross-entropy loss."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    optimizer = Adam(weights)
    order = np.concatenate(
        [
            rng.permutation(len(examples))
            for _ in range(steps * BATCH_SIZE // len(examples) + 1)
        ]
    )
    for step, batch in enumerate(order[: steps * BATCH_SIZE].reshape(steps, -1)):
        learning_rate = LEARNING_RATE * (1 - step / steps)
        optimizer.step(
            gradients(weights, [examples[row] for row in batch], labels[batch]),
            learning_rate,
        )
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights, scaled by each layer's fan-in."""
    pooled_dim = 2 * REGIONS * FILTERS
    shapes = {
        "filters": (KERNEL * EMBEDDING, FILTERS),
        "hidden": (pooled_dim, HIDDEN),
        "output": (HIDDEN, 1),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    weights["embedding"] = rng.normal(0, 0.5, (_CODES, EMBEDDING))
    for char_class in _CLASSES:
        weights["embedding"][list(char_class.encode())] += rng.normal(0, 0.7, EMBEDDING)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, examples: Sequence[ValueWithContext]) -> np.ndarray:
    """Compute the logit of each example, processing the sequence in chunks to bound memory use."""
    codes, offsets = _encode(examples)
    maxima, sums = np.zeros((2, len(offsets) - 1, FILTERS), np.float32)
    for start in range(0, offsets[-1], POSITIONS_AT_ONCE):
        _, features = _convolve(
            weights, codes[start : start + POSITIONS_AT_ONCE + KERNEL - 1]
        )
        regions = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + len(features)),
        )
        region_starts = (offsets[regions] - start).clip(min=0)
        maxima[regions] = np.maximum(
            maxima[regions], np.maximum.reduceat(features, region_starts)
        )
        sums[regions] += np.add.reduceat(features, region_starts)
    return _head(weights, maxima, sums / np.diff(offsets)[:, None])[-1]


def gradients(
    weights: Weights, examples: Sequence[ValueWithContext], labels: np.ndarray
) -> Weights:
    """Compute the gradients of a batch's mean cross-entropy loss."""
    codes, offsets = _encode(examples)
    sizes = np.diff(offsets)
    inv_sizes = (1 / sizes[:, None]).astype(np.float32)
    windows, features = _convolve(weights, codes)
    maxima = np.maximum.reduceat(features, offsets[:-1])
    pooled, hidden, output = _head(
        weights, maxima, np.add.reduceat(features, offsets[:-1]) * inv_sizes
    )

    d_output = ((sigmoid(output) - labels) / len(labels)).astype(np.float32)[:, None]
    d_hidden = d_output @ weights["output"].T * np.where(hidden > 0, 1, LEAK)
    d_max, d_mean = np.split(
        (POOLED_SCALE * d_hidden @ weights["hidden"].T).reshape(len(sizes), -1),
        2,
        axis=1,
    )
    is_max = features == maxima.repeat(sizes, axis=0)
    d_max = d_max / np.add.reduceat(is_max, offsets[:-1], dtype=np.float32)
    d_features = (
        is_max * d_max.repeat(sizes, axis=0)
        + (d_mean * inv_sizes).repeat(sizes, axis=0)
    ) * (features > 0)
    d_windows = (d_features @ weights["filters"].T).reshape(
        len(features), KERNEL, EMBEDDING
    )
    d_embedded = np.zeros((len(codes), EMBEDDING), np.float32)
    for tap in range(KERNEL):
        d_embedded[tap : tap + len(features)] += d_windows[:, tap]

    grads = {
        "embedding": np.stack(
            [np.bincount(codes, column, _CODES) for column in d_embedded.T], axis=1
        )
    }
    layers = {
        "filters": (windows, d_features),
        "hidden": (pooled, d_hidden),
        "output": (hidden, d_output),
    }
    for name, (inputs, deltas) in layers.items():
        grads |= {name: inputs.T @ deltas, f"{name}_bias": deltas.sum(axis=0)}
    return grads


def _encode(examples: Sequence[ValueWithContext]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated character codes and the region offsets. NUL margins separate adjacent examples."""
    regions = [
        part
        for before, value, after in examples
        for part in (_MARGIN + before, value or "\0", after + _MARGIN)
    ]
    codes = np.frombuffer(
        "".join([_MARGIN, *regions, _MARGIN]).encode("utf-32-le"), np.uint32
    )
    return codes.clip(max=_CODES - 1).astype(np.intp), offsets_from_sizes(
        list(map(len, regions))
    )


def _convolve(weights: Weights, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    code_windows = np.lib.stride_tricks.sliding_window_view(codes, KERNEL)
    windows = (
        weights["embedding"].take(code_windows, axis=0).reshape(len(code_windows), -1)
    )
    return windows, np.maximum(
        windows @ weights["filters"] + weights["filters_bias"], 0
    )


def _head(
    weights: Weights, maxima: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pooled = POOLED_SCALE * np.hstack([maxima, means]).reshape(
        -1, 2 * REGIONS * FILTERS
    )
    hidden = pooled @ weights["hidden"] + weights["hidden_bias"]
    hidden = np.maximum(hidden, LEAK * hidden)
    return pooled, hidden, (hidden @ weights["output"] + weights["output_bias"])[:, 0]
