"""A NumPy network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. The output is an exact two-level hierarchical softmax, first
over frequency-based token classes and then within the class, so a prediction scores only part of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from millrace.llm.learning import Weights

CONTEXT_RADIUS = 2
EMBEDDING, HIDDEN, CLASSES = 12, 24, 32
# Clipping to this bound keeps the exponentials and their sums within float32 range. Actual logits are far smaller.
_LOGIT_BOUND = 60.0


@dataclass(frozen=True)
class WindowNetwork:
    """A masked token model over zero-based token IDs.

    ``class_bounds`` splits the IDs into classes; its last entry is the ID of the boundary (padding) token.
    """

    weights: Weights
    class_bounds: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, seed: int = 0, extra_inputs: int = 0
    ) -> WindowNetwork:
        """Initialize a network that predicts the unigram distribution given by ``counts``.

        ``extra_inputs`` adds input-only tokens, with IDs after the boundary token and zero-initialized embeddings.
        """
        rng = np.random.default_rng(seed)
        cum_mass = np.sqrt(counts).cumsum()
        bounds = np.unique(
            np.append(
                np.searchsorted(cum_mass, cum_mass[-1] * np.arange(CLASSES) / CLASSES),
                len(counts),
            )
        )

        def init_output_layer(totals: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    rng.normal(0, 0.02, (len(totals), HIDDEN)),
                    np.log(totals / totals.sum()),
                ]
            )

        weights = {
            "embedding": np.pad(
                rng.normal(0, 0.3, (len(counts) + 1, EMBEDDING)),
                ((0, extra_inputs), (0, 0)),
            ),
            "hidden": rng.normal(
                0,
                (2 * CONTEXT_RADIUS * EMBEDDING) ** -0.5,
                (2 * CONTEXT_RADIUS * EMBEDDING, HIDDEN),
            ),
            "hidden_bias": np.full(HIDDEN, 0.2),
            "classes": init_output_layer(np.add.reduceat(counts, bounds[:-1])),
            "tokens": init_output_layer(counts),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            bounds,
        )

    def vector(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape with weights copied from ``vector``."""
        parts = np.split(
            vector.astype(np.float32),
            np.cumsum([values.size for values in self.weights.values()]),
        )
        weights = {
            name: part.reshape(values.shape)
            for (name, values), part in zip(self.weights.items(), parts)
        }
        return WindowNetwork(weights, self.class_bounds)

    def batches(
        self,
        inputs: np.ndarray,
        tokens: np.ndarray,
        doc_bounds: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions in ``tokens`` with their context windows from ``inputs``.

        Windows never cross ``doc_bounds``. Each batch samples evenly across the documents and is sorted by token ID,
        as the other methods require.
        """
        padded_idx = np.arange(len(tokens)) + CONTEXT_RADIUS * np.repeat(
            np.arange(1, len(doc_bounds)), np.diff(doc_bounds)
        )
        padded = np.full(
            len(tokens) + CONTEXT_RADIUS * len(doc_bounds), self.class_bounds[-1]
        )
        padded[padded_idx] = inputs
        offsets = np.delete(
            np.arange(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1), CONTEXT_RADIUS
        )
        n_batches = -(-len(tokens) // batch_size)
        for batch_idx in range(n_batches):
            positions = batch_idx + n_batches * np.argsort(
                tokens[batch_idx::n_batches], kind="stable"
            )
            yield positions, padded.take(padded_idx[positions] + offsets[:, None]).T

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        _, hidden = self._hidden(contexts)
        probs = np.ones(len(targets))
        for layer, outputs, rows, target_idx in self._choices(targets):
            exp_logits, normalizers = _compute_softmax_terms(
                self.weights[layer][outputs], hidden[rows]
            )
            probs[rows] *= exp_logits.take(target_idx) / normalizers
        return np.log(probs.clip(min=np.finfo(np.float32).tiny))

    def gradients(self, contexts: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradients of the negative log-likelihood, the negated sum of :meth:`log_probabilities`."""
        inputs, hidden = self._hidden(contexts)
        grads = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "tokens")
        }
        d_hidden = np.zeros_like(hidden)
        for layer, outputs, rows, target_idx in self._choices(targets):
            d_logits, normalizers = _compute_softmax_terms(
                self.weights[layer][outputs], hidden[rows]
            )
            d_logits *= 1 / normalizers
            d_logits.ravel()[target_idx] -= 1
            grads[layer][outputs] = d_logits @ hidden[rows]
            d_hidden[rows] += d_logits.T @ self.weights[layer][outputs]
        d_hidden = (d_hidden * (hidden > 0))[:, :-1]
        weights_by_dim = (
            self.weights["hidden"]
            .reshape(-1, EMBEDDING, HIDDEN)
            .swapaxes(0, 1)
            .reshape(-1, HIDDEN)
        )
        d_embedded = (weights_by_dim @ d_hidden.T).reshape(EMBEDDING, -1)
        tokens = contexts.T.ravel()
        sums = [
            np.bincount(tokens, row, len(self.weights["embedding"]))
            for row in d_embedded
        ]
        grads["embedding"] = np.stack(sums, axis=1, dtype=inputs.dtype)
        return grads | {
            "hidden": inputs.T @ d_hidden,
            "hidden_bias": hidden[:, -1] @ d_hidden,
        }

    def _hidden(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input embeddings and hidden activations. The last unit is a constant 1 for the output biases."""
        inputs = (
            self.weights["embedding"].take(contexts, axis=0).reshape(len(contexts), -1)
        )
        hidden = inputs @ np.insert(self.weights["hidden"], HIDDEN, 0, axis=1)
        hidden += np.insert(self.weights["hidden_bias"], HIDDEN, 1)
        return inputs, hidden.clip(0, np.inf, out=hidden)

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Yield each softmax's layer name, output slice, row slice and target indices into its flattened logits."""
        starts = np.searchsorted(targets, self.class_bounds)
        positions = np.arange(len(targets))
        sizes = np.diff(starts)
        classes = np.repeat(np.arange(len(sizes)), sizes)
        yield "classes", slice(None), slice(None), classes * len(targets) + positions
        target_idx = (
            (targets - self.class_bounds[classes]) * sizes[classes]
            + positions
            - starts[classes]
        )
        bounds = self.class_bounds.tolist()
        starts = starts.tolist()
        for outputs, rows in zip(
            map(slice, bounds, bounds[1:]), map(slice, starts, starts[1:])
        ):
            if rows.stop > rows.start and outputs.stop > outputs.start + 1:
                yield "tokens", outputs, rows, target_idx[rows]


def _compute_softmax_terms(
    weights: np.ndarray, hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated logits, shaped (outputs, rows), and the softmax normalizer for each input row."""
    exp_logits = weights @ hidden.T
    np.exp(exp_logits.clip(-_LOGIT_BOUND, _LOGIT_BOUND, out=exp_logits), out=exp_logits)
    return exp_logits, np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
