"""Map every token, including out-of-vocabulary tokens, to input and output ids for the window network.

The most frequent tokens have dedicated ids. All others are hashed into buckets: each bucket has its own input
embedding, and several buckets share one output class. Within a class, tokens are distinguished by their counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import flatten_bytes

HASH_BUCKETS = 1 << 14
RARE_CLASSES = 256
# Input and output id for buckets with no observed tokens.
UNSEEN = 0


class EncodedTokens(NamedTuple):
    inputs: np.ndarray
    outputs: np.ndarray
    is_rare: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Token-to-id mapping. Ids are assigned in order: ``UNSEEN``, ``vocabulary``, classes, text boundary, buckets."""

    vocabulary: pa.Array
    bucket_inputs: np.ndarray
    bucket_outputs: np.ndarray
    totals: np.ndarray
    """Count per output id. ``UNSEEN`` and each class include a pseudocount of one for unseen tokens."""

    @classmethod
    def of(
        cls, vocabulary: pa.Array, frequencies: np.ndarray, bucket_counts: np.ndarray
    ) -> Lexicon:
        """Build a lexicon from the frequent tokens and the per-bucket counts of all other tokens."""
        used_buckets = np.flatnonzero(bucket_counts)
        first_class_id = len(vocabulary) + 1
        classes = np.arange(len(used_buckets)) % RARE_CLASSES
        totals = np.concatenate(
            ([1], frequencies, np.bincount(classes, bucket_counts[used_buckets]) + 1)
        )
        inputs, outputs = np.full((2, HASH_BUCKETS), UNSEEN, np.int32)
        inputs[used_buckets], outputs[used_buckets] = (
            len(totals) + 1 + np.arange(len(used_buckets)),
            first_class_id + classes,
        )
        return cls(vocabulary, inputs, outputs, totals)

    def encode(self, tokens: pa.Array) -> EncodedTokens:
        """Return each token's input (context) id, output (target) id and out-of-vocabulary flag."""
        inputs = (
            pc.index_in(tokens, value_set=self.vocabulary)
            .fill_null(UNSEEN - 1)
            .to_numpy()
            + 1
        )
        outputs = inputs.astype(np.min_scalar_type(len(self.totals)))
        is_rare = inputs == UNSEEN
        rare_indices = np.flatnonzero(is_rare)
        buckets = hash_buckets(tokens.take(rare_indices))
        inputs[rare_indices], outputs[rare_indices] = (
            self.bucket_inputs[buckets],
            self.bucket_outputs[buckets],
        )
        return EncodedTokens(inputs, outputs, is_rare)


def hash_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash each non-empty token to a bucket. Bytes are mixed with their positions, so the hash is order-sensitive."""
    data, offsets = flatten_bytes(tokens)
    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        offsets[:-1].astype(np.uint32), np.diff(offsets)
    )
    hashes = positions << 8 | data
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        hashes *= np.uint32(multiplier)
        hashes ^= hashes >> 15
    return np.add.reduceat(hashes, offsets[:-1], dtype=np.uint32) % HASH_BUCKETS
