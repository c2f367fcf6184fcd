"""Plan Hamming distance searches using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split 64 bits into ``m`` partitions and assign each a threshold of at least -1, so that the thresholds sum to
``distance - m + 1``. Any two codes within ``distance`` are then within the threshold of at least one partition. This
holds for any partitioning and any such thresholds, so the estimates in this module affect only cost, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np

BITS = 64
HISTOGRAM_BITS = 11
# Cost of one index lookup, relative to verifying one candidate.
PROBE_COST = 4

Bits = tuple[int, ...]


def bits_to_mask(bits: Sequence[int]) -> np.uint64:
    """Return the bitmask with exactly the positions in ``bits`` set."""
    return np.uint64(sum(1 << bit for bit in bits))


def bit_flip_masks(bits: Sequence[int], weight: int) -> np.ndarray:
    """Return all masks with exactly ``weight`` of the positions in ``bits`` set."""
    return np.array(
        [bits_to_mask(subset) for subset in combinations(bits, weight)], np.uint64
    )


def hamming_ball_size(width: int, threshold: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``threshold`` of a given value."""
    return sum(math.comb(width, weight) for weight in range(threshold + 1))


def partition_widths(n_codes: int, distance: int) -> list[int]:
    """Return the lowest-cost widths for uniform codes. Wider partitions need more probes but yield fewer candidates."""

    def split_evenly(total: int, n_parts: int) -> list[int]:
        return [(total + part) // n_parts for part in range(n_parts)]

    def estimate_cost(widths: list[int]) -> float:
        allocations = zip(widths, split_evenly(distance + 1, len(widths)))
        return sum(
            hamming_ball_size(width, budget - 1) * (PROBE_COST + n_codes / 2**width)
            for width, budget in allocations
        )

    return min(
        (split_evenly(BITS, n_parts) for n_parts in range(1, distance + 2)),
        key=estimate_cost,
    )


def joint_bit_counts(codes: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix: for each pair of bits, the number of ``codes`` with both set."""
    bits = (
        np.unpackbits(codes.astype("<u8").view(np.uint8), bitorder="little")
        .reshape(-1, BITS)
        .astype(np.float64)
    )
    return (bits.T @ bits).astype(np.int64)


def group_correlated_bits(
    joint_counts: np.ndarray, n_codes: int, widths: Sequence[int]
) -> list[Bits]:
    """Build each partition greedily by adding the unassigned bit most correlated with those already in it.

    This confines skew to a few partitions, which codes in hot buckets can skip by using a threshold of -1.
    """
    joint_probs = joint_counts / max(n_codes, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()).clip(min=1e-9)
    correlation = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned, partitions = list(range(BITS)), []
    for width in widths:
        selected: list[int] = []
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, selected or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(tuple(selected))
    return partitions


class CandidateEstimator:
    """Estimates a query code's candidate count from histograms over short bit segments of each partition."""

    def __init__(self, partitions: Sequence[Bits], distance: int) -> None:
        self.partitions = list(partitions)
        self.distance = distance
        self.stretches = [
            (partition_id, bits[start : start + HISTOGRAM_BITS])
            for partition_id, bits in enumerate(partitions)
            for start in range(0, len(bits), HISTOGRAM_BITS)
        ]
        self.n_bins = len(self.stretches) << HISTOGRAM_BITS
        self.fit(np.zeros(self.n_bins, np.int64))

    def histograms(self, codes: np.ndarray) -> np.ndarray:
        """Return the ``n_bins`` counts for a batch of codes; :meth:`fit` expects their sum over all batches."""
        counts = [
            np.bincount(_extract_bits(codes, bits), minlength=1 << HISTOGRAM_BITS)
            for _, bits in self.stretches
        ]
        return np.concatenate(counts)

    def fit(self, histograms: np.ndarray) -> None:
        """Precompute the fraction of codes at each Hamming distance from every value of every segment."""
        counts = histograms.reshape(len(self.stretches), -1)
        self.n_codes = int(counts[0].sum())
        self.shares = np.zeros((len(counts), self.distance + 1, counts.shape[1]))
        self.shares[:, 0] = counts / max(self.n_codes, 1)
        for bit in range(HISTOGRAM_BITS):
            self.shares[:, 1:] += self.shares[
                :, :-1, np.arange(counts.shape[1]) ^ (1 << bit)
            ]

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the combined candidate and probe cost, indexed by partition, threshold + 1 and code."""
        n_levels = self.distance + 1
        probs = np.zeros((len(self.partitions), n_levels, len(codes)))
        probs[:, 0] = 1
        for (partition_id, bits), table in zip(self.stretches, self.shares):
            segment_probs = table[:, _extract_bits(codes, bits)]
            probs[partition_id] = [
                (probs[partition_id, : dist + 1] * segment_probs[dist::-1]).sum(axis=0)
                for dist in range(n_levels)
            ]
        probes = np.array(
            [
                [
                    float(hamming_ball_size(len(bits), radius))
                    for radius in range(n_levels)
                ]
                for bits in self.partitions
            ]
        )
        costs = self.n_codes * probs.cumsum(axis=1) + PROBE_COST * probes[:, :, None]
        return np.pad(costs, ((0, 0), (1, 0), (0, 0)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds per partition and code, using dynamic programming over the partitions.

    ``costs`` is indexed by partition, threshold + 1 and code. Each code has a budget of ``distance + 1`` units, and
    a threshold of ``t`` consumes ``t + 1`` of them.
    """
    n_partitions, n_levels, n_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            min_costs[units::-1] + partition_costs[: units + 1]
            for units in range(n_levels)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    units = np.empty((n_partitions, n_codes), np.int64)
    remaining = np.full(n_codes, n_levels - 1)
    for partition_id in range(n_partitions - 1, 0, -1):
        units[partition_id] = backpointers[partition_id - 1][
            remaining, np.arange(n_codes)
        ]
        remaining = remaining - units[partition_id]
    units[0] = remaining
    return units - 1


def _extract_bits(codes: np.ndarray, bits: Bits) -> np.ndarray:
    """Extract the given bits from each code and pack them into an integer."""
    return sum(
        ((codes >> bit) & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)
