"""Suffix arrays, longest common prefixes (LCP) and longest previous factors for one block of text, in NumPy."""

from __future__ import annotations

import numpy as np

WORD_BYTES = 8
_BYTE_THRESHOLDS = np.array([1 << shift for shift in range(0, 64, 8)], np.uint64)


def sort_suffixes(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``text`` at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Each pass sorts the remaining ties by their next eight bytes.

    Returns:
        The suffix array, as indices into ``starts``, and the LCP array: the number of leading bytes that each entry
        shares with the previous one, capped at ``depth``.
    """
    words = np.ndarray(len(text), ">u8", text + bytes(WORD_BYTES), strides=(1,))
    suffix_array = np.arange(len(starts), dtype=np.int32)
    tied = np.arange(len(starts))
    lcp = np.full(len(starts) + 1, depth, np.int32)
    lcp[[0, -1]] = 0
    for offset in range(0, depth, WORD_BYTES):
        suffixes = suffix_array[tied]
        is_group_start = lcp[tied] < depth
        keys = words[starts[suffixes] + offset].astype(np.uint64)
        keys &= ~np.uint64((1 << 8 * max(0, offset + WORD_BYTES - depth)) - 1)
        permutation = (
            _sort_within_ties(keys, is_group_start) if offset else np.argsort(keys)
        )
        suffix_array[tied], keys = suffixes[permutation], keys[permutation]
        diff_bits = keys[1:] ^ keys[:-1]
        splits = np.flatnonzero((diff_bits != 0) & ~is_group_start[1:])
        lcp[tied[splits + 1]] = (
            offset
            + WORD_BYTES
            - np.searchsorted(_BYTE_THRESHOLDS, diff_bits[splits], "right")
        )
        tied = tied[(lcp[tied] == depth) | (lcp[tied + 1] == depth)]
    return suffix_array, lcp[:-1]


def compute_longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the longest prefix length that each suffix shares with one at an earlier position, in suffix order.

    The best match is the nearest preceding or following suffix array entry with a smaller position (Crochemore and
    Ilie, 2008). Factors shorter than ``min_length`` are reported as 0, which limits the search to runs of the suffix
    array with an LCP of at least that length.
    """
    masked_lcp = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    ranks = np.flatnonzero(masked_lcp[:-1] | masked_lcp[1:])
    previous_lcp = _lcp_with_previous_smaller(positions[ranks], masked_lcp[ranks])
    next_lcp = _lcp_with_previous_smaller(
        positions[ranks[::-1]], masked_lcp[ranks[::-1] + 1]
    )[::-1]
    factors = np.zeros_like(lcp)
    factors[ranks] = np.maximum(previous_lcp, next_lcp)
    return factors


def _sort_within_ties(keys: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return the permutation that sorts ``keys`` within each group of tied suffixes.

    Groups whose keys are all equal, as happens with duplicated text, are skipped.
    """
    group_ids = np.cumsum(is_group_start)
    needs_sort = np.zeros(len(keys) + 1, bool)
    needs_sort[group_ids[1:][(keys[1:] != keys[:-1]) & ~is_group_start[1:]]] = True
    indices = np.flatnonzero(needs_sort[group_ids])
    by_key = indices[np.argsort(keys[indices])]
    permutation = np.arange(len(keys))
    permutation[indices] = by_key[
        np.sort(group_ids[by_key] << 32 | permutation[: len(indices)]) & 0xFFFFFFFF
    ]
    return permutation


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position, or 0 if there is none.

    ``lcp[i]`` is the LCP of entries ``i - 1`` and ``i``, and ``lcp[0]`` is 0. Each entry searches backwards in
    decreasing powers of two (binary lifting), using sparse tables of the minimum position and minimum LCP per range.
    """
    longest_run = np.diff(np.flatnonzero(lcp == 0), append=len(lcp)).max(initial=1)
    ranks = np.unique(positions, return_inverse=True)[1].astype(np.int32)
    tables = [(ranks, lcp.astype(np.min_scalar_type(lcp.max(initial=0))))]
    while (step := 1 << len(tables) - 1) * 2 < longest_run:
        tables.append(
            tuple(
                np.append(row[:step], np.minimum(row[step:], row[:-step]))
                for row in tables[-1]
            )
        )
    cursors = (np.arange(len(lcp)) - 1).clip(min=0)
    min_lcp = lcp.copy()
    while tables:
        range_min_rank, range_min_lcp = tables.pop()
        active = np.flatnonzero((range_min_rank[cursors] >= ranks) & (min_lcp > 0))
        min_lcp[active] = np.minimum(min_lcp[active], range_min_lcp[cursors[active]])
        cursors[active] = (cursors[active] - (1 << len(tables))).clip(min=0)
    return min_lcp
