"""A byte-level double-array trie (Aoe, 1989) with vectorized prefix search from many start positions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

NONE = -1
ALPHABET_SIZE = 256


class DoubleArray(NamedTuple):
    """A trie where state ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArray:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray(b"\1" * ALPHABET_SIZE)
        base, check, value = {}, {}, {}
        stack = [(0, 0, sorted(values))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[state] = _allocate_slots(occupied, list(children))
                check.update({base[state] + byte: state for byte in children})
                stack += [
                    (base[state] + byte, depth + 1, group)
                    for byte, group in children.items()
                ]
        arrays = [
            np.full(len(occupied) + ALPHABET_SIZE, default, np.int32)
            for default in (0, NONE, NONE)
        ]
        for array, entries in zip(arrays, (base, check, value)):
            array[list(entries)] = list(entries.values())
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for all keys found in ``data``, in order of increasing length.

        A match starting at offset ``i`` must end at or before ``limits[i]``.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            valid = np.flatnonzero(self.check[next_states] == states)
            starts = starts[valid]
            states = next_states[valid]
            length = length + 1
            values = self.value[states]
            terminal = np.flatnonzero(values != NONE)
            yield length, starts[terminal], values[terminal]
            active = np.flatnonzero(starts + length < limits[starts])
            starts, states = starts[active], states[active]


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Reserve slots for the sorted ``labels`` at the first conflict-free base near the array's end; return the base."""
    slot = max(ALPHABET_SIZE, len(occupied) - 2 * ALPHABET_SIZE)
    while (slot := occupied.find(0, slot)) != -1:
        if not any(
            idx < len(occupied) and occupied[idx]
            for idx in (slot - labels[0] + label for label in labels)
        ):
            break
        slot += 1
    base = (len(occupied) if slot == -1 else slot) - labels[0]
    occupied.extend(bytes(max(0, base + labels[-1] + 1 - len(occupied))))
    for label in labels:
        occupied[base + label] = 1
    return base
