"""Partition the suffixes of many texts into blocks, so that suffixes starting with the same window are co-located.

A window's anchor is its minimizer, the fixed-length substring with the lowest hash, and serves as the partition key.
Adjacent windows usually share an anchor, so they are shuffled together as one text segment, which costs a few bytes
per suffix instead of a whole window. Segments for the same block are packed into compressed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from millrace.llm.batches import binary_array, offsets_from_sizes, flatten_bytes, slices

PACKED_SEGMENTS_SCHEMA = "block long, places binary, text binary"
PACK_BATCH_BYTES = 1 << 24
HASH_BATCH_WINDOWS = 1 << 13
# The odd 64-bit number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_VARINT_THRESHOLDS = np.array([1 << shift for shift in range(7, 64, 7)], np.uint64)


class Segments(NamedTuple):
    """Document segments concatenated in ``text``. Each has ``counts`` windows, the first at byte offset ``starts``."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    text: bytes


@dataclass(frozen=True)
class SuffixPartitioner:
    """Assigns suffixes to blocks, given batches of passages with the columns ``id``, ``start`` and ``data``."""

    window: int
    anchor: int
    blocks: int
    parcel_suffixes: int

    def sizes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial suffix counts for each block."""
        for passages in _split_batches(batches):
            _, counts, blocks = self._cut(*flatten_bytes(passages["data"]))
            block_starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            yield pa.record_batch(
                {
                    "block": blocks[block_starts],
                    "suffixes": np.add.reduceat(counts, block_starts),
                }
            )

    def parcels(
        self, batches: Iterator[pa.RecordBatch], wave: int = 0, waves: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``PACKED_SEGMENTS_SCHEMA`` rows for the blocks where ``block % waves == wave``.

        Every window appears in exactly one row across all waves.
        """
        compress = zstandard.ZstdCompressor(level=1).compress
        for passages in _split_batches(batches):
            data, offsets = flatten_bytes(passages["data"])
            segment_columns = self._cut(data, offsets)
            in_wave = segment_columns[-1] % waves == wave
            positions, counts, blocks = (column[in_wave] for column in segment_columns)
            rows = np.searchsorted(offsets, positions, "right") - 1
            starts = passages["start"].to_numpy()[rows] + positions - offsets[rows]
            locations = np.column_stack(
                [passages["id"].to_numpy()[rows], starts, counts]
            )
            text = data.tobytes()
            ends = positions + counts + self.window - 1
            size_splits = np.diff(np.cumsum(counts) // self.parcel_suffixes, prepend=-1)
            pack_starts = np.flatnonzero(np.diff(blocks, prepend=-1) | size_splits)
            bounds = np.append(pack_starts, len(blocks))
            # With many blocks, each packed row holds few segments, so only compression is done row by row.
            segments = map(text.__getitem__, map(slice, positions.data, ends.data))
            texts = [
                compress(b"".join(islice(segments, size)))
                for size in np.diff(bounds).tolist()
            ]
            encoded, value_offsets = _encode_varints(locations.ravel())
            cols = [
                blocks[pack_starts],
                binary_array(encoded, value_offsets[3 * bounds]),
                pa.array(texts, pa.binary()),
            ]
            yield pa.record_batch(cols, ["block", "places", "text"])

    def _cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and block of each segment, sorted by block."""
        n_windows = max(len(data) - self.window + 1, 0)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[(offsets - self.window + 1).clip(min=0)] = (
            True
        )
        step = min(HASH_BATCH_WINDOWS, self.parcel_suffixes)
        is_boundary[::step] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, step):
            hashes = _fold(
                data[start : start + step + self.window - 1].astype(np.uint64),
                self.anchor,
                _combine_hashes,
            )
            minimizers = _fold(
                _mix_hashes(hashes),
                self.window - self.anchor + 1,
                lambda a, b, _: np.minimum(a, b),
            )
            batch_mask = is_boundary[start : start + len(minimizers)]
            batch_mask[1:] |= minimizers[1:] != minimizers[:-1]
            anchors.append(minimizers[batch_mask])
        positions = np.flatnonzero(is_boundary[:n_windows])
        counts = np.diff(positions, append=n_windows)
        blocks = ((_mix_hashes(np.concatenate(anchors)) >> 16) % self.blocks).astype(
            np.int64
        )
        in_bounds = np.flatnonzero(
            positions + self.window
            <= offsets[np.searchsorted(offsets, positions, "right")]
        )
        by_block = in_bounds[
            np.argsort(
                blocks[in_bounds].astype(np.min_scalar_type(self.blocks)), kind="stable"
            )
        ]
        return positions[by_block], counts[by_block], blocks[by_block]


def unpack_segments(packed: pa.Table) -> Segments:
    """Decode the segments in rows produced by :meth:`SuffixPartitioner.parcels`."""
    decompress = zstandard.ZstdDecompressor().decompress
    locations = _decode_varints(
        flatten_bytes(packed["places"].combine_chunks())[0]
    ).reshape(-1, 3)
    return Segments(*locations.T, b"".join(map(decompress, packed["text"].to_pylist())))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slices(flatten_bytes(batch["data"])[1], PACK_BATCH_BYTES)
        )


def _fold(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], covered)
        covered += shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Combine the polynomial hashes of two ``width``-byte strings into the hash of their concatenation."""
    return left * np.uint64(pow(HASH_MULTIPLIER, width, 1 << 64)) + right


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 29) * np.uint64(HASH_MULTIPLIER)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode bigints as varints (seven bits per byte, high bit for continuation) and return the bytes and offsets."""
    values = values.view(np.uint64)
    sizes = np.searchsorted(_VARINT_THRESHOLDS, values, "right") + 1
    offsets = offsets_from_sizes(sizes)
    encoded = (values.repeat(sizes) >> _varint_shifts(offsets)).astype(np.uint8) | 0x80
    encoded[offsets[1:] - 1] &= 0x7F
    return encoded, offsets


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    offsets = np.append(0, np.flatnonzero(encoded < 0x80) + 1)
    return np.add.reduceat(
        (encoded & 0x7F) << _varint_shifts(offsets), offsets[:-1]
    ).view(np.int64)


def _varint_shifts(offsets: np.ndarray) -> np.ndarray:
    return 7 * (np.arange(offsets[-1]) - offsets[:-1].repeat(np.diff(offsets))).view(
        np.uint64
    )
