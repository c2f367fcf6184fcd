"""Connect 64-bit codes within a given Hamming distance without materializing all matching pairs.

Each bit partition indexes all codes, bucketed into cells by a subset of the partition's bits. Each code gets its own
thresholds (see :mod:`millrace.llm.pigeonhole`) and is shuffled only to cells within them, where it probes the other
bits with the remaining radius. Skewed cells are split into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import pigeonhole
from millrace.llm.batches import offsets_from_sizes, slices, stored, sum_counts
from millrace.llm.pigeonhole import (
    BITS,
    Bits,
    CandidateEstimator,
    allocate_thresholds,
    bit_flip_masks,
    bits_to_mask,
)
from millrace.operators.joins import join_lookup

TILE_ROWS = 1 << 16
MIN_CELLS = 16
CANDIDATE_BATCH_SIZE = 1 << 18
# Sentinel radius that distinguishes index entries from probes.
INDEXED = -1


def find_spanning_edges(
    codes_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``code``, ``other``) with the same connected components as all pairs within ``max_distance``.

    Args:
        codes_df: A single column of distinct, non-null bigints. It is scanned several times.
        max_distance: Maximum Hamming distance at which two codes are linked.
        tile_rows: Approximate maximum number of index entries, and separately of probes, held by one task.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"distance must be between 0 and {BITS - 1}")
    search = _plan_search(codes_df, max_distance, tile_rows)
    entries_df = codes_df.mapInArrow(
        search.entries, "part int, cell long, code long, radius int"
    )
    tiles = _split_skewed_cells(entries_df, tile_rows).groupBy("part", "cell", "tile")
    return tiles.applyInArrow(
        lambda key, tile: search.link_tile(key[0].as_py(), tile),
        "code long, other long",
    )


@dataclass(frozen=True)
class _HammingSearch:
    estimator: CandidateEstimator
    cell_bits: int

    def split(self, part: int) -> tuple[Bits, Bits]:
        """Split a partition into the bits probed within a cell and the least correlated bits, used as the cell key."""
        bits = self.estimator.partitions[part]
        return bits[: -self.cell_bits], bits[-self.cell_bits :]

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one index entry per code and partition, plus a probe for each cell within the code's threshold."""
        for codes in map(_codes_from_batch, batches):
            for part, thresholds in enumerate(
                allocate_thresholds(self.estimator.costs(codes))
            ):
                _, cell_bits = self.split(part)
                cells = codes & bits_to_mask(cell_bits)
                yield _entry_batch(part, cells, codes, np.full(len(codes), INDEXED))
                for weight in range(thresholds.max(initial=-1) + 1):
                    active = thresholds >= weight
                    for flip_mask in bit_flip_masks(cell_bits, weight):
                        yield _entry_batch(
                            part,
                            cells[active] ^ flip_mask,
                            codes[active],
                            thresholds[active] - weight,
                        )

    def link_tile(self, part: int, tile: pa.Table) -> pa.Table:
        """Probe the tile's index, verify the candidates and return a spanning forest of the verified pairs."""
        probe_bits, _ = self.split(part)
        codes, nodes = np.unique(
            tile["code"].to_numpy().view(np.uint64), return_inverse=True
        )
        radii = tile["radius"].to_numpy()
        keys = codes & bits_to_mask(probe_bits)
        index = nodes[radii == INDEXED]
        index = index[np.argsort(keys[index])]
        roots = np.arange(len(codes))
        for weight in range(radii.max() + 1):
            probes = nodes[radii >= weight]
            for probe_pos, index_pos in _matches(
                keys[probes], bit_flip_masks(probe_bits, weight), keys[index]
            ):
                left, right = probes[probe_pos], index[index_pos]
                is_match = (left > right) & (
                    np.bitwise_count(codes[left] ^ codes[right])
                    <= self.estimator.distance
                )
                roots = _union_components(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(codes)))
        return pa.table(
            {
                "code": codes[non_roots].view(np.int64),
                "other": codes[roots[non_roots]].view(np.int64),
            }
        )


def _plan_search(df: DataFrame, max_distance: int, tile_rows: int) -> _HammingSearch:
    """Choose the bit partitions and fit the estimator on all codes. Only fixed-size aggregates reach the driver."""
    n_codes = df.count()
    bit_counts = sum_counts(
        df,
        lambda batch: pigeonhole.joint_bit_counts(_codes_from_batch(batch)).ravel(),
        BITS * BITS,
    )
    widths = pigeonhole.partition_widths(n_codes, max_distance)
    partitions = pigeonhole.group_correlated_bits(
        bit_counts.reshape(BITS, BITS), n_codes, widths
    )
    estimator = CandidateEstimator(partitions, max_distance)
    estimator.fit(
        sum_counts(
            df,
            lambda batch: estimator.histograms(_codes_from_batch(batch)),
            estimator.n_bins,
        )
    )
    return _HammingSearch(
        estimator, math.ceil(math.log2(max(4 * n_codes / tile_rows, MIN_CELLS)))
    )


def _split_skewed_cells(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed cells by adding a ``tile`` column that pairs each index slice with each probe slice."""
    is_index_entry = F.col("radius") == INDEXED
    slice_counts_df = entries_df.groupBy("part", "cell").agg(
        F.ceil(F.count_if(is_index_entry) / tile_rows).alias("index_slices"),
        F.ceil(F.count_if(~is_index_entry) / tile_rows).alias("probe_slices"),
    )
    skewed_df = stored(
        slice_counts_df.filter("index_slices > 1 OR probe_slices > 1"), "crowded-cells"
    )
    grid_rows, grid_cols = (
        F.greatest(name, F.lit(1)) for name in ("index_slices", "probe_slices")
    )
    salt = F.pmod(
        F.xxhash64("code"), F.when(is_index_entry, grid_rows).otherwise(grid_cols)
    )
    row_tiles = F.sequence(salt * grid_cols, (salt + 1) * grid_cols - 1)
    column_tiles = F.sequence(salt, grid_rows * grid_cols - 1, grid_cols)
    tile = F.explode(F.when(is_index_entry, row_tiles).otherwise(column_tiles))
    return join_lookup(entries_df, skewed_df, ["part", "cell"]).select(
        *entries_df.columns, tile.alias("tile")
    )


def _codes_from_batch(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy().view(np.uint64)


def _entry_batch(
    part: int, cells: np.ndarray, codes: np.ndarray, radii: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.full(len(codes), part, np.int32),
        cells.view(np.int64),
        codes.view(np.int64),
        radii.astype(np.int32),
    ]
    return pa.record_batch(columns, ["part", "cell", "code", "radius"])


def _matches(
    keys: np.ndarray, masks: np.ndarray, sorted_index: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of positions in ``keys`` and ``sorted_index`` whose values XOR to one of ``masks``."""
    step = max(1, CANDIDATE_BATCH_SIZE // len(keys))
    for mask_start in range(0, len(masks), step):
        lookup_keys = (masks[mask_start : mask_start + step, None] ^ keys).ravel()
        starts = np.searchsorted(sorted_index, lookup_keys)
        match_counts = np.searchsorted(sorted_index, lookup_keys, "right") - starts
        offsets = offsets_from_sizes(match_counts)
        for chunk in slices(offsets, CANDIDATE_BATCH_SIZE):
            probes = np.repeat(np.arange(chunk.start, chunk.stop), match_counts[chunk])
            relative_pos = (
                np.arange(offsets[chunk.start], offsets[chunk.stop]) - offsets[probes]
            )
            yield probes % len(keys), starts[probes] + relative_pos


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair (union-find). Paths are fully compressed on both input and output."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
