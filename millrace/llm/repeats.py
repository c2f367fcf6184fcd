"""Deduplicate substrings across documents using longest-previous-factor arrays.

Suffixes that share their first ``min_bytes`` bytes are partitioned into the same block
(:mod:`millrace.llm.suffix_blocks`). Each block builds a suffix array and finds, for every suffix, the longest match in
a document with a smaller id (:mod:`millrace.llm.suffix_arrays`). The search uses hashes only for partitioning;
matching compares the actual bytes.

A block that is skewed by a frequent substring is split into slices. A match found within a slice is final. Unmatched
suffixes, which include at most one document's copy of each window per slice, are repartitioned with a longer anchor.

Blocks are searched in multiple passes. Each pass scans the texts and frees its shuffle files before the next starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.batches import (
    SLICE_BYTES,
    arrow_type_of,
    offsets_from_sizes,
    flatten_bytes,
    merge_ranges,
    slices,
    stored,
    temp_column_name,
    encode_utf8,
    expand_struct,
)
from millrace.llm.suffix_arrays import compute_longest_previous_factors, sort_suffixes
from millrace.llm.suffix_blocks import (
    PACKED_SEGMENTS_SCHEMA,
    SuffixPartitioner,
    unpack_segments,
)
from millrace.operators.frames import union_all
from millrace.operators.joins import join_lookup

MIN_BYTES = 50
SUFFIXES_PER_BLOCK = 1 << 20
NUM_PASSES = 2

_RUN_SCHEMA = "id long, start int, stop int, checksum long, data binary"
_REMOVAL_RESULT_TYPE = (
    "struct<kept_bytes: binary, removed_spans: array<struct<start: int, stop: int>>>"
)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_suffixes: int = SUFFIXES_PER_BLOCK,
    waves: int = NUM_PASSES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    The first occurrence is kept, as are any repeats within that same document. Matches never span document boundaries
    and are computed on the original input. Rows with the same integer id are not matched against each other, and each
    is deduplicated based on its own text. Rows with a null id are left intact and do not affect other rows.

    Args:
        block_suffixes: Approximate maximum number of suffixes sorted per task, at 100 bytes of memory each.
        waves: Number of search passes. Disk usage shrinks by this factor, but each pass scans the texts. Does not
            affect the results.

    Returns:
        The input rows with ``kept_bytes`` (the remaining UTF-8 bytes) and ``removed_spans`` (the merged byte ranges
        that were removed). A range can start or end inside a character; use :func:`decode_kept_bytes` for valid text.
    """
    if min(min_bytes, block_suffixes, waves) < 1:
        raise ValueError("min_bytes, block_suffixes and waves must be positive")
    ids = F.col(id_column).cast("long")
    passages = documents.select(
        ids.alias("id"), F.lit(0).alias("start"), encode_utf8(text_column).alias("data")
    )
    duplicate_ranges = _find_duplicate_ranges(
        passages.dropna(subset="id"), min_bytes, block_suffixes, waves
    )
    join_key = temp_column_name()
    ranges_column = temp_column_name()
    # The collected set is bounded because a text has fewer ranges than bytes.
    ranges_by_document = duplicate_ranges.groupBy(F.col("id").alias(join_key)).agg(
        F.collect_set(F.struct("start", "stop", "checksum")).alias(ranges_column)
    )
    joined = join_lookup(
        documents.withColumn(join_key, ids), ranges_by_document, join_key
    )
    return expand_struct(
        joined, _cut(encode_utf8(text_column), F.col(ranges_column))
    ).drop(join_key, ranges_column)


def decode_kept_bytes(kept_bytes: Column | str = "kept_bytes") -> Column:
    """Decode the remaining bytes as UTF-8, replacing partial characters with U+FFFD."""
    kept_bytes = F.col(kept_bytes) if isinstance(kept_bytes, str) else kept_bytes
    return F.make_valid_utf8(kept_bytes.cast("string"))


def _find_duplicate_ranges(
    passages: DataFrame, window_size: int, block_suffixes: int, waves: int
) -> DataFrame:
    """Return byte ranges whose union covers exactly the windows that occur in an earlier document."""
    anchor_size = math.ceil(window_size / 4)
    max_slices = None
    duplicate_ranges = []
    while True:
        n_windows = F.greatest(F.octet_length("data") - window_size + 1, F.lit(0))
        n_suffixes = passages.agg(F.sum(n_windows)).first()[0] or 0
        partitioner = SuffixPartitioner(
            window_size,
            anchor_size,
            2 * n_suffixes // block_suffixes + 1,
            math.ceil(block_suffixes / 16),
        )
        block_sizes = passages.mapInArrow(
            partitioner.sizes, "block long, suffixes long"
        ).groupBy("block")
        n_slices = F.least(
            F.ceil(F.sum("suffixes") / block_suffixes), F.lit(max_slices)
        )
        skewed_blocks = stored(
            block_sizes.agg(n_slices.alias("slices")).filter("slices > 1"),
            "crowded-blocks",
        )

        partition_fns = (
            partial(partitioner.parcels, wave=pass_index, waves=waves)
            for pass_index in range(min(waves, partitioner.blocks))
        )
        results = union_all(
            _run_search_pass(
                passages.mapInArrow(fn, PACKED_SEGMENTS_SCHEMA),
                skewed_blocks,
                window_size,
            )
            for fn in partition_fns
        )
        duplicate_ranges.append(results.filter(F.isnull("data")).drop("data"))

        largest_slice_count = skewed_blocks.agg(F.max("slices")).first()[0]
        if largest_slice_count is None:
            return union_all(duplicate_ranges)
        passages = (
            results.filter(F.isnotnull("data")).select("id", "start", "data").distinct()
        )
        # Once the anchor spans the window, only identical windows cause skew, so use fewer slices to co-locate them.
        max_slices = largest_slice_count // 2 if anchor_size == window_size else None
        anchor_size = min(2 * anchor_size, window_size)


def _run_search_pass(
    packed_segments: DataFrame, skewed_blocks: DataFrame, window_size: int
) -> DataFrame:
    """Search each block of ``packed_segments``, splitting skewed blocks into slices, and materialize the results."""
    slice_id = F.pmod(F.xxhash64("places", "text"), F.col("slices"))
    blocks = (
        join_lookup(packed_segments, skewed_blocks, "block")
        .withColumn("slice", slice_id)
        .groupBy("block", "slice")
    )
    return stored(
        blocks.applyInArrow(
            lambda block: _search_block(block, window_size), _RUN_SCHEMA
        ),
        "repeats",
    )


def _search_block(packed_segments: pa.Table, window_size: int) -> pa.Table:
    """Return the runs of windows with an earlier match. For a slice, also return unmatched runs with their ``data``."""
    segments = unpack_segments(packed_segments)
    segment_indices = np.repeat(
        np.arange(len(segments.ids), dtype=np.int32), segments.counts
    )
    starts = np.arange(len(segment_indices)) + segment_indices * np.int64(
        window_size - 1
    )
    order, lcp = sort_suffixes(segments.text, starts, window_size)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order] = (
        compute_longest_previous_factors(
            segments.ids[segment_indices[order]], lcp, window_size
        )
        > 0
    )

    run_starts = np.flatnonzero(np.diff(2 * segment_indices + is_duplicate, prepend=-1))
    lengths = np.diff(run_starts, append=len(starts)) + window_size - 1
    should_emit = is_duplicate[run_starts] | packed_segments["slice"][0].is_valid
    run_starts, lengths = run_starts[should_emit], lengths[should_emit]
    run_segments = segment_indices[run_starts]
    offsets = (
        segments.starts[run_segments]
        + run_starts
        - offsets_from_sizes(segments.counts)[run_segments]
    )
    data = [
        segments.text[start : start + n]
        for start, n in zip(starts[run_starts].tolist(), lengths.tolist())
    ]
    return pa.table(
        {
            "id": segments.ids[run_segments],
            "start": offsets.astype(np.int32),
            "stop": (offsets + lengths).astype(np.int32),
            "checksum": pa.array(map(_checksum, data), pa.int64()),
            "data": pa.array(data, pa.binary(), mask=is_duplicate[run_starts]),
        }
    )


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) >> 1


def _cut(text: Column, runs: Column) -> Column:
    arrow_type = arrow_type_of(_REMOVAL_RESULT_TYPE)

    def remove_ranges_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, range_lists in batches:
            for rows in slices(flatten_bytes(texts)[1], SLICE_BYTES):
                flat_ranges = list(
                    zip(
                        *(
                            field.to_numpy().tolist()
                            for field in range_lists[rows].flatten().flatten()
                        )
                    )
                )
                offsets = offsets_from_sizes(
                    range_lists[rows].value_lengths().fill_null(0).to_numpy()
                )
                ranges_per_text = (
                    flat_ranges[start:stop] for start, stop in zip(offsets, offsets[1:])
                )
                yield pa.array(
                    map(_remove_byte_ranges, texts[rows].to_pylist(), ranges_per_text),
                    arrow_type,
                )

    return F.arrow_udf(
        remove_ranges_from_batches, _REMOVAL_RESULT_TYPE
    ).asNondeterministic()(text, runs)


def _remove_byte_ranges(
    text: bytes, runs: list[tuple[int, int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Merge and remove the byte ranges. Checksums filter out ranges that belong to another text with the same id."""
    spans = merge_ranges(
        (start, stop)
        for start, stop, checksum in runs
        if _checksum(text[start:stop]) == checksum
    )
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )
