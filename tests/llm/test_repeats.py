"""Tests for exact substring deduplication against a brute-force index of all byte windows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.repeats import decode_kept_bytes, remove_duplicate_substrings
from millrace.llm.suffix_arrays import compute_longest_previous_factors, sort_suffixes
from millrace.llm.suffix_blocks import SuffixPartitioner, unpack_segments
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import values

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9]), min_size=1, max_size=60
).map(b"".join)


def reference_remove_repeats(rows, window_size: int = 50) -> list[tuple]:
    """Return the document ID, remaining bytes and removed spans for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_doc_id_by_window.setdefault(data[start : start + window_size], doc_id)
    results = []
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                kept_bytes,
                tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
            )
        )
    return results


def assert_matches_reference(spark, rows, window_size: int = 50, **options) -> None:
    deduplicated_rows = remove_duplicate_substrings(
        make_documents_df(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed_spans)))
        for row in deduplicated_rows
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, window_size))


def test_job_matches_brute_force_reference(spark, corpus, sample_texts):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in sample_texts.items()}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in reference_remove_repeats(
            sorted(sample_texts.items())
        )
    ]
    result_df = queries.repeat_removal(spark, corpus)
    assert (
        values(result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@given(
    repetitive_bytes,
    st.integers(1, 20),
    st.integers(1, 20),
    st.randoms(use_true_random=False),
)
@settings(deadline=None, database=None)
def test_suffix_order_and_longest_previous_factors_match_brute_force(
    text, depth, min_length, rng
):
    depth = min(depth, len(text))
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    positions = np.array([rng.randrange(len(prefixes)) for _ in prefixes])
    suffix_array, lcp = sort_suffixes(text, np.arange(len(prefixes)), depth)
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    for start, factor in zip(
        suffix_array,
        compute_longest_previous_factors(positions[suffix_array], lcp, min_length),
    ):
        earlier_prefixes = {
            prefixes[i] for i in np.flatnonzero(positions < positions[start])
        }
        max_lcp = max(
            (
                len(os.path.commonprefix([prefixes[start], prefix]))
                for prefix in earlier_prefixes
            ),
            default=0,
        )
        assert factor == (max_lcp if max_lcp >= min_length else 0)


@given(
    st.lists(repetitive_bytes, min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(1, 9),
)
@settings(deadline=None, database=None)
def test_partitioner_emits_each_window_once_and_colocates_duplicates(
    texts, anchor_length, n_passes
):
    doc_ids = [(-1) ** i * (2**63 - 1 - i) for i in range(len(texts))]
    input_batch = pa.record_batch(
        {"id": doc_ids, "start": [0] * len(texts), "data": texts}
    )
    emitted_windows, block_by_window = [], {}
    batches = [
        batch
        for pass_index in range(n_passes)
        for batch in SuffixPartitioner(12, anchor_length, 7, 16).parcels(
            [input_batch], pass_index, n_passes
        )
    ]
    for packed_row in pa.Table.from_batches(batches).to_pylist():
        segments, offset = unpack_segments(pa.Table.from_pylist([packed_row])), 0
        for doc_id, start, count in zip(segments.ids, segments.starts, segments.counts):
            for i in range(count):
                emitted_windows.append(
                    (
                        doc_id,
                        start + i,
                        window := segments.text[offset + i : offset + i + 12],
                    )
                )
                assert (
                    block_by_window.setdefault(window, packed_row["block"])
                    == packed_row["block"]
                )
            offset += count + 11
    expected_windows = [
        (doc_id, offset, text[offset : offset + 12])
        for doc_id, text in zip(doc_ids, texts)
        for offset in range(len(text) - 11)
    ]
    assert sorted(emitted_windows) == sorted(expected_windows)


def test_skewed_input_matches_reference_when_blocks_are_split(spark):
    rng = random.Random(0)
    passage = generate_prose(rng, 14)
    line = generate_prose(rng, 5)
    texts = [
        f"{generate_prose(rng, 9)} {rng.choice([passage, line, ''])} {generate_prose(rng, 9)}"
        for _ in range(400)
    ]
    texts += [passage] * 200 + ["a" * 3000, "b" + "a" * 2500, "ab" * 900]
    assert_matches_reference(
        spark,
        list(zip(rng.sample(range(-500, 500), len(texts)), texts)),
        block_suffixes=1000,
    )


@pytest.mark.parametrize("window", [7, 50])
def test_handles_edge_case_rows(spark, window):
    text_a, text_b, long_text = (
        generate_prose(random.Random(seed), n_words)
        for seed, n_words in enumerate([30, 30, 40_000])
    )
    rows = [
        (3, text_a),
        (3, text_a),
        (1, text_b + text_b),
        (3, text_b),
        (None, text_a),
        (0, None),
        (2, ""),
        (4, text_a),
    ]
    rows += [
        (5, "x" * 49),
        (6, "x" * 50),
        (7, "x" * 49),
        (8, "x" * 51),
        (9, long_text),
        (10, long_text[-999:] + "!"),
    ]
    assert_matches_reference(spark, rows, window)


def test_handles_column_collisions_and_split_multibyte_character(spark):
    documents_df = make_documents_from_texts(spark, "-" * 50 + "é", "-" * 50 + "è!")
    colliding_columns = {
        name: F.lit("own") for name in ("id", "start", "data", "kept_bytes")
    }
    deduplicated_df = remove_duplicate_substrings(
        documents_df.withColumns(colliding_columns)
    ).withColumn("text", decode_kept_bytes())
    assert collect_ordered(deduplicated_df, "text") == ["-" * 50 + "é", "�!"]
    assert deduplicated_df.columns == [
        *documents_df.columns,
        *colliding_columns,
        "removed_spans",
    ]


def test_rejects_zero_waves(spark):
    with pytest.raises(ValueError, match="positive"):
        remove_duplicate_substrings(make_documents_from_texts(spark, "text"), waves=0)


def test_empty_input_produces_empty_output(spark):
    assert_matches_reference(spark, [])
