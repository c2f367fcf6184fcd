"""Tests for SimHash grouping against an all-pairs reference, and for the Hamming search planning steps."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm import hamming, pigeonhole, queries
from millrace.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from millrace.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import get_physical_plan, settings, values

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(codes: dict, max_distance: int) -> list:
    return [
        (a, b)
        for a in codes
        for b in codes
        if a < b and ((codes[a] ^ codes[b]) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_hashes(distance: int) -> list[int]:
    """Generate hashes from random walks of about ``distance`` bit flips per step, plus a dense cluster (a third of the total)."""
    rng, codes = random.Random(distance), set()
    for _ in range(100):
        code = rng.getrandbits(64)
        for _ in range(10):
            code ^= int(
                pigeonhole.bits_to_mask(
                    rng.sample(
                        range(64), rng.choice([distance, distance, distance + 1])
                    )
                )
            )
            codes.add(code)
    variable_bits = rng.sample(range(64), 22)
    codes |= {
        code
        ^ int(pigeonhole.bits_to_mask(rng.sample(variable_bits, rng.randrange(22))))
        for _ in range(500)
    }
    return [code - 2**63 for code in sorted(codes)]


def test_job_matches_all_pairs_reference(spark, corpus, sample_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    components = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        values(
            queries.simhash_groups(spark, corpus),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
    assert len(set(components.values())) < len(fingerprints)


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    long_text = generate_prose(random.Random(0), 70_000)
    texts = [
        None,
        "",
        " \t\n\x0b",
        "One",
        "a  B\fc",
        "ÄÖ x\xa0y\x1cz w v",
        "a b c d e",
        "a " * 99,
        long_text,
    ]
    actual = collect_ordered(
        make_documents_from_texts(spark, *texts).withColumn(
            "code", fingerprint("text")
        ),
        "code",
    )
    assert [code % 2**64 for code in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("distance", "tile_rows", "widths"),
    [(0, 1000, None), (4, 60, None), (4, 500, [32, 32]), (7, 1000, None)],
)
def test_spanning_edges_produce_same_components_as_all_pairs(
    spark, monkeypatch, distance, tile_rows, widths
):
    if widths:
        monkeypatch.setattr(pigeonhole, "partition_widths", lambda *_: widths)
    codes = generate_clustered_hashes(distance)
    codes_df = create_local_df(spark, zip(codes), "code long").coalesce(3)
    edges = hamming.find_spanning_edges(codes_df, distance, tile_rows).collect()
    expected = reference_connected_components(
        codes, find_pairs_within_distance({code: code for code in codes}, distance)
    )
    assert reference_connected_components(codes, edges) == expected


def test_skewed_cell_splits_into_bounded_tiles_covering_all_pairs(spark):
    entries = [
        (0, 0, code, radius) for code in range(600) for radius in (hamming.INDEXED, 1)
    ]
    tiled_df = hamming._split_skewed_cells(
        create_local_df(spark, entries, "part int, cell long, code long, radius int"),
        100,
    )
    row_counts = Counter(values(tiled_df, "tile", "radius"))
    assert max(row_counts.values()) < 150
    assert (
        sum(
            row_counts[tile, hamming.INDEXED] * row_counts[tile, 1]
            for tile in range(36)
        )
        == 600 * 600
    )


def test_allocates_minimum_cost_valid_thresholds():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for code in range(40):
        assert tuple(thresholds[:, code] + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, code].sum(),
        )


def test_correlated_bits_share_partition_skipped_by_skewed_codes():
    codes = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    correlated_bits = list(range(1, 64, 4))
    codes[:10_000] |= pigeonhole.bits_to_mask(correlated_bits)
    partitions = pigeonhole.group_correlated_bits(
        pigeonhole.joint_bit_counts(codes), len(codes), [16] * 4
    )
    assert sorted(partitions[0]) == correlated_bits
    estimator = pigeonhole.CandidateEstimator(partitions, 4)
    estimator.fit(estimator.histograms(codes))
    assert set(pigeonhole.allocate_thresholds(estimator.costs(codes[:10_000]))[0]) == {
        -1
    }


def test_partition_width_increases_with_corpus_size():
    assert [
        len(pigeonhole.partition_widths(n_codes, 4))
        for n_codes in (10**3, 10**6, 10**10)
    ] == [5, 3, 2]


def test_handles_null_ids_duplicates_and_column_collisions(spark):
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 300) for seed in range(3)
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a.replace("the", "THE")),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(2, None), (1, "")]
    documents_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit("own") for name in ("code", "component_id", "id")}
    )
    groups = values(find_near_duplicate_groups(documents_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, 5),
        (1, 1),
        (2, 1),
        (5, 5),
        (5, 5),
        (5, 5),
        (9, 5),
    ]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        [(None, text_c), (1, ""), (5, text_a), (5, text_b)]
    )


def test_shuffles_text_once_after_map_side_deduplication(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(make_documents_from_texts(spark, "a", "b"))
        )
    text_subplan = plan.partition("LocalTableScan")[0]
    assert (
        text_subplan.count("Exchange") == 1
        and "Partial" in text_subplan.partition("Exchange")[2]
    )


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(make_documents_from_texts(spark)).collect() == []
