"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word n-grams are broadcast as a set of hashes. Every n-gram of every document is hashed
and looked up, and each hit is verified against the actual words. The corpus is scanned once and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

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
    word_ngrams,
)
from millrace.operators.frames import union_all
from millrace.operators.joins import join_lookup

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALISE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_ENTRY = 200
_MATCHES_TYPE = "array<struct<first_word: int, stop_word: int, item_id: string>>"
_SCAN_TYPE = (
    f"struct<n_words: long, n_hit: long, matches: {_MATCHES_TYPE}, item_ids: array<string>, "
    "hit_spans: array<struct<start: int, stop: int>>>"
)

NgramIndex = dict[bytes, tuple[str | None, ...]]
Match = tuple[int, int, str | None]


class Benchmark:
    """An n-gram index over a DataFrame of benchmark items with ``item_id`` and ``text`` columns.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item with fewer than
    ``ngram_size`` words produces one shorter n-gram, and an item with null text or no words produces none. Rows with
    the same id form one item. Items with a null id are still matched but are omitted from ``item_ids``.

    The in-memory size of the index is estimated up front. If it exceeds ``max_broadcast_bytes``, the index is split
    into shards of about that size and the corpus is scanned once per shard.
    """

    def __init__(
        self,
        items: DataFrame,
        ngram_size: int = WINDOW_WORDS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        list_type = pa.list_(pa.binary())

        def extract_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = (
                    text.translate(_NORMALISE) for text in batch["text"].to_pylist()
                )
                ngrams = [list(word_ngrams(text.split(), ngram_size)) for text in texts]
                yield pa.record_batch(
                    [batch["item_id"], pa.array(ngrams, list_type)],
                    ["item_id", "windows"],
                )

        items = items.select(
            F.col("item_id").cast("string"), encode_utf8("text").alias("text")
        )
        items = items.mapInArrow(
            extract_ngrams, "item_id string, windows array<binary>"
        )
        self._entries = stored(
            items.select(F.explode("windows").alias("window"), "item_id").distinct(),
            "benchmark",
        )
        estimated_bytes = (
            self._entries.agg(
                F.sum(F.octet_length("window") + _BYTES_PER_ENTRY)
            ).first()[0]
            or 1
        )
        self._shares = math.ceil(estimated_bytes / max_broadcast_bytes)

    def find(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add columns describing each document's overlap with the benchmark.

        The columns are ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``matches``, the
        matched word ranges per item; ``item_ids``, sorted as strings; and ``hit_spans``, the merged ranges as byte
        offsets. Null text has no words. Rows are scanned independently. Existing columns with these names are replaced.
        """
        df, result, temp_cols = self._scan(documents, text_column)
        return expand_struct(df, result).drop(*temp_cols)

    def drop_documents(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows with no benchmark match, unchanged. Rows with null or empty text are kept."""
        df, result, temp_cols = self._scan(documents, text_column)
        return df.filter(result["n_hit"] == 0).drop(*temp_cols)

    def remove_spans(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Remove matched spans from the text column, keeping all rows. Null text stays null."""
        df, result, temp_cols = self._scan(documents, text_column)
        text = encode_utf8(text_column)
        spans_col = temp_column_name()
        starts = F.array_prepend(F.col(spans_col)["stop"], 0)
        stops = F.array_append(F.col(spans_col)["start"], F.octet_length(text))
        parts = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(text, start + 1, stop - start).cast(
                "string"
            ),
        )
        cleaned = F.when(F.isnotnull(text_column), F.array_join(parts, ""))
        return (
            df.withColumn(spans_col, result["hit_spans"])
            .withColumn(text_column, cleaned)
            .drop(spans_col, *temp_cols)
        )

    def _scan(
        self, documents: DataFrame, text_column: str
    ) -> tuple[DataFrame, Column, list[str]]:
        """Return the DataFrame to scan, a struct column with the scan result, and the temporary columns to drop."""
        text, prior_matches, temp_cols = (
            encode_utf8(text_column),
            F.lit(None).cast(_MATCHES_TYPE),
            [],
        )
        if self._shares > 1:
            # Materialize matches for all shards except shard 0, then join them on the text digest for the final scan.
            digest_col, matches_col = temp_cols = [
                temp_column_name(),
                temp_column_name(),
            ]
            documents = documents.withColumn(digest_col, F.sha2(text, 256))
            scans = (
                self._scan_share(shard, text, prior_matches)["matches"]
                for shard in range(1, self._shares)
            )
            hit_dfs = (
                documents.select(digest_col, F.explode(scan).alias(matches_col))
                for scan in scans
            )
            match_dfs = [stored(hit_df.distinct(), "hits") for hit_df in hit_dfs]
            lookup_df = (
                union_all(match_dfs)
                .groupBy(digest_col)
                .agg(F.collect_set(matches_col).alias(matches_col))
            )
            documents, prior_matches = join_lookup(
                documents, lookup_df, digest_col
            ), F.col(matches_col)
        return documents, self._scan_share(0, text, prior_matches), temp_cols

    def _scan_share(self, shard: int, text: Column, prior_matches: Column) -> Column:
        entries = self._entries.filter(
            F.pmod(F.xxhash64("window", "item_id"), self._shares) == shard
        ).toArrow()
        ids_by_ngram = defaultdict(list)
        for ngram, item_id in zip(
            entries["window"].to_pylist(), entries["item_id"].to_pylist()
        ):
            ids_by_ngram[ngram].append(item_id)
        index = {ngram: tuple(item_ids) for ngram, item_ids in ids_by_ngram.items()}
        broadcast_index = self._entries.sparkSession.sparkContext.broadcast(
            (index, _build_hash_sets(index))
        )
        arrow_type = arrow_type_of(_SCAN_TYPE)

        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, prior_batch in batches:
                for rows in slices(flatten_bytes(texts)[1], SLICE_BYTES):
                    matches = [
                        [tuple(match.values()) for match in row or ()]
                        for row in prior_batch[rows].to_pylist()
                    ]
                    yield pa.array(
                        _scan_texts(
                            texts[rows].to_pylist(), matches, *broadcast_index.value
                        ),
                        arrow_type,
                    )

        return F.arrow_udf(scan, _SCAN_TYPE).asNondeterministic()(text, prior_matches)


def _rolling_ngram_hashes(
    words: Iterable[bytes], max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 1 to ``max_length`` with the rolling hashes of all n-grams of that length."""
    ngram_hashes = word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    for length in range(1, max_length + 1):
        yield length, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * _MULTIPLIER + word_hashes[length:]


def _build_hash_sets(index: NgramIndex) -> dict[int, np.ndarray]:
    """Return sorted arrays of n-gram hashes, keyed by n-gram length in words."""
    ngrams_by_length = defaultdict(list)
    for ngram in index:
        ngrams_by_length[ngram.count(b" ") + 1].append(ngram)
    hash_sets = {}
    for length, ngrams in ngrams_by_length.items():
        for _, hashes in _rolling_ngram_hashes(
            chain.from_iterable(map(bytes.split, ngrams)), length
        ):
            hash_sets[length] = hashes[::length]
    return {length: np.sort(hashes) for length, hashes in hash_sets.items()}


def _scan_texts(
    texts: list[bytes],
    matches: list[list[Match]],
    index: NgramIndex,
    hash_sets: dict[int, np.ndarray],
) -> list[tuple]:
    """Append verified n-gram matches to each text's ``matches`` in place and return a summary per text."""
    texts = [text.translate(_NORMALISE) for text in texts]
    words = [text.split() for text in texts]
    offsets = offsets_from_sizes(list(map(len, words)))
    for length, hashes in _rolling_ngram_hashes(
        chain.from_iterable(words), max(hash_sets, default=0)
    ):
        if (index_hashes := hash_sets.get(length)) is None:
            continue
        candidates = np.flatnonzero(
            index_hashes.take(np.searchsorted(index_hashes, hashes), mode="clip")
            == hashes
        )
        rows = np.searchsorted(offsets, candidates, "right") - 1
        for row, start in zip(rows.tolist(), (candidates - offsets[rows]).tolist()):
            if start + length <= len(words[row]):
                item_ids = index.get(b" ".join(words[row][start : start + length]), ())
                matches[row] += [
                    (start, start + length, item_id) for item_id in item_ids
                ]
    return [
        _summarize_matches(text, len(text_words), hits)
        for text, text_words, hits in zip(texts, words, matches)
    ]


def _summarize_matches(text: bytes, n_words: int, matches: list[Match]) -> tuple:
    if not matches:
        return n_words, 0, [], [], []
    spans_by_id = defaultdict(list)
    for start, stop, item_id in matches:
        spans_by_id[item_id].append((start, stop))
    merged_spans = merge_ranges(chain.from_iterable(spans_by_id.values()))
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    return (
        n_words,
        sum(stop - start for start, stop in merged_spans),
        [
            (*span, item_id)
            for item_id in sorted(spans_by_id, key=str)
            for span in merge_ranges(spans_by_id[item_id])
        ],
        sorted(spans_by_id.keys() - {None}),
        [
            (word_offsets[start][0], word_offsets[stop - 1][1])
            for start, stop in merged_spans
        ],
    )
