"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from millrace.llm.batches import (
    map_texts,
    stored,
    temp_column_name,
    encode_utf8,
    word_ngrams,
)
from millrace.llm.hamming import TILE_ROWS, find_spanning_edges
from millrace.operators.components import find_connected_components
from millrace.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than
    half of the space-joined shingles, including duplicates. A text shorter than a shingle counts as one shingle, and
    a text with no words has a fingerprint of zero.
    """
    return map_texts(
        text, lambda texts: [_simhash(text, shingle_words) for text in texts], "long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first, so exact duplicates add nothing to the cost of the search.

    Returns:
        One row per input row, including duplicates, with only its id, ``fingerprint`` and ``component_id`` (the
        smallest id in its group). Null and empty texts have a fingerprint of zero and are matched like any other.
        Rows with a null id are matched too, and ``component_id`` is null only if every id in the group is null.
    """
    hashed = documents.select(
        F.col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("code"),
    )
    hashed = stored(hashed, "fingerprints")
    distinct_codes = stored(
        hashed.groupBy("code").agg(F.min("id").alias("first_id")),
        "distinct-fingerprints",
    )
    labels = find_connected_components(
        find_spanning_edges(distinct_codes.select("code"), max_distance, tile_rows)
    )

    distinct_codes = distinct_codes.join(
        labels.withColumnRenamed("node", "code"), "code", "left"
    )
    distinct_codes = distinct_codes.withColumn("label", F.coalesce("label", "code"))
    component_ids = distinct_codes.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_lookup(distinct_codes, component_ids, "label").select(
        "code", "component_id"
    )
    return join_lookup(hashed, components, "code").select(
        F.col("id").alias(id_column), F.col("code").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ordered last. Ties on id are broken by a hash of the text,
    and only one copy of a duplicated row is kept.
    """
    sort_key = temp_column_name()
    row_number = temp_column_name()
    key_struct = F.struct(
        F.isnull(id_column), id_column, F.xxhash64(encode_utf8(text_column))
    )
    (id_field,) = documents.select(id_column).schema
    key_type = (
        StructType()
        .add("unnamed", "boolean")
        .add("id", id_field.dataType)
        .add("digest", "long")
    )
    keyed = documents.withColumn(sort_key, key_struct.cast(key_type))
    groups = find_near_duplicate_groups(
        keyed, shingle_words, max_distance, id_column=sort_key, text_column=text_column
    )
    keys_to_keep = (
        groups.filter(F.col(sort_key) == F.col("component_id"))
        .select(sort_key)
        .distinct()
    )
    # Spark keeps only the first row per key both before and after the shuffle. An inner join reuses that shuffle,
    # whereas a semi join would be pushed below it and shuffle the texts a second time.
    numbered = keyed.withColumn(
        row_number, F.row_number().over(Window.partitionBy(sort_key).orderBy(sort_key))
    )
    return (
        numbered.filter(F.col(row_number) == 1)
        .join(keys_to_keep, sort_key)
        .drop(sort_key, row_number)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    shingles = word_ngrams(text.lower().split(), shingle_words)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
