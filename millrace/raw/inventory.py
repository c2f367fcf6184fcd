"""File inventory and topic discovery for the raw bucket, based on an object listing.

A listing has the columns ``object_key``, ``size_bytes`` and ``modified_at``. It can come from the object
store's inventory report or from :func:`millrace.sources.listing.list_folder`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.raw.zone import PARTITION_FOLDER, TOPICS_FOLDER

TOPICS_PREFIX = f"{TOPICS_FOLDER}/"
AVRO_SUFFIX = ".avro"

# A data file's object key encodes its topic, partition and first offset.
_DATA_FILE_KEY = rf"\A{TOPICS_PREFIX}([^/]+)/{PARTITION_FOLDER}=([0-9]{{1,9}})/[^/]+\+([0-9]{{1,18}})\.avro\z"


def list_raw_files(
    listing: DataFrame, prefix: str = TOPICS_PREFIX, suffix: str | None = AVRO_SUFFIX
) -> DataFrame:
    """Filter objects by prefix and suffix, and parse the topic, partition and first offset from well-formed keys."""
    key = F.col("object_key")

    def extract_group(index: int) -> Column:
        return F.nullif(F.regexp_extract(key, _DATA_FILE_KEY, index), F.lit(""))

    return listing.filter(key.startswith(prefix) & key.endswith(suffix or "")).select(
        key,
        "size_bytes",
        "modified_at",
        extract_group(1).alias("topic"),
        extract_group(2).cast("int").alias("log_partition"),
        extract_group(3).cast("bigint").alias("first_offset"),
    )


def discover_topics(listing: DataFrame, prefix: str = TOPICS_PREFIX) -> DataFrame:
    """List the topics under ``prefix``, each with its table name, object counts and first Avro file."""
    key = F.col("object_key")
    relative_key = F.substr(key, F.lit(len(prefix) + 1))
    objects = listing.filter(key.startswith(prefix)).select(
        F.substring_index(relative_key, "/", 1).alias("topic"),
        F.when(relative_key.contains("/") & key.endswith(AVRO_SUFFIX), key).alias(
            "avro_key"
        ),
    )
    return (
        objects.filter(F.col("topic") != "")
        .groupBy("topic", F.substring_index("topic", ".", -1).alias("table_name"))
        .agg(
            F.count("*").alias("object_count"),
            F.count("avro_key").alias("avro_count"),
            F.min("avro_key").alias("first_avro_key"),
        )
    )
