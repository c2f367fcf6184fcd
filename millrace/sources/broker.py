"""Read Kafka topics into the message schema used by the landing and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.epoch import time_from_micros

MESSAGES_PER_BATCH = 5_000_000


def stream_topics(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    messages_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
    value_type: str = "string",
) -> DataFrame:
    """Stream ``topics`` from their earliest offsets. Requires Spark's Kafka connector on the classpath."""
    settings = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    settings["maxOffsetsPerTrigger"] = str(messages_per_batch or MESSAGES_PER_BATCH)
    records = (
        spark.readStream.format("kafka")
        .options(**{**settings, **(options or {})})
        .load()
    )
    return normalize_kafka_records(records, value_type)


def normalize_kafka_records(
    records: DataFrame, value_type: str = "string"
) -> DataFrame:
    """Map Kafka source columns to the message schema. Use ``value_type="binary"`` for Schema Registry Avro."""
    return records.select(
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        time_from_micros(F.unix_micros("timestamp")).alias("broker_time"),
        F.col("key").cast(value_type).alias("msg_key"),
        F.col("value").cast(value_type).alias("msg_value"),
    )
