"""Predefined raw zone jobs that run on a storefront export directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from millrace.functions.envelope import MESSAGE_ID, POSITION, row_id
from millrace.operators.frames import build_and_union
from millrace.plans.schema import SourceTable
from millrace.raw.cleanup import (
    DEFAULT_RETENTION,
    compact_log,
    apply_retention,
    build_retention_report,
)
from millrace.raw.inventory import discover_topics, list_raw_files
from millrace.raw.landing import (
    file_report,
    land_with_original_schemas,
    land_messages,
    roll_files,
)
from millrace.raw.peek import preview_topics
from millrace.raw.zone import RawZone
from millrace.session import new_scratch_path
from millrace.sources.files import read_files, spark_format
from millrace.storefront import (
    CUSTOMERS,
    EXPORT_TIME,
    STOREFRONT,
    StorefrontExport,
    money_value,
)


def raw_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the five table topics as typed Avro files and list the records read back from them."""
    zone = RawZone(spark, new_scratch_path(spark, "landing"))
    land_messages(StorefrontExport(spark, sf_dir).messages(), STOREFRONT.images, zone)

    def read_landed_events(table: SourceTable) -> DataFrame:
        topic = STOREFRONT.topic(table.name)
        events = zone.read(topic, table.image).select(
            "*", "after.*", F.lit(topic).alias("topic")
        )
        return events.select(
            *MESSAGE_ID,
            "op",
            row_id().alias("row_id"),
            "source.lsn",
            "ts_ms",
            money_value(table),
        )

    return build_and_union(spark, read_landed_events, STOREFRONT.tables)


def raw_file_roll(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the order items topic into files of 1,000 records in offset order and report the written files."""
    zone = RawZone(spark, new_scratch_path(spark, "roll"))
    topic = STOREFRONT.topic("order_items")
    roll_files(StorefrontExport(spark, sf_dir).events("order_items"), zone, topic)
    return file_report(zone, topic)


def raw_schema_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land pre- and post-migration customers with their original schemas, then read them with a merged schema."""
    zone = RawZone(spark, new_scratch_path(spark, "schema-union"))
    topic = STOREFRONT.topic("customers")
    schema = CUSTOMERS.image.add("loyalty_points", LongType())
    land_with_original_schemas(
        StorefrontExport(spark, sf_dir).table_messages("customers"), schema, zone, topic
    )
    return zone.read(topic, schema).select(*POSITION, "after.*")


def raw_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the payments topic to Avro and read it back using only the schema embedded in the files."""
    scratch_dir = new_scratch_path(spark, "scan")
    StorefrontExport(spark, sf_dir).events("payments").write.save(
        scratch_dir, spark_format("avro")
    )
    return read_files(spark, scratch_dir, "avro").select(
        *POSITION, "op", "ts_ms", "source.lsn", "after.*"
    )


def raw_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first five records of each topic."""
    return preview_topics(StorefrontExport(spark, sf_dir).all_events())


def file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the raw bucket's Avro files, with the topic, partition and first offset parsed from each object key."""
    return list_raw_files(StorefrontExport(spark, sf_dir).objects())


def topic_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the topics in the raw bucket, each with its table name and first Avro file."""
    return discover_topics(StorefrontExport(spark, sf_dir).objects())


def log_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the compacted topics: the latest message per key, excluding expired tombstones."""
    return compact_log(StorefrontExport(spark, sf_dir).messages(), EXPORT_TIME)


def log_retention(
    spark: SparkSession,
    sf_dir: str,
    now: datetime = EXPORT_TIME,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Write the messages within the retention period, and report retained and expired counts."""
    messages = StorefrontExport(spark, sf_dir).messages()
    apply_retention(messages, now, retention).write.parquet(
        new_scratch_path(spark, "retained")
    )
    return build_retention_report(messages, now, retention)
