"""Infer stage column types and complete stage specs from typed raw files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from millrace.functions.envelope import POSITION
from millrace.inference.type_names import decimal_name, decimal_precision, digit_count
from millrace.operators.frames import aggregate_to_rows, union_tables
from millrace.plans.spec import TableSpec, build_history_spec
from millrace.raw.peek import get_first_events
from millrace.raw.zone import RawZone
from millrace.session import run_concurrently
from millrace.sources.files import infer_file_schema, find_first_file, read_files

SAMPLE_SIZE = 50

# Maps non-decimal Spark types to stage types. Any other non-decimal type is staged as a string.
_STAGE_TYPES = {
    BooleanType: "boolean",
    IntegralType: "bigint",
    FloatType: "double",
    DoubleType: "double",
    BinaryType: "binary",
}


@dataclass(frozen=True)
class RawTopic:
    """The location and format of a topic's raw files."""

    topic: str
    path: str
    file_format: str


def list_raw_topics(zone: RawZone) -> list[RawTopic]:
    """List all topics in a raw zone."""
    return [
        RawTopic(topic, zone.topic_path(topic), zone.file_format)
        for topic in zone.topics()
    ]


def infer_field_types(events: DataFrame, last_value_decides: bool = False) -> DataFrame:
    """Return the ``field_name``, inferred ``field_type`` and non-null ``value_count`` of each ``after`` field.

    All-null fields default to string. Decimal precision is based on the largest absolute value to avoid overflow,
    or, if ``last_value_decides`` is set, on the last non-null value by partition and offset.
    """
    field_aggregates = [
        {
            "field_name": F.lit(field.name),
            "field_type": _infer_field_type(field, last_value_decides),
            "value_count": F.count(F.col("after")[field.name]),
            "has_images": F.count("*") > 0,
        }
        for field in events.schema["after"].dataType
    ]
    return (
        aggregate_to_rows(events.filter(F.col("after").isNotNull()), field_aggregates)
        .filter("has_images")
        .drop("has_images")
    )


def infer_sampled_field_types(
    topics: Mapping[str, DataFrame], sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Infer each topic's field types from its first records. Fast, but may underestimate decimal precision."""
    return union_tables(
        get_first_events(topics, sample_size),
        lambda sample: infer_field_types(sample, last_value_decides=True),
    )


def infer_specs(
    spark: SparkSession, topics: Iterable[RawTopic], sample_size: int | None = None
) -> list[TableSpec]:
    """Infer a stage spec for each topic that has row images, sorted by topic.

    By default all events are scanned, so the spec fits every value. With ``sample_size``, only that many records
    of each topic's first file are read, which is faster but may miss fields and underestimate decimal precision.
    """

    def infer_topic_spec(raw_topic: RawTopic) -> TableSpec | None:
        single_file_schema = infer_file_schema(
            spark, raw_topic.path, raw_topic.file_format
        )
        if not single_file_schema:
            return None
        events = (
            _sample_first_file(spark, raw_topic, sample_size)
            if sample_size
            else _read_all_files(spark, raw_topic)
        )
        if "after" not in events.columns or not isinstance(
            events.schema["after"].dataType, StructType
        ):
            return None
        field_types = {
            row.field_name: row.field_type
            for row in infer_field_types(events, bool(sample_size)).collect()
        }
        if not field_types:
            return None
        spec = build_history_spec(
            raw_topic.topic, raw_topic.path, raw_topic.file_format, field_types
        )
        return replace(
            spec, merge_schema=events.schema["after"] not in single_file_schema.fields
        )

    return [
        spec
        for spec in run_concurrently(
            spark,
            infer_topic_spec,
            sorted(topics, key=lambda raw_topic: raw_topic.topic),
        )
        if spec
    ]


def _read_all_files(spark: SparkSession, raw_topic: RawTopic) -> DataFrame:
    return read_files(
        spark,
        raw_topic.path,
        raw_topic.file_format,
        infer_file_schema(spark, raw_topic.path, raw_topic.file_format, merge=True),
    )


def _sample_first_file(
    spark: SparkSession, raw_topic: RawTopic, sample_size: int
) -> DataFrame:
    """Read the first records in file order. Partitions and offsets are synthetic because the file may have none."""
    sample = (
        read_files(
            spark,
            find_first_file(spark, raw_topic.path, raw_topic.file_format),
            raw_topic.file_format,
        )
        .coalesce(1)
        .limit(sample_size)
    )
    return sample.withColumns(
        {"log_partition": F.lit(0), "log_offset": F.monotonically_increasing_id()}
    )


def _infer_field_type(field: StructField, last_value_decides: bool) -> Column:
    value = F.col("after")[field.name]
    if isinstance(field.dataType, DecimalType):
        last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*POSITION)))
        digits = digit_count(
            F.format_number(
                last_value if last_value_decides else F.max(F.abs(value)),
                field.dataType.scale,
            )
        )
        scale = F.lit(field.dataType.scale)
        type_name = decimal_name(decimal_precision(digits, scale), scale)
    else:
        type_name = next(
            (
                stage_type
                for spark_type, stage_type in _STAGE_TYPES.items()
                if isinstance(field.dataType, spark_type)
            ),
            "string",
        )
    return F.when(F.count(value) > 0, type_name).otherwise("string")
