"""Decode schema registry Avro messages into typed change events.

The wire format is a zero magic byte, a four-byte big-endian schema ID and the Avro payload.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro import functions as avro
from pyspark.sql.types import DataType, StructType

from millrace.capture.decode import drop_tombstones
from millrace.functions.envelope import ALL_OPS, envelope_schema
from millrace.operators.frames import evaluate_once
from millrace.sources.filesystem import FileSystem

_HEADER_BYTES = 5


def read_schemas(spark: SparkSession, folder: str) -> dict[int, str]:
    """Read a schema registry export of ``<id>.avsc`` files and return the schemas keyed by ID."""
    fs = FileSystem(spark)
    file_names = fs.glob(folder, "*.avsc")
    if not file_names:
        raise FileNotFoundError(f"{folder} has no .avsc files")
    return {
        int(name.removesuffix(".avsc")): fs.read_text(f"{folder}/{name}")
        for name in file_names
    }


def permissive_from_avro(body: Column, schema_json: str) -> Column:
    """Decode Avro with Spark's ``from_avro``, returning null fields for a corrupt payload. Requires ``spark-avro``."""
    return avro.from_avro(body, schema_json, {"mode": "PERMISSIVE"})


def decode_registry_messages(
    messages: DataFrame,
    image: StructType,
    schemas: Mapping[int, str],
    from_avro: Callable[[Column, str], Column] = permissive_from_avro,
) -> DataFrame:
    """Drop tombstones and decode binary messages, adding ``schema_id``, ``is_valid`` and the envelope columns.

    Each message is decoded with its writer schema and then cast to ``image`` by field name, so schema
    versions may add, drop, reorder and widen fields. A malformed header, unknown schema ID or corrupt
    payload marks the message as invalid. All versions are decoded in one scan, without a shuffle.

    Args:
        messages: Batch or streaming DataFrame with a binary ``msg_value`` column.
        image: Target schema of the row images.
        schemas: The topic's registered Avro schemas, as JSON strings keyed by ID.
        from_avro: Function that decodes a payload column with a given Avro schema.
    """
    header = F.hex(F.substring("msg_value", 1, _HEADER_BYTES))
    schema_id = F.conv(
        F.regexp_extract(header, "^00([0-9A-F]{8})$", 1), 16, 10
    ).try_cast("int")
    framed_df = drop_tombstones(messages).withColumn("schema_id", schema_id)

    body = F.substr("msg_value", F.lit(_HEADER_BYTES + 1))
    version_cols = {
        f"_version_{version_id}": from_avro(
            F.when(F.col("schema_id") == version_id, body), schema
        )
        for version_id, schema in schemas.items()
    }
    decoded_df = framed_df.withColumns(version_cols)
    target_schema = envelope_schema(image)
    cast_cols = (
        _cast_to_schema(F.col(name), decoded_df.schema[name].dataType, target_schema)
        for name in version_cols
    )
    return _unpack_envelope(
        decoded_df, F.coalesce(*cast_cols, F.lit(None).cast(target_schema))
    ).drop(*version_cols)


def _unpack_envelope(messages: DataFrame, event: Column) -> DataFrame:
    """Add ``is_valid`` and flatten the ``event`` struct. Its fields are null if ``op`` is missing or unknown."""
    parsed_df = evaluate_once(messages, event=event)
    is_valid = F.coalesce(F.col("event.op").isin(*ALL_OPS), F.lit(False))
    fields = (
        F.when(is_valid, F.col("event")[name]).alias(name)
        for name in parsed_df.schema["event"].dataType.names
    )
    return parsed_df.select(*messages.columns, is_valid.alias("is_valid"), *fields)


def _cast_to_schema(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value``, matching struct field names case-insensitively. Missing or incompatible fields become null."""
    if isinstance(source_type, StructType) != isinstance(target_type, StructType):
        return F.lit(None).cast(target_type)
    if not isinstance(target_type, StructType):
        return value.try_cast(target_type)
    source_fields = {field.name.lower(): field for field in source_type}
    fields = []
    for field in target_type:
        match = source_fields.get(field.name.lower())
        cast_col = (
            _cast_to_schema(value[match.name], match.dataType, field.dataType)
            if match
            else F.lit(None).cast(field.dataType)
        )
        fields.append(cast_col.alias(field.name))
    return F.when(value.isNotNull(), F.struct(*fields))
