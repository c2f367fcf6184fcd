"""Infer the fields and types of JSON messages with an unknown schema.

Messages are reduced to a compact signature before any shuffle and then aggregated by signature,
so the per-field work does not grow with the number of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import MESSAGE_ID
from millrace.functions.json_text import is_json_object, member_names, parse_json
from millrace.inference.type_names import (
    MAX_PRECISION,
    TYPE_PRECEDENCE,
    decimal_name,
    decimal_precision,
    digit_count,
)
from millrace.operators.frames import evaluate_once
from millrace.operators.joins import join_lookup
from millrace.session import materialize, new_scratch_path

# JSON parsers discard a number's original formatting. Rewriting 1.50 as "1.50|" and "text" as "|text" preserves it
# and distinguishes numbers from numeric strings. Field names also get the leading pipe.
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
_TAGGED_REPLACEMENT = '"$2|$1"'
_NULL = "null"


def count_value_types(messages: DataFrame) -> DataFrame:
    """Count the values of each ``after`` field by topic and inferred type. A JSON null counts as a string."""
    tagged_json = F.when(
        is_json_object(F.col("msg_value")),
        F.regexp_replace("msg_value", _STRING_OR_NUMBER, _TAGGED_REPLACEMENT),
    )
    entries = F.map_entries(
        parse_json(tagged_json, "`|after` map<string,string>")["|after"]
    )
    signature = F.transform(
        entries,
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            _infer_value_type(entry["value"]).alias("seen"),
        ),
    )
    observed_types = _count_by_signature(messages, signature).select(
        "topic", "messages", F.inline("signature")
    )
    is_null = F.col("seen") == _NULL
    value_type = F.when(is_null, "string").otherwise(F.col("seen"))
    return observed_types.groupBy(
        "topic", "field_name", value_type.alias("value_type")
    ).agg(
        F.sum("messages").alias("value_count"),
        F.sum(F.when(is_null, F.col("messages")).otherwise(0)).alias("null_count"),
    )


def merge_value_types(type_counts: DataFrame) -> DataFrame:
    """Merge the types from :func:`count_value_types` into one per field by precedence, widening decimals to fit."""
    precision, scale = (
        F.regexp_extract("value_type", r"\((\d+),(\d+)\)", group).try_cast("int")
        for group in (1, 2)
    )
    rank = F.array_position(
        F.lit(list(TYPE_PRECEDENCE)), F.substring_index("value_type", "(", 1)
    )
    widened_decimal = decimal_name(
        F.least(F.max(scale) + F.max(precision - scale), F.lit(MAX_PRECISION)),
        F.max(scale),
    )
    preferred_type = F.min_by("value_type", rank)
    return type_counts.groupBy("topic", "field_name").agg(
        F.when(preferred_type.startswith("decimal"), widened_decimal)
        .otherwise(preferred_type)
        .alias("merged_type"),
        F.count("*").alias("type_count"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the ``after`` fields found in only some of a topic's messages, and when they were present or absent.

    If a field is missing from both the earliest and the latest message, its absence spans the topic's full time range.
    Only the fields of those two messages therefore need an absence check, regardless of the total number of fields.
    """
    signature_counts = _count_by_signature(
        messages, F.array_sort(member_names(F.col("msg_value"), "after"))
    )
    signature_counts = materialize(
        signature_counts, new_scratch_path(messages.sparkSession, "shapes")
    )
    topic_stats = signature_counts.groupBy("topic").agg(
        *_occurrence_aggregates("topic"),
        F.array_union(
            F.min_by("signature", "first_seen"), F.max_by("signature", "last_seen")
        ).alias("edge_fields"),
    )
    key_cols = ["topic", "field_name"]
    presence_stats = (
        signature_counts.withColumn("field_name", F.explode("signature"))
        .groupBy(*key_cols)
        .agg(*_occurrence_aggregates("present"))
    )
    missing_field = F.explode(F.array_except("edge_fields", "signature"))
    absence_stats = (
        join_lookup(signature_counts, topic_stats, "topic")
        .withColumn("field_name", missing_field)
        .groupBy(*key_cols)
        .agg(*_occurrence_aggregates("lacking"))
    )
    return (
        join_lookup(
            presence_stats.join(absence_stats, key_cols, "left"), topic_stats, "topic"
        )
        .filter(F.col("present_count") < F.col("topic_count"))
        .select(
            *key_cols,
            "present_count",
            (F.col("topic_count") - F.col("present_count")).alias("absent_count"),
            "first_present",
            "last_present",
            F.coalesce("first_lacking", "first_topic").alias("first_absent"),
            F.coalesce("last_lacking", "last_topic").alias("last_absent"),
        )
    )


def _occurrence_aggregates(label: str) -> list[Column]:
    return [
        F.sum("messages").alias(f"{label}_count"),
        F.min("first_seen").alias(f"first_{label}"),
        F.max("last_seen").alias(f"last_{label}"),
    ]


def _count_by_signature(messages: DataFrame, signature: Column) -> DataFrame:
    """Count distinct messages by topic and ``signature``, ignoring null signatures."""
    with_signature = evaluate_once(messages, signature=signature)
    deduplicated = (
        with_signature.filter(F.col("signature").isNotNull())
        .select(*MESSAGE_ID, "broker_time", "signature")
        .distinct()
    )
    return deduplicated.groupBy("topic", "signature").agg(
        F.count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )


def _infer_value_type(tagged_value: Column) -> Column:
    number_text = F.rtrim(tagged_value, F.lit("|"))
    scale = F.length(F.substring_index(number_text, ".", -1))
    decimal_type = decimal_name(
        decimal_precision(digit_count(number_text), scale),
        F.least(scale, F.lit(MAX_PRECISION)),
    )
    return (
        F.when(tagged_value.isNull(), _NULL)
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.startswith("|") | ~tagged_value.endswith("|"), "string")
        .when(tagged_value.contains("e") | tagged_value.contains("E"), "double")
        .when(tagged_value.contains("."), decimal_type)
        .otherwise("bigint")
    )
