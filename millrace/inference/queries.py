"""Predefined schema inference jobs for a storefront export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.inference.json_payloads import (
    merge_value_types,
    detect_schema_drift,
    count_value_types,
)
from millrace.inference.specs import RawTopic, infer_specs, infer_sampled_field_types
from millrace.operators.frames import create_local_df
from millrace.plans.spec import read_spec, write_spec
from millrace.session import new_scratch_path
from millrace.storefront import STOREFRONT, StorefrontExport


def generate_stage_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a stage spec for all CDC topics in ``sf_dir`` and return the columns it declares."""
    raw_paths = StorefrontExport(spark, sf_dir).raw_paths()
    topics = [
        RawTopic(STOREFRONT.topic(name), path, "parquet")
        for name, path in raw_paths.items()
    ]
    spec_path = f"{new_scratch_path(spark, 'spec')}/stage.yaml"
    write_spec(spark, spec_path, STOREFRONT.database, infer_specs(spark, topics))
    return create_local_df(
        spark,
        (
            (
                table.name,
                column.name,
                STOREFRONT.topic(table.name),
                position,
                column.type,
                column.source,
            )
            for table in read_spec(spark, spec_path)
            for position, column in enumerate(table.columns, start=1)
        ),
        "table_name string, column_name string, topic string, position int, column_type string, source_field string",
    )


def infer_payload_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each topic's row schema from its first 50 records."""
    return infer_sampled_field_types(StorefrontExport(spark, sf_dir).all_events())


def infer_value_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values of each payload field in the broker messages by inferred type."""
    return count_value_types(StorefrontExport(spark, sf_dir).messages())


def merge_field_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve a single column type for each payload field in the broker messages."""
    return merge_value_types(
        count_value_types(StorefrontExport(spark, sf_dir).messages())
    )


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which payload fields appear or disappear within a topic, and when."""
    return detect_schema_drift(StorefrontExport(spark, sf_dir).messages())
