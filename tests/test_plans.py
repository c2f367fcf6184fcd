"""Tests for stage specs and source declarations."""

from __future__ import annotations

from dataclasses import replace

import pytest

from millrace.plans.documents import SpecError
from millrace.plans.schema import parse_source
from millrace.plans.spec import format_spec, parse_spec, read_spec, write_spec
from millrace.storefront import ORDERS, stage_spec

COLUMN_YAML = "{name: id, type: bigint, source: after.id}"


def make_spec_yaml(*tables: str) -> str:
    return "sources:\n" + "".join(f"- tables: [{{{table}}}]\n" for table in tables)


def test_spec_round_trips_through_yaml():
    specs = [
        stage_spec("orders", "orders", "avro"),
        replace(stage_spec("payments", "p", "json"), merge_schema=True),
    ]
    assert parse_spec(format_spec("shop", specs)) == specs


def test_parses_all_sources_with_missing_or_null_optional_keys():
    first, second = parse_spec(
        make_spec_yaml(
            f"name: a, source_path: p, format: avro, schema: [{COLUMN_YAML}], filter_op: null",
            f"name: b, source_path: q, format: csv, schema: [{COLUMN_YAML}], table_properties: {{format-version: 1}}",
        )
    )
    assert (first.name, first.ops, first.partitions) == ("a", (), ())
    assert second.properties == {"format-version": "1"}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "'sources'"),
        ("sources: [", "YAML"),
        (
            make_spec_yaml(f"name: a, format: avro, schema: [{COLUMN_YAML}]"),
            "table a needs 'source_path'",
        ),
        (
            make_spec_yaml("name: a, source_path: p, format: avro, schema: []"),
            "no columns",
        ),
        (
            make_spec_yaml(
                "name: a, source_path: p, format: avro, schema: [{name: id}]"
            ),
            "'type'",
        ),
        (
            make_spec_yaml(
                f"name: a, source_path: p, format: avro, schema: [{COLUMN_YAML}, {COLUMN_YAML}]"
            ),
            "repeats",
        ),
        (
            make_spec_yaml(
                f"name: a, source_path: p, format: avro, schema: [{COLUMN_YAML}], filter_op: cu"
            ),
            "'filter_op'",
        ),
    ],
)
def test_invalid_spec_raises_descriptive_error(text, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_spec(text)


def test_written_spec_is_editable_and_never_overwritten(spark, tmp_path):
    path = tmp_path / "stage.yaml"
    write_spec(spark, str(path), "shop", [stage_spec("orders", "old/place", "avro")])
    path.write_text(path.read_text().replace("old/place", "new/place"))
    with pytest.raises(FileExistsError):
        write_spec(spark, str(path), "shop", [])
    assert read_spec(spark, str(path))[0].source_path == "new/place"


@pytest.mark.usefixtures("spark")
def test_parse_source_maps_topics_to_tables():
    source_system = parse_source("""
        prefix: shop
        database: main
        schema: sales
        tables:
          - name: orders
            columns: id bigint, customer_id bigint, status string, total decimal(10,2), created_at timestamp_ntz
            required: [customer_id, status]
            allowed: {status: [pending, shipped, delivered, cancelled]}
            parents: {customer_id: customers}
            defaults: {created_at: now()}
        """)
    assert source_system.topics == {"shop.sales.orders": ORDERS}
