"""Stage specs, which map raw files to stage tables and their columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

import yaml
from pyspark.sql import SparkSession

from millrace.functions.envelope import IMAGE_OPS
from millrace.plans.documents import SpecError, load_yaml, get_optional, required
from millrace.sources.filesystem import FileSystem
from millrace.sources.tables import CODEC_PROPERTY, DISTRIBUTION_PROPERTY, quoted

SPEC_VERSION = 1
EVENT_DATE = "event_date"
EVENT_DATE_SOURCE = "event_date_source"

# Default stage table properties, which a spec can override, and the properties set by generated specs.
DEFAULT_PROPERTIES = {"format-version": "2", CODEC_PROPERTY: "snappy"}
HISTORY_PROPERTIES = {"format-version": "2", DISTRIBUTION_PROPERTY: "hash"}


@dataclass(frozen=True)
class ColumnSpec:
    """A stage column: its ``name``, its Spark SQL ``type`` and the dotted ``source`` path it is read from."""

    name: str
    type: str
    source: str


@dataclass(frozen=True)
class TableSpec:
    """Configuration for loading one stage table.

    Attributes:
        name: The stage table name.
        source_path: The raw file or directory.
        format: The Spark format of the raw files.
        columns: The table's columns in order, excluding the date columns added during staging.
        ops: The CDC operations to keep; empty keeps every row.
        partitions: The partition columns used when creating the table.
        properties: Table properties set on creation, which override the defaults.
        merge_schema: Whether to merge differing raw file schemas, which requires opening every file.
        description: A human-readable description of the table.
    """

    name: str
    source_path: str
    format: str
    columns: tuple[ColumnSpec, ...]
    ops: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    properties: Mapping[str, str] = field(default_factory=dict)
    merge_schema: bool = False
    description: str = ""

    def __post_init__(self) -> None:
        if not self.columns:
            raise SpecError(f"table {self.name} has no columns")
        name_counts = Counter(column.name.lower() for column in self.columns)
        if duplicate_names := [
            name for name, count in name_counts.items() if count > 1
        ]:
            raise SpecError(
                f"table {self.name} repeats the column names {duplicate_names}"
            )

    def with_columns(self, *columns: ColumnSpec) -> TableSpec:
        """Return a copy of this spec in which ``columns`` replace those of the same name or are appended."""
        return replace(
            self,
            columns=tuple(
                {column.name: column for column in (*self.columns, *columns)}.values()
            ),
        )


def build_history_spec(
    topic: str, source_path: str, file_format: str, field_types: Mapping[str, str]
) -> TableSpec:
    """Build the default spec for a CDC topic: every after image, with fields sorted by name, partitioned by date."""
    return TableSpec(
        name=re.sub(r"\W", "_", topic.rpartition(".")[2], flags=re.ASCII),
        source_path=source_path,
        format=file_format,
        columns=tuple(
            ColumnSpec(
                name,
                field_types[name],
                f"after.{name if name.isidentifier() else quoted(name)}",
            )
            for name in sorted(field_types)
        ),
        ops=IMAGE_OPS,
        partitions=(EVENT_DATE,),
        properties=HISTORY_PROPERTIES,
        description=f"Row versions from {topic}",
    )


def parse_spec(text: str) -> list[TableSpec]:
    """Parse a YAML spec and return the tables of all its sources, in order."""
    sources = required(load_yaml(text), "sources", "the spec", list)
    return [
        _parse_table(entry)
        for source in sources
        for entry in required(source, "tables", "a source", list)
    ]


def format_spec(source_name: str, tables: Sequence[TableSpec]) -> str:
    """Serialize ``tables`` to YAML that round-trips through :func:`parse_spec`."""
    entries = [
        {
            "name": table.name,
            "description": table.description,
            "source_path": table.source_path,
            "format": table.format,
            **({"merge_schema": True} if table.merge_schema else {}),
            "filter_op": list(table.ops),
            "schema": [asdict(column) for column in table.columns],
            "partitions": list(table.partitions),
            "table_properties": dict(table.properties),
        }
        for table in tables
    ]
    document = {
        "version": SPEC_VERSION,
        "sources": [{"name": source_name, "tables": entries}],
    }
    return yaml.safe_dump(document, sort_keys=False, allow_unicode=True)


def read_spec(spark: SparkSession, path: str) -> list[TableSpec]:
    """Read a YAML spec from any file system accessible to the Spark session."""
    return parse_spec(FileSystem(spark).read_text(path))


def write_spec(
    spark: SparkSession, path: str, source_name: str, tables: Sequence[TableSpec]
) -> None:
    """Write a new YAML spec. An existing file is never overwritten, as it may contain manual edits."""
    FileSystem(spark).write_text(path, format_spec(source_name, tables))


def _parse_table(entry: Any) -> TableSpec:
    name = required(entry, "name", "a table")
    context = f"table {name}"
    columns = (
        ColumnSpec(
            *(
                required(column, key, f"a column of {context}")
                for key in ("name", "type", "source")
            )
        )
        for column in required(entry, "schema", context, list)
    )
    properties = get_optional(entry, "table_properties", context, dict)
    return TableSpec(
        name=name,
        source_path=required(entry, "source_path", context),
        format=required(entry, "format", context),
        columns=tuple(columns),
        ops=tuple(get_optional(entry, "filter_op", context, list)),
        partitions=tuple(get_optional(entry, "partitions", context, list)),
        properties={str(key): str(value) for key, value in properties.items()},
        merge_schema=get_optional(entry, "merge_schema", context, bool),
        description=get_optional(entry, "description", context, str),
    )
