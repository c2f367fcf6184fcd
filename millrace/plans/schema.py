"""Table schemas and constraints of a source database, as declared in its DDL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.plans.documents import load_yaml, get_optional, required

# Sentinel for a column that defaults to the insert timestamp.
NOW = object()


@dataclass(frozen=True)
class SourceTable:
    """A table in the source database.

    Attributes:
        name: The table name.
        columns: The columns and their Spark types.
        key: The integer primary key column.
        required: The other columns with a NOT NULL constraint.
        unique: Columns with a UNIQUE constraint.
        allowed: The allowed non-null values for each constrained column.
        parents: Maps each foreign key column to the table it references.
        defaults: Default values for columns omitted from an insert.
    """

    name: str
    columns: StructType
    key: str = "id"
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def image(self) -> StructType:
        """The row image schema used in change events, with timestamps as epoch microseconds."""
        return StructType(
            [
                StructField(column.name, LongType()) if is_timestamp(column) else column
                for column in self.columns
            ]
        )


@dataclass(frozen=True)
class SourceSystem:
    """A CDC source: its topic ``prefix``, database name, captured schema and that schema's tables."""

    prefix: str
    database: str
    schema: str
    tables: tuple[SourceTable, ...]

    def table(self, name: str) -> SourceTable:
        """Look up a table by ``name``."""
        for table in self.tables:
            if table.name == name:
                return table
        raise ValueError(f"{self.database} has no table {name!r}")

    def topic(self, table_name: str) -> str:
        """Return the CDC topic name for a table."""
        return f"{self.prefix}.{self.schema}.{table_name}"

    @property
    def topics(self) -> dict[str, SourceTable]:
        """The source tables, keyed by topic."""
        return {self.topic(table.name): table for table in self.tables}

    @property
    def images(self) -> dict[str, StructType]:
        """The row image schemas, keyed by topic."""
        return {topic: table.image for topic, table in self.topics.items()}


def parse_source(text: str) -> SourceSystem:
    """Parse a source system from YAML whose keys match the attribute names above.

    ``columns`` is a DDL string, such as ``id bigint, name string``, and a default of ``now()``
    means the insert timestamp. Requires an active Spark session.
    """
    document, context = load_yaml(text), "the source"
    tables = tuple(map(_parse_table, required(document, "tables", context, list)))
    return SourceSystem(
        *(required(document, key, context) for key in ("prefix", "database", "schema")),
        tables,
    )


def _parse_table(entry: Any) -> SourceTable:
    name = required(entry, "name", "a table")
    context = f"table {name}"
    defaults = get_optional(entry, "defaults", context, dict)
    return SourceTable(
        name=name,
        columns=StructType.fromDDL(required(entry, "columns", context)),
        key=get_optional(entry, "key", context, str) or "id",
        required=tuple(get_optional(entry, "required", context, list)),
        unique=tuple(get_optional(entry, "unique", context, list)),
        allowed={
            column: tuple(values)
            for column, values in get_optional(entry, "allowed", context, dict).items()
        },
        parents=get_optional(entry, "parents", context, dict),
        defaults={
            column: NOW if value == "now()" else value
            for column, value in defaults.items()
        },
    )


def is_timestamp(column: StructField) -> bool:
    """Return whether a column has a timestamp type, with or without a time zone."""
    return isinstance(column.dataType, TimestampNTZType | TimestampType)


def decimal_columns(schema: StructType) -> list[str]:
    """Return the names of the decimal columns in ``schema``."""
    return [
        column.name for column in schema if isinstance(column.dataType, DecimalType)
    ]
