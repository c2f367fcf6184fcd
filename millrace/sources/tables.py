"""Catalog tables backed by plain Parquet or a transactional table format."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import dropwhile, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from millrace.session import default_settings, required_setting
from millrace.sources.files import WRITE_SIZING, isolated_attempt_options
from millrace.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

CODEC_PROPERTY = "write.parquet.compression-codec"
DISTRIBUTION_PROPERTY = "write.distribution-mode"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# Partition values are strings because Python dates cannot represent all the sentinel years that Spark dates can.
PartitionValue = str | None


@dataclass(frozen=True)
class TableLayout:
    """A table's storage metadata, as recorded in the catalog."""

    partitions: tuple[str, ...]
    properties: Mapping[str, str]
    location: str


class Table:
    """A handle to a catalog table that may not exist yet.

    Plain Parquet tables are external tables at ``location``, so dropping one does not delete its data.
    For any other format, such as Iceberg, the catalog chooses the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        table_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.table_format = table_format
        # Columns and layout cached at creation so that the first write can skip the catalog lookups.
        self._just_declared: tuple[list[str], TableLayout] | None = None

    @property
    def is_plain_files(self) -> bool:
        """Whether the table is a directory of files without a transaction log."""
        return self.table_format == "parquet"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table. Filtering on a partition column enables partition pruning."""
        return self.spark.table(self.name)

    @property
    def schema(self) -> StructType:
        """The table schema in the catalog."""
        return self.spark.table(self.name).schema

    def layout(self) -> TableLayout:
        """Fetch the partition columns, properties and location from the catalog."""
        describe_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        partition_rows = list(
            dropwhile(
                lambda row: row.col_name != "# Partition Information", describe_rows
            )
        )[2:]
        partitions = takewhile(
            lambda name: name and name[0] != "#",
            (row.col_name for row in partition_rows),
        )
        property_rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        properties = {
            key: value for key, value in property_rows if not key.startswith("option.")
        }
        details = {row.col_name: row.data_type for row in describe_rows}
        return TableLayout(
            tuple(partitions), properties, details.get("Location", self.location)
        )

    def create(
        self,
        schema: StructType,
        partitions: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table and its namespace. Existing files at its location become part of the table."""
        fs = FileSystem(self.spark)
        self._declare(
            schema,
            TableLayout(
                tuple(partitions), properties or {}, fs.qualified(self.location)
            ),
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and filling missing columns with null."""
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame, partitions: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df``, creating it if needed, and read the result back.

        Spark would truncate a plain Parquet table before overwriting it. To avoid that, the data is written once to
        a new sibling directory and swapped in by renaming tables. A failed job leaves the old data in place.
        After a successful swap, the old directory is left for the owner to clean up.
        """
        fs = FileSystem(self.spark)
        new_location = fs.qualified(f"{self.location}.{uuid.uuid4().hex[:12]}")
        if not self.exists():
            location = (
                new_location
                if fs.exists(self.location)
                else fs.qualified(self.location)
            )
            self._declare(df.schema, TableLayout(tuple(partitions), {}, location))
            self.append(df)
        elif self.is_plain_files:
            layout = self.layout()
            replacement = self._successor(
                df.schema, replace(layout, location=new_location)
            )
            try:
                replacement.append(df)
                self._hand_over(replacement)
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {replacement.name}")
            log.info("%s no longer uses %s", self.name, layout.location)
        else:
            self._overwrite(df, "static")
        return self.read().select(*map(quoted, df.columns))

    def replace_partitions(
        self, df: DataFrame, partitions_to_clear: Iterable[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear those in ``partitions_to_clear``.

        New files are staged and committed only after all are written, so ``df`` may read from this table.
        """
        column = self.partition_column()
        self._overwrite(df, "dynamic")
        for value in partitions_to_clear:
            self._clear_partition(column, value)

    def find_new_files(self) -> None:
        """Recover files from a write that was interrupted after storing them but before updating the catalog."""
        if self.is_plain_files and self.layout().partitions:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def point_partition(
        self, column: str, value: PartitionValue, location: str
    ) -> None:
        """Atomically set a partition's location in the catalog."""
        self.spark.sql(
            f"ALTER TABLE {self.name} {_partition(column, value)} SET LOCATION {_to_sql_literal(location)}"
        )

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns, which are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({_to_column_ddl(fields)})"
        )

    def widen_columns(self, new_types: Mapping[str, DataType]) -> None:
        """Widen column types without rewriting files. Existing values are upcast on read."""
        if not self.is_plain_files:
            for name, new_type in new_types.items():
                self.spark.sql(
                    f"ALTER TABLE {self.name} ALTER COLUMN {quoted(name)} TYPE {new_type.simpleString()}"
                )
            return
        # The session catalog cannot alter column types, so recreate the table over the same files.
        layout = self.layout()
        fields = [
            StructField(field.name, new_types.get(field.name, field.dataType))
            for field in self.schema
        ]
        self._hand_over(self._successor(StructType(fields), layout))

    def partition_column(self) -> str:
        """Return the partition column, raising ``ValueError`` unless there is exactly one."""
        partitions = self.layout().partitions
        if len(partitions) != 1:
            raise ValueError(
                f"{self.name} must be partitioned by one column, not by {list(partitions)}"
            )
        return partitions[0]

    def _successor(self, schema: StructType, layout: TableLayout) -> Table:
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is a managed table, which cannot be declared anew without losing its data"
            )
        replacement = Table(
            self.spark, self._spare_name(), layout.location, self.table_format
        )
        replacement._declare(schema, layout)
        return replacement

    def _hand_over(self, replacement: Table) -> None:
        """Swap in ``replacement`` under this table's name, rolling back if the rename fails."""
        backup_name = self._spare_name()
        self._just_declared = None
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_name}")
        try:
            self.spark.sql(f"ALTER TABLE {replacement.name} RENAME TO {self.name}")
        except BaseException:
            self.spark.sql(f"ALTER TABLE {backup_name} RENAME TO {self.name}")
            raise
        self.spark.sql(f"DROP TABLE {backup_name}")

    def _spare_name(self) -> str:
        return f"{self.name.rpartition('.')[0]}.swap_{uuid.uuid4().hex}"

    def _declare(self, schema: StructType, layout: TableLayout) -> None:
        clauses = [
            f"CREATE TABLE {self.name} ({_to_column_ddl(schema)}) USING {self.table_format}"
        ]
        if layout.partitions:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, layout.partitions))})"
            )
        if layout.properties:
            pairs = (
                f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
                for key, value in layout.properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        existing_entries: list[str] = []
        if self.is_plain_files:
            existing_entries = self._claim_folder(layout)
            clauses.append(f"LOCATION {_to_sql_literal(layout.location)}")
            if CODEC_PROPERTY in layout.properties:
                clauses.append(
                    f"OPTIONS (compression {_to_sql_literal(layout.properties[CODEC_PROPERTY])})"
                )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        self.spark.sql(" ".join(clauses))
        if existing_entries and layout.partitions:
            self.spark.catalog.recoverPartitions(self.name)
        if self.is_plain_files:
            data_columns = [
                name for name in schema.names if name not in layout.partitions
            ]
            self._just_declared = [*data_columns, *layout.partitions], layout

    def _claim_folder(self, layout: TableLayout) -> list[str]:
        """Create the table directory if needed and list it, rejecting entries that do not match the partitioning."""
        fs = FileSystem(self.spark)
        fs.make_folder(layout.location)
        existing_entries = fs.glob(layout.location, "[^_.]*")
        first_partition_column = layout.partitions[0] if layout.partitions else ""
        if any(
            entry.rpartition("=")[0] != first_partition_column
            for entry in existing_entries
        ):
            raise ValueError(
                f"{layout.location} holds data that is not partitioned by {list(layout.partitions)}"
            )
        return existing_entries

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        with required_setting(df.sparkSession, _OVERWRITE_MODE, mode):
            self._insert(df, overwrite=True)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        columns, layout = self._just_declared or (self.schema.names, self.layout())
        self._just_declared = None
        if unknown_columns := [name for name in df.columns if name not in columns]:
            raise ValueError(
                f"{self.name} has no columns {unknown_columns}; evolve the table first"
            )
        aligned_df = df.select(
            *(
                quoted(name) if name in df.columns else F.lit(None).alias(name)
                for name in columns
            )
        )
        with default_settings(
            df.sparkSession, WRITE_SIZING | isolated_attempt_options()
        ):
            self._cluster(aligned_df, layout).write.insertInto(self.name, overwrite)
        # A streaming micro-batch writes through a cloned session, which has its own table cache.
        self.spark.catalog.refreshTable(self.name)

    def _cluster(self, df: DataFrame, layout: TableLayout) -> DataFrame:
        """Cluster rows by the partition columns. The rebalance hint splits skewed partitions across tasks."""
        if (
            self.is_plain_files
            and layout.partitions
            and layout.properties.get(DISTRIBUTION_PROPERTY) != "none"
        ):
            return df.hint("rebalance", *map(quoted, layout.partitions))
        return df

    def _clear_partition(self, column: str, value: PartitionValue) -> None:
        if not self.is_plain_files:
            self.spark.sql(
                f"DELETE FROM {self.name} WHERE {quoted(column)} <=> :value",
                {"value": value},
            )
            return
        partition_spec = _partition(column, value)
        nulls = ", ".join("NULL" for name in self.schema.names if name != column)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def to_partition_value(column: str) -> Column:
    """Cast a partition column to its :data:`PartitionValue` string form."""
    return F.col(column).cast("string")


def in_partitions(column: str, values: Iterable[PartitionValue]) -> Column:
    """Build a partition-pruning predicate that matches ``values``."""
    values = list(values)
    matches_non_null = to_partition_value(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | F.col(column).isNull()
        if None in values
        else matches_non_null
    )


def _to_sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _partition(column: str, value: PartitionValue) -> str:
    return f"PARTITION ({quoted(column)} = {_to_sql_literal(value)})"


def _to_column_ddl(fields: Iterable[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()
