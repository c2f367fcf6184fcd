"""Shared CLI options and the context that resolves them into pipeline objects."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.capture.decode import Decoder, decode_messages
from millrace.capture.registry import decode_registry_messages, read_schemas
from millrace.functions.envelope import BINARY_MESSAGE_SCHEMA, MESSAGE_SCHEMA
from millrace.plans.documents import SpecError
from millrace.plans.schema import SourceSystem, parse_source
from millrace.plans.spec import TableSpec, read_spec
from millrace.raw.zone import RawZone
from millrace.sources.broker import stream_topics
from millrace.sources.files import stream_files
from millrace.sources.filesystem import FileSystem
from millrace.sources.jdbc import Database
from millrace.sources.lake import Lake
from millrace.storefront import STOREFRONT, StorefrontExport
from millrace.streaming.sinks import ROTATE_EVERY

Option = tuple[str, dict[str, Any]]

# Database credentials are read from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {"user": "MILLRACE_DB_USER", "password": "MILLRACE_DB_PASSWORD"}


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Define an ``argparse`` argument."""
    return name, {"help": description, **kwargs}


def pair(text: str) -> tuple[str, str]:
    """Parse an argument of the form ``KEY=VALUE``."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


SOURCE = option(
    "--source", "YAML file that declares the source database (default: the storefront)"
)
RAW = option("--raw", "root folder of the raw zone", required=True)
EVERY = option(
    "--every",
    "run on, with a batch at this interval or each %(const)s",
    nargs="?",
    const=ROTATE_EVERY,
)
DECODING = (
    option(
        "--schemas",
        "folder of <id>.avsc files; messages are then registry-framed Avro, which needs spark-avro",
    ),
    option(
        "--spelling",
        "how JSON messages spell a field, such as txid=txId",
        type=pair,
        action="append",
        default=[],
    ),
)
BATCH_SIZE = option(
    "--batch-size", "most files, or Kafka messages, in one batch", type=int
)
SPEC = (
    option("--spec", "YAML stage spec", required=True),
    option(
        "--table",
        "work on this table of the spec only; may be repeated",
        action="append",
    ),
)
LAKE = (
    option("--lake", "root folder of the lake", required=True),
    option(
        "--namespace",
        "name under which the source's tables are kept",
        default=STOREFRONT.database,
    ),
    option("--catalog", "Spark catalog to use instead of the session catalog"),
    option(
        "--table-format", "format of new tables, such as iceberg", default="parquet"
    ),
)
DATABASE = (
    SOURCE,
    option(
        "--jdbc-url",
        f"source database; the login is read from {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    ),
    option("--ranges", "connections for each table", type=int, default=8),
    option("--export", "storefront folder to read instead of a database"),
)
BROKER = (
    option("--kafka", "Kafka bootstrap servers"),
    option("--messages", "folder of Parquet message files to read instead of Kafka"),
    BATCH_SIZE,
    EVERY,
)


@dataclass
class Context:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def system(self) -> SourceSystem:
        """The source database definition, defaulting to the storefront."""
        return (
            parse_source(FileSystem(self.spark).read_text(self.args.source))
            if self.args.source
            else STOREFRONT
        )

    @property
    def zone(self) -> RawZone:
        """The raw zone rooted at ``--raw``."""
        return RawZone(self.spark, self.args.raw.rstrip("/"))

    @property
    def lake(self) -> Lake:
        """The lake rooted at ``--lake``."""
        return Lake(
            self.spark,
            self.args.lake,
            self.args.namespace,
            self.args.catalog,
            self.args.table_format,
        )

    @cached_property
    def specs(self) -> list[TableSpec]:
        """The table specs from the stage spec, filtered by ``--table`` if given."""
        specs = read_spec(self.spark, self.args.spec)
        if unknown_tables := set(self.args.table or ()) - {spec.name for spec in specs}:
            raise SpecError(f"the spec has no tables {sorted(unknown_tables)}")
        return [
            spec
            for spec in specs
            if not self.args.table or spec.name in self.args.table
        ]

    def source_tables(self) -> dict[str, DataFrame]:
        """Read each source table from an export or over JDBC, keyed by table name."""
        if self._one_of("export", "jdbc_url") == "export":
            return StorefrontExport(self.spark, self.args.export).all_sources()
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        database = Database(self.spark, self.args.jdbc_url, credentials)
        return {
            table.name: database.scan(
                f"{self.system.schema}.{table.name}", table.key, self.args.ranges
            )
            for table in self.system.tables
        }

    def raw_events(self) -> dict[str, DataFrame]:
        """Read each source table's events from the raw zone, keyed by table name."""
        return {
            table.name: self.zone.read(topic, table.image)
            for topic, table in self.system.topics.items()
        }

    @property
    def decoder(self) -> Decoder:
        """The message decoder: schema registry Avro if ``--schemas`` is set, otherwise JSON."""
        if self.args.schemas:
            return partial(
                decode_registry_messages,
                schemas=read_schemas(self.spark, self.args.schemas),
            )
        return partial(decode_messages, spellings=dict(self.args.spelling))

    @property
    def message_schema(self) -> StructType:
        """The schema of the command's input messages."""
        return (
            BINARY_MESSAGE_SCHEMA
            if getattr(self.args, "schemas", None)
            else MESSAGE_SCHEMA
        )

    def message_stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream messages for ``topics`` from Kafka or files. A file source may also include other topics."""
        args, schema = self.args, self.message_schema
        if self._one_of("kafka", "messages") == "messages":
            return stream_files(
                self.spark, args.messages, "parquet", schema, args.batch_size
            )
        value_type = schema["msg_value"].dataType.simpleString()
        return stream_topics(
            self.spark, args.kafka, topics, args.batch_size, value_type=value_type
        )

    def _one_of(self, *names: str) -> str:
        provided = [name for name in names if getattr(self.args, name)]
        if len(provided) != 1:
            raise ValueError(
                f"give exactly one of {' and '.join('--' + name.replace('_', '-') for name in names)}"
            )
        return provided[0]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. Its name and help text come from its function's name and docstring."""

    run: Callable[[Context], None]
    options: tuple[Option, ...]


def command(*options: Option) -> Callable[[Callable[[Context], None]], Command]:
    """Turn a function into a :class:`Command` that takes ``options``."""
    return lambda func: Command(func, options)
