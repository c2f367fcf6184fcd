"""The storefront dataset used by the built-in jobs: table definitions, stage specs and export readers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from millrace.functions.envelope import LOG_SCHEMA, MESSAGE_SCHEMA, event_schema
from millrace.plans.schema import NOW, SourceSystem, SourceTable
from millrace.plans.spec import TableSpec, build_history_spec
from millrace.raw.zone import RawZone
from millrace.sources.filesystem import FileSystem
from millrace.sources.listing import LISTING_SCHEMA

_ID = LongType()
_COUNT = IntegerType()
_TEXT = StringType()
_MONEY = DecimalType(10, 2)
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CUSTOMERS = SourceTable(
    "customers",
    _build_schema(
        id=_ID,
        full_name=_TEXT,
        email=_TEXT,
        address=_TEXT,
        city=_TEXT,
        country=_TEXT,
        created_at=_TIME,
    ),
    required=("full_name", "email"),
    unique=("email",),
    defaults={"created_at": NOW},
)
PRODUCTS = SourceTable(
    "products",
    _build_schema(
        id=_ID,
        name=_TEXT,
        category=_TEXT,
        price=_MONEY,
        stock_quantity=_COUNT,
        created_at=_TIME,
    ),
    required=("name", "price", "stock_quantity"),
    defaults={"stock_quantity": 0, "created_at": NOW},
)
ORDERS = SourceTable(
    "orders",
    _build_schema(
        id=_ID, customer_id=_ID, status=_TEXT, total=_MONEY, created_at=_TIME
    ),
    required=("customer_id", "status"),
    allowed={"status": ("pending", "shipped", "delivered", "cancelled")},
    parents={"customer_id": "customers"},
    defaults={"created_at": NOW},
)
ORDER_ITEMS = SourceTable(
    "order_items",
    _build_schema(
        id=_ID, order_id=_ID, product_id=_ID, quantity=_COUNT, price_at_purchase=_MONEY
    ),
    required=("order_id", "product_id", "quantity", "price_at_purchase"),
    parents={"order_id": "orders", "product_id": "products"},
)
PAYMENTS = SourceTable(
    "payments",
    _build_schema(
        id=_ID,
        order_id=_ID,
        payment_method=_TEXT,
        paid_at=_TIME,
        amount=_MONEY,
        status=_TEXT,
    ),
    required=("order_id", "payment_method"),
    allowed={"status": ("paid", "pending", "failed")},
    parents={"order_id": "orders"},
)
STOREFRONT = SourceSystem(
    "storefront",
    "storefront",
    "public",
    (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS),
)

# Mutable columns whose change history is tracked.
CUSTOMER_ATTRIBUTES = ("full_name", "email", "address", "city", "country")
PRODUCT_ATTRIBUTES = ("name", "category", "price", "stock_quantity")

# Stage types for the money columns. They are narrower than the source types, so values that overflow become null.
STAGE_MONEY_TYPES = {
    "price": "decimal(6,2)",
    "price_at_purchase": "decimal(6,2)",
    "total": "decimal(7,2)",
    "amount": "decimal(7,2)",
}

# When the database and the broker were exported, in UTC. The built-in jobs use this as the current time.
EXPORT_TIME = datetime(2025, 4, 12, 6)
# The write-ahead log (WAL) position at which the tables were exported.
EXPORT_LSN = 2_910_040_000_000


def stage_spec(table_name: str, source_path: str, file_format: str) -> TableSpec:
    """Build the stage spec for a storefront table whose raw files are at ``source_path``."""
    column_types = {
        column.name: STAGE_MONEY_TYPES.get(
            column.name, "string" if column.dataType == _TEXT else "bigint"
        )
        for column in STOREFRONT.table(table_name).columns
    }
    return build_history_spec(
        STOREFRONT.topic(table_name), source_path, file_format, column_types
    )


def build_stage_specs(zone: RawZone) -> list[TableSpec]:
    """Build the stage specs for all storefront tables in a raw zone, which need not exist yet."""
    topics = STOREFRONT.topics.items()
    return [
        stage_spec(table.name, zone.topic_path(topic), zone.file_format)
        for topic, table in topics
    ]


def text_value(table: SourceTable, *column_names: str) -> Column:
    """Return the first of ``column_names`` present in ``table`` as a string, for cross-table reports."""
    return _first_existing_column(table, column_names, _TEXT).alias("text_value")


def money_value(table: SourceTable) -> Column:
    """Return the money column of ``table``, or null if it has none."""
    return _first_existing_column(table, STAGE_MONEY_TYPES, _MONEY).alias("money_value")


def time_value(table: SourceTable, data_type: str) -> Column:
    """Return the timestamp column of ``table`` cast to ``data_type``, or a typed null if it has none."""
    return _first_existing_column(table, ("created_at", "paid_at"), data_type)


def _first_existing_column(
    table: SourceTable, column_names: Iterable[str], data_type: DataType | str
) -> Column:
    return next(
        (F.col(name) for name in column_names if name in table.columns.names),
        F.lit(None),
    ).cast(data_type)


@dataclass(frozen=True)
class StorefrontExport:
    """Reader for a directory of storefront Parquet datasets (``sf_dir`` in the built-in jobs).

    ``shop_<table>.parquet`` holds a source table and ``raw_<table>.parquet`` its landed change events.
    ``topic_messages.parquet`` holds the broker messages and ``raw_objects.parquet`` lists the raw bucket.
    ``wal_lines.parquet`` holds the WAL records from around and after the export.
    """

    spark: SparkSession
    folder: str

    def source(self, table_name: str) -> DataFrame:
        """Read a source table."""
        return self._read(f"shop_{table_name}", STOREFRONT.table(table_name).columns)

    def events(self, table_name: str) -> DataFrame:
        """Read the landed change events for a source table."""
        return self._read(
            f"raw_{table_name}", event_schema(STOREFRONT.table(table_name).image)
        )

    def messages(self) -> DataFrame:
        """Read the broker messages for all topics."""
        return self._read("topic_messages", MESSAGE_SCHEMA)

    def table_messages(self, table_name: str) -> DataFrame:
        """Read the broker messages for one source table."""
        messages = self.messages()
        return messages.filter(messages.topic == STOREFRONT.topic(table_name))

    def log_lines(self) -> DataFrame:
        """Read the database's WAL records."""
        return self._read("wal_lines", LOG_SCHEMA)

    def objects(self) -> DataFrame:
        """Read the object listing of the raw bucket."""
        return self._read("raw_objects", LISTING_SCHEMA)

    def stage_spec(self, table_name: str) -> TableSpec:
        """Build the stage spec for a table's exported events."""
        return stage_spec(table_name, self.path(f"raw_{table_name}"), "parquet")

    def all_sources(self) -> dict[str, DataFrame]:
        """Read all source tables, keyed by table name."""
        return {table.name: self.source(table.name) for table in STOREFRONT.tables}

    def all_events(self) -> dict[str, DataFrame]:
        """Read the change events for all source tables, keyed by table name."""
        return {table.name: self.events(table.name) for table in STOREFRONT.tables}

    def all_stage_specs(self) -> list[TableSpec]:
        """Build the stage specs for all exported events."""
        return [self.stage_spec(table.name) for table in STOREFRONT.tables]

    def raw_paths(self) -> dict[str, str]:
        """Return the path of every ``raw_`` dataset, including non-storefront ones, keyed by unprefixed name."""
        file_names = FileSystem(self.spark).glob(self.folder, "raw_*.parquet")
        return {
            name.removeprefix("raw_").removesuffix(".parquet"): f"{self.folder}/{name}"
            for name in file_names
        }

    def path(self, dataset: str) -> str:
        """Return the path of ``dataset`` in the export."""
        return f"{self.folder}/{dataset}.parquet"

    def _read(self, dataset: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(dataset))
