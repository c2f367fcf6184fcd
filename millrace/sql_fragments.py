"""Shared fragments of the DuckDB reference queries that define each built-in job's expected output.

Every package has a ``sql`` module with reference queries over the datasets in a storefront directory.
They are written for clarity, not for scale, and the tests compare job output against them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

TABLE_COLUMNS = {
    "customers": (
        "id",
        "full_name",
        "email",
        "address",
        "city",
        "country",
        "created_at",
    ),
    "products": ("id", "name", "category", "price", "stock_quantity", "created_at"),
    "orders": ("id", "customer_id", "status", "total", "created_at"),
    "order_items": ("id", "order_id", "product_id", "quantity", "price_at_purchase"),
    "payments": ("id", "order_id", "payment_method", "paid_at", "amount", "status"),
}
# Each table's money column and its stage type.
MONEY_COLUMNS = {
    "products": ("price", "DECIMAL(6,2)"),
    "orders": ("total", "DECIMAL(7,2)"),
    "order_items": ("price_at_purchase", "DECIMAL(6,2)"),
    "payments": ("amount", "DECIMAL(7,2)"),
}
LOG_ORDER = "lsn NULLS FIRST, log_partition, log_offset"
LOG_ORDER_DESC = "lsn DESC NULLS LAST, log_partition DESC, log_offset DESC"
HAS_AFTER_IMAGE = "op IN ('c', 'u', 'r')"
IS_CHANGE = "op IN ('c', 'u', 'd')"
NOW = "TIMESTAMP '2025-04-12 06:00:00'"
EXPORT_LSN = 2_910_040_000_000
# JSON value types that are compatible with each SQL type.
COMPATIBLE_JSON_TYPES = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "DECIMAL": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
    "VARCHAR": "'VARCHAR'",
}

# Broker messages, with ``doc`` set to the message value if it is a JSON object.
MESSAGES = """(
    SELECT *, json_extract_string(doc, '$.op') AS op
    FROM (
        SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\\s*\\{') THEN msg_value END AS doc
        FROM topic_messages))"""
DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {MESSAGES})"


def union(queries: Iterable[str]) -> str:
    """Combine ``queries`` with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def union_tables(
    build_query: Callable[[str], str], tables: Iterable[str] = TABLE_COLUMNS
) -> str:
    """Union ``build_query(table)`` across ``tables``, prepending a ``table_name`` column."""
    return union(
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table)})"
        for table in tables
    )


def first_existing_column(
    table: str, candidates: Iterable[str], sql_type: str, prefix: str = ""
) -> str:
    """Return the first of ``candidates`` that exists in the table, or null, cast to ``sql_type``."""
    column = next(
        (prefix + name for name in candidates if name in TABLE_COLUMNS[table]), "NULL"
    )
    return f"CAST({column} AS {sql_type})"


def money_expr(table: str) -> str:
    """Return the table's money column at full precision, or null if it has none."""
    return first_existing_column(
        table, (name for name, _ in MONEY_COLUMNS.values()), "DECIMAL(10,2)"
    )


def date_from_micros(expr: str) -> str:
    """Convert epoch microseconds to a UTC date."""
    return f"CAST(make_timestamp({expr}) AS DATE)"


def date_from_millis(expr: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"CAST(epoch_ms({expr}) AS DATE)"


def events(table: str) -> str:
    """Select a table's CDC events with the changed row's ``id``, the ``lsn`` and the ``commit_ms``."""
    return f"""(
    SELECT coalesce(after.id, before.id) AS id, source.lsn AS lsn, source.ts_ms AS commit_ms, * FROM raw_{table})"""


ALL_EVENTS = f"({union_tables(lambda table: f'SELECT * EXCLUDE (before, after) FROM {events(table)}')})"


def latest_events(table: str, condition: str = "true") -> str:
    """Select the latest event per id among those matching ``condition``."""
    return f"""(
    SELECT * FROM {events(table)} WHERE id IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LOG_ORDER_DESC}) = 1)"""


def current(table: str, condition: str = "true") -> str:
    """Select a table's current rows, with the ``lsn`` and ``commit_ms`` of their latest event."""
    fields = ", ".join(f"after.{name} AS {name}" for name in TABLE_COLUMNS[table][1:])
    return f"(SELECT id, {fields}, lsn, commit_ms FROM {latest_events(table, condition)} WHERE op <> 'd')"


def staged_rows(table: str, condition: str = "true", extra: str = "") -> str:
    """Select the stage rows for events matching ``condition``, with ``extra`` columns before the date columns."""
    cast_types = dict(
        [*MONEY_COLUMNS.values(), ("quantity", "BIGINT"), ("stock_quantity", "BIGINT")]
    )
    fields = ", ".join(
        (
            f"TRY_CAST(after.{name} AS {cast_types[name]}) AS {name}"
            if name in cast_types
            else f"after.{name} AS {name}"
        )
        for name in sorted(TABLE_COLUMNS[table])
    )
    has_business_time = "created_at" in TABLE_COLUMNS[table]
    date_expr = (
        date_from_micros("after.created_at")
        if has_business_time
        else date_from_millis("ts_ms")
    )
    date_source = "created_at" if has_business_time else "ts_ms"
    return f"""(
    SELECT {fields}, {extra} {date_expr} AS event_date, '{date_source}' AS event_date_source
    FROM raw_{table} WHERE {HAS_AFTER_IMAGE} AND {condition})"""


def captured_before(cutoff_date: str) -> str:
    """Build a predicate matching events captured before the start of ``cutoff_date``."""
    return f"epoch_ms(ts_ms) < TIMESTAMP '{cutoff_date} 00:00:00'"


def json_field(path: str, sql_type: str = "BIGINT", doc: str = "doc") -> str:
    """Extract a field from the JSON object ``doc``, or null if it is incompatible with ``sql_type``."""
    json_types = COMPATIBLE_JSON_TYPES[sql_type.partition("(")[0]]
    cast_expr = f"TRY_CAST(json_extract_string({doc}, '$.{path}') AS {sql_type})"
    return (
        f"CASE WHEN json_type({doc}, '$.{path}') IN ({json_types}) THEN {cast_expr} END"
    )


def log_changes(table: str) -> str:
    """Select a table's deduplicated WAL changes committed after the export, with their column values."""

    def extract_value(image: str, candidates: Iterable[str], sql_type: str) -> str:
        name = next((name for name in candidates if name in TABLE_COLUMNS[table]), None)
        matches = f"list_filter(json_extract(doc, '$.{image}[*]'), lambda e: json_extract_string(e, '$.name') = '{name}')"
        return (
            json_field("value", sql_type, f"{matches}[-1]")
            if name
            else f"NULL::{sql_type}"
        )

    return f"""(
    WITH lines AS (
        SELECT DISTINCT lsn, txid, CASE WHEN json_valid(line) THEN line END AS doc FROM wal_lines
    ), actions AS (SELECT *, {json_field("action", "VARCHAR")} AS action FROM lines)
    SELECT txid, commit_lsn, lsn, action,
           CASE WHEN action IN ('U', 'D') THEN {extract_value("identity", ["id"], "BIGINT")} END AS old_id,
           CASE WHEN action IN ('I', 'U') THEN {extract_value("columns", ["id"], "BIGINT")} END AS new_id,
           {extract_value("columns", ["email", "name", "status"], "VARCHAR")} AS text_value,
           {extract_value("columns", (name for name, _ in MONEY_COLUMNS.values()), "DECIMAL(10,2)")} AS money_value
    FROM actions JOIN (SELECT txid, max(lsn) AS commit_lsn FROM actions WHERE action = 'C' GROUP BY txid) USING (txid)
    WHERE commit_lsn > {EXPORT_LSN} AND action IN ('I', 'U', 'D', 'T')
      AND {json_field("schema", "VARCHAR")} = 'public' AND {json_field("table", "VARCHAR")} = '{table}')"""
