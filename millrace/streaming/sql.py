"""DuckDB SQL for the expected results of the streaming jobs. Deduplication is omitted because it may keep any copy."""

from millrace.sql_fragments import (
    ALL_EVENTS,
    DISTINCT_MESSAGES,
    TABLE_COLUMNS,
    HAS_AFTER_IMAGE,
    IS_CHANGE,
    MESSAGES,
    MONEY_COLUMNS,
    current,
    date_from_micros,
    date_from_millis,
    union_tables,
    first_existing_column,
    log_changes,
    json_field,
    money_expr,
    staged_rows,
)

_TABLE_TOPICS = ", ".join(f"'storefront.public.{table}'" for table in TABLE_COLUMNS)


def _broker_stage_summary(table: str) -> str:
    has_business_time = "created_at" in TABLE_COLUMNS[table]
    date_expr = (
        date_from_micros(json_field("after.created_at"))
        if has_business_time
        else date_from_millis(json_field("ts_ms"))
    )
    amount_expr = (
        json_field(f"after.{MONEY_COLUMNS[table][0]}", MONEY_COLUMNS[table][1])
        if table in MONEY_COLUMNS
        else "NULL::DECIMAL(10,2)"
    )
    return f"""
SELECT {date_expr} AS event_date, count(*) AS row_count, count(DISTINCT {json_field("after.id")}) AS id_count,
       sum({amount_expr}) AS money_sum
FROM {MESSAGES} WHERE topic = 'storefront.public.{table}' AND {HAS_AFTER_IMAGE} GROUP BY ALL"""


STREAM_CONSUME = """
SELECT DISTINCT log_partition, log_offset, msg_key, msg_value, broker_time
FROM topic_messages WHERE topic = 'storefront.public.orders' AND msg_value IS NOT NULL
"""

STREAM_LANDING = f"""
SELECT topic, log_partition, count(*) AS record_count, count(*) FILTER (op = 'd') AS delete_count,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM {DISTINCT_MESSAGES} WHERE topic IN ({_TABLE_TOPICS}) AND op IN ('c', 'u', 'd', 'r') GROUP BY ALL
"""

STREAM_REPLAY = """
SELECT topic, log_partition, count(*) FILTER (broker_time < TIMESTAMP '2025-04-10 00:00:00') AS first_run_count,
       count(*) AS replay_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       sum(strlen(msg_value))::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_value IS NOT NULL) GROUP BY ALL
"""

STREAM_SNAPSHOT_THEN_CHANGES = f"SELECT * FROM {staged_rows('orders', extra='op,')}"

STREAM_STAGE_FANOUT = union_tables(_broker_stage_summary)

STREAM_CURRENT_STATE = f"SELECT id, name, category, price, stock_quantity, lsn AS last_lsn FROM {current('products')}"

STREAM_CHANGE_RATES = f"""
SELECT table_name, date_trunc('hour', epoch_ms(commit_ms)) AS hour_start, count(*) FILTER (op = 'c') AS create_count,
       count(*) FILTER (op = 'u') AS update_count, count(*) FILTER (op = 'd') AS delete_count,
       count(*) FILTER (ts_ms - commit_ms > 60000) AS slow_count, max(ts_ms - commit_ms) AS max_lag_ms
FROM {ALL_EVENTS} WHERE {IS_CHANGE} AND commit_ms IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_TOTALS = f"""
SELECT order_id, count(*) AS line_count, coalesce(sum(quantity * price_at_purchase::DECIMAL(28,2)), 0) AS total
FROM {current("order_items")} WHERE order_id IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_PAYMENT_MATCH = """
SELECT o.order_id, placed_ms, min(p.commit_ms) AS paid_ms, count(DISTINCT p.id) AS payment_count,
       min(p.commit_ms) IS NULL AS overdue
FROM (SELECT after.id AS order_id, min(source.ts_ms) AS placed_ms FROM raw_orders
      WHERE op = 'c' AND after.id IS NOT NULL AND source.ts_ms IS NOT NULL GROUP BY ALL) o
LEFT JOIN (SELECT after.id AS id, after.order_id AS order_id, source.ts_ms AS commit_ms FROM raw_payments
           WHERE op IN ('c', 'u') AND after.status = 'paid') p
       ON p.order_id = o.order_id AND p.commit_ms BETWEEN placed_ms AND placed_ms + 3600000
GROUP BY o.order_id, placed_ms
"""

SOURCE_TO_SHAPE_CONTINUOUS = union_tables(
    lambda table: f"""
WITH changes AS {log_changes(table)}, steps AS (
    SELECT id, [0, 0] AS place, true AS stores, {money_expr(table)} AS money_value,
           {first_existing_column(table, ("email", "name", "status"), "VARCHAR")} AS text_value,
           CASE id WHEN max(id) OVER () THEN 'last_in_data_collection'
                   WHEN min(id) OVER () THEN 'first_in_data_collection' ELSE 'true' END AS phase
    FROM shop_{table}
    UNION ALL SELECT old_id, [commit_lsn, lsn], false, NULL, NULL, NULL FROM changes
    UNION ALL SELECT new_id, [commit_lsn, lsn], true, money_value, text_value, NULL FROM changes)
SELECT id, text_value, money_value, count(*) FILTER (stores) OVER (PARTITION BY id) AS staged_count,
       max(phase) OVER (PARTITION BY id) AS snapshot_phase
FROM steps WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC, stores DESC) = 1 AND stores
    AND coalesce(place > (SELECT max([commit_lsn, lsn]) FROM changes WHERE action = 'T'), true)"""
)
