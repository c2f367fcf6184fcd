"""DuckDB SQL equivalents of the audit queries."""

from millrace.sql_fragments import (
    ALL_EVENTS,
    TABLE_COLUMNS,
    HAS_AFTER_IMAGE,
    LOG_ORDER,
    MONEY_COLUMNS,
    LOG_ORDER_DESC,
    current,
    date_from_millis,
    union_tables,
    events,
    staged_rows,
    union,
)

_REQUIRED_COLUMNS = {
    "customers": ("full_name", "email"),
    "products": ("name", "price", "stock_quantity"),
    "orders": ("customer_id", "status"),
    "order_items": ("order_id", "product_id", "quantity", "price_at_purchase"),
    "payments": ("order_id", "payment_method"),
}
_ACCEPTED_STATUSES = {
    "orders": "'pending', 'shipped', 'delivered', 'cancelled'",
    "payments": "'paid', 'pending', 'failed'",
}
_FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "orders"),
)


def _row_mismatches_sql(table: str) -> str:
    def source_expr(name: str) -> str:
        return f"epoch_us(s.{name})" if name.endswith("_at") else f"s.{name}"

    diff_exprs = ", ".join(
        f"CASE WHEN {source_expr(name)} IS DISTINCT FROM l.{name} THEN '{name}' END"
        for name in sorted(TABLE_COLUMNS[table][1:])
    )
    return f"""
SELECT coalesce(s.id, l.id) AS id,
       CASE WHEN l.id IS NULL THEN 'missing_in_lake' WHEN s.id IS NULL THEN 'missing_in_source'
            ELSE 'different' END AS finding,
       CASE WHEN finding = 'different' THEN concat_ws(',', {diff_exprs}) END AS differing_columns
FROM shop_{table} s FULL JOIN {current(table)} l ON s.id = l.id WHERE differing_columns IS DISTINCT FROM ''"""


def _cast_losses_sql(table: str) -> str:
    name, stage_type = MONEY_COLUMNS[table]
    return f"""
SELECT '{name}' AS column_name, '{stage_type.lower()}' AS declared_type, count(v) AS value_count,
       count(*) FILTER (lost) AS lost_count, count(DISTINCT id) FILTER (lost) AS lost_id_count,
       coalesce(sum(v) FILTER (lost), 0) AS lost_sum, max(abs(v)) AS max_abs_value
FROM (SELECT after.id AS id, after.{name} AS v, v IS NOT NULL AND TRY_CAST(v AS {stage_type}) IS NULL AS lost
      FROM raw_{table} WHERE {HAS_AFTER_IMAGE})"""


TABLE_ROW_COUNTS = union_tables(
    lambda table: f"SELECT count(*) AS row_count FROM shop_{table}"
)

RECONCILE_SOURCE_RAW = union_tables(lambda table: f"""
SELECT postgres_count, s3_count, postgres_count = s3_count AS counts_match, net_count,
       postgres_count = net_count AS net_match
FROM (SELECT (SELECT count(*) FROM shop_{table}) AS postgres_count, count(*) AS s3_count,
             count(*) FILTER (op IN ('r', 'c')) - count(*) FILTER (op = 'd') AS net_count
      FROM raw_{table})""")

RECONCILE_ROW_VALUES = union_tables(_row_mismatches_sql)

CAST_LOSS_AUDIT = union_tables(_cast_losses_sql, MONEY_COLUMNS)

EVENT_DATE_COVERAGE = union_tables(
    lambda table: f"""
SELECT count(*) AS row_count, count(event_date) AS dated_count, count(event_date) > 0 AS passed FROM {staged_rows(table)}"""
)

CHECK_PRIMARY_KEY = union_tables(lambda table: f"""
SELECT id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS violation,
       count(*) AS row_count, count(DISTINCT (log_partition, log_offset)) AS message_count
FROM (SELECT after.id AS id, log_partition, log_offset FROM raw_{table} WHERE op IN ('c', 'r'))
GROUP BY id HAVING id IS NULL OR count(*) > 1""")

CHECK_UNIQUE = f"""
SELECT email, count(*) AS customer_count, min(id) AS first_id, max(id) AS last_id
FROM {current("customers")} WHERE email IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_NOT_NULL = union(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count(after.{name}) AS null_count, null_count = 0 AS passed
FROM raw_{table} WHERE {HAS_AFTER_IMAGE}"""
    for table, names in _REQUIRED_COLUMNS.items()
    for name in names
)

CHECK_ACCEPTED_VALUES = union_tables(
    lambda table: f"""
SELECT after.status AS status, count(*) AS row_count, count(DISTINCT after.id) AS id_count, min(after.id) AS first_id
FROM raw_{table} WHERE {HAS_AFTER_IMAGE} AND after.status NOT IN ({_ACCEPTED_STATUSES[table]}) GROUP BY ALL""",
    _ACCEPTED_STATUSES,
)

CHECK_FOREIGN_KEYS = union(
    f"""
SELECT '{child}' AS child_table, '{column}' AS column_name, c.id AS child_id, c.{column} AS parent_id,
       CASE WHEN EXISTS (SELECT 1 FROM {events(parent)} p WHERE p.id = c.{column}) THEN 'deleted'
            ELSE 'never_seen' END AS parent_state
FROM {current(child)} c WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT id FROM {current(parent)})"""
    for child, column, parent in _FOREIGN_KEYS
)

RAW_EVENT_COUNTS = f"""
SELECT table_name, {date_from_millis("ts_ms")} AS capture_date, op, count(*) AS record_count,
       count(DISTINCT (log_partition, log_offset)) AS message_count, count(DISTINCT (id, lsn)) AS change_count,
       count(DISTINCT id) AS id_count
FROM {ALL_EVENTS} GROUP BY ALL
"""

OFFSET_GAP_AUDIT = f"""
SELECT table_name, log_partition, lag(log_offset) OVER w + 1 AS gap_start, log_offset - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count, lag(ts_ms) OVER w AS before_ts_ms, ts_ms AS after_ts_ms
FROM (SELECT DISTINCT table_name, log_partition, log_offset, ts_ms FROM {ALL_EVENTS})
WINDOW w AS (PARTITION BY table_name, log_partition ORDER BY log_offset) QUALIFY missing_count > 0
"""

CDC_LIFECYCLE_AUDIT = f"""
WITH judged AS (
    SELECT *, lag(op) OVER (PARTITION BY table_name, id ORDER BY {LOG_ORDER}) AS last_op,
           max(lsn) OVER (PARTITION BY table_name, id, log_partition ORDER BY log_offset) AS newest
    FROM (SELECT DISTINCT table_name, log_partition, log_offset, id, op, lsn FROM {ALL_EVENTS} WHERE id IS NOT NULL))
SELECT * FROM (
    SELECT table_name, log_partition, log_offset,
           unnest([CASE WHEN last_op IS NULL AND op IN ('u', 'd') THEN 'no_create' END,
                   CASE WHEN op = 'u' AND last_op = 'd' THEN 'after_delete' END,
                   CASE WHEN op = 'c' AND last_op <> 'd' THEN 'second_create' END,
                   CASE WHEN newest > lsn THEN 'stale_delivery' END]) AS problem,
           id, op, lsn
    FROM judged)
WHERE problem IS NOT NULL
"""

LANDING_BACKLOG = union(f"""
SELECT topic, log_partition, count(*) AS broker_count, landed_offset,
       count(*) FILTER (landed_offset IS NULL OR log_offset > landed_offset) AS pending_count,
       count(*) FILTER (log_offset < landed_offset AND landed IS NULL) AS skipped_count,
       min(broker_time) FILTER (landed IS NULL) AS oldest_unlanded
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'storefront.public.{table}' AND msg_value IS NOT NULL)
LEFT JOIN (SELECT DISTINCT log_partition, log_offset, true AS landed FROM raw_{table}) USING (log_partition, log_offset)
LEFT JOIN (SELECT log_partition, max(log_offset) AS landed_offset FROM raw_{table} GROUP BY ALL) USING (log_partition)
GROUP BY ALL""" for table in TABLE_COLUMNS)

PURCHASE_PRICE_AUDIT = f"""
WITH lines AS (
    SELECT id, after.product_id AS product_id, after.price_at_purchase AS price_at_purchase, lsn
    FROM {events("order_items")} WHERE op = 'c' AND after.id IS NOT NULL AND lsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LOG_ORDER}) = 1
), prices AS (
    SELECT id, lsn, CASE WHEN op <> 'd' THEN after.price END AS price FROM {events("products")} WHERE lsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY {LOG_ORDER_DESC}) = 1)
SELECT l.id, product_id, price_at_purchase, price AS list_price,
       CASE WHEN price IS NULL OR price_at_purchase IS NULL THEN 'unknown'
            WHEN price = price_at_purchase THEN 'match' ELSE 'mismatch' END AS verdict
FROM lines l ASOF LEFT JOIN prices p ON l.product_id = p.id AND l.lsn >= p.lsn
"""

ORDER_PAYMENT_BALANCE = f"""
SELECT *, CASE WHEN total IS NULL THEN 'no_total' WHEN total <> line_total THEN 'total_mismatch'
               WHEN paid_total = total THEN 'settled' WHEN paid_total = 0 THEN 'unpaid'
               WHEN paid_total < total THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM (
    SELECT o.id AS order_id, o.status, o.total,
           (SELECT coalesce(sum(quantity * price_at_purchase::DECIMAL(28,2)), 0) FROM {current("order_items")} l
            WHERE l.order_id = o.id) AS line_total,
           (SELECT coalesce(sum(amount), 0) FROM {current("payments")} p
            WHERE p.order_id = o.id AND p.status = 'paid') AS paid_total
    FROM {current("orders")} o)
"""
