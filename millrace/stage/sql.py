"""DuckDB reference queries for the stage jobs. Jobs that report cluster-dependent file counts are omitted."""

from millrace.sql_fragments import (
    DISTINCT_MESSAGES,
    TABLE_COLUMNS,
    HAS_AFTER_IMAGE,
    MONEY_COLUMNS,
    NOW,
    captured_before,
    date_from_micros,
    union_tables,
    events,
    latest_events,
    json_field,
    money_expr,
    staged_rows,
)

_IN_EARLIER_RUN = captured_before("2025-03-20")
_POSITION_COLUMNS = "log_partition, log_offset,"

STAGE_CUSTOMERS = f"SELECT * FROM {staged_rows('customers')}"
STAGE_PRODUCTS = f"SELECT * FROM {staged_rows('products')}"
STAGE_ORDERS = f"SELECT * FROM {staged_rows('orders')}"
STAGE_ORDER_ITEMS = f"SELECT * FROM {staged_rows('order_items')}"
STAGE_PAYMENTS = f"SELECT * FROM {staged_rows('payments')}"

STAGE_APPEND = f"SELECT * FROM {staged_rows('payments', _IN_EARLIER_RUN)} UNION ALL {STAGE_PAYMENTS}"

STAGE_SCAN = f"{STAGE_ORDER_ITEMS} WHERE event_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-23'"

STAGE_PREVIEW = f"""{STAGE_ORDERS}
ORDER BY id NULLS LAST, created_at NULLS LAST, customer_id NULLS LAST, status NULLS LAST, total NULLS LAST LIMIT 5
"""

STAGE_INGEST_ALL = union_tables(lambda table: f"""
SELECT event_date, event_date_source, count(*) AS row_count, count(DISTINCT id) AS id_count,
       sum({money_expr(table)}) AS money_sum
FROM {staged_rows(table)} GROUP BY ALL""")

STAGE_CHANGE_LOG = """
SELECT after.id AS order_id, before.id AS old_id, after.status AS status, before.status AS old_status,
       after.total AS total, after.created_at AS ordered_us, op, source.lsn AS lsn, source.txid AS txid,
       CAST(epoch_ms(ts_ms) AS DATE) AS event_date, 'ts_ms' AS event_date_source
FROM raw_orders
"""

STAGE_UNDATED = """
SELECT id, order_id, TRY_CAST(price_at_purchase AS DECIMAL(6,2)) AS price_at_purchase, product_id,
       quantity::BIGINT AS quantity
FROM shop_order_items
"""

SOURCE_TO_STAGE_FULL_LOAD = union_tables(
    lambda table: f"""
SELECT count(*) AS source_count, count(*) AS raw_count, count(*) AS stage_count, true AS verified,
       min(day) AS first_date, max(day) AS last_date, count(*) - count(day) AS undated_count,
       sum(TRY_CAST({money_expr(table)} AS {MONEY_COLUMNS[table][1] if table in MONEY_COLUMNS else "DECIMAL(10,2)"})) AS money_sum
FROM (SELECT *, CAST({"created_at" if "created_at" in TABLE_COLUMNS[table] else NOW} AS DATE) AS day FROM shop_{table})"""
)

STAGE_VALIDATED_LOAD = f"""
SELECT log_partition, log_offset, id, customer_id, status, total,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN customer_id IS NULL THEN 'null_customer'
            WHEN status IS NULL OR status NOT IN ('pending', 'shipped', 'delivered', 'cancelled') THEN 'bad_status'
            WHEN abs(total) > 99999.99 THEN 'total_overflow'
            WHEN NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.after.id = customer_id) THEN 'unknown_customer'
            ELSE 'accepted' END AS verdict
FROM (SELECT DISTINCT log_partition, log_offset, unnest(after) FROM raw_orders WHERE {HAS_AFTER_IMAGE})
"""

STAGE_BACKFILL_DATES = f"""
SELECT event_date, count(*) FILTER (is_early) AS rows_before, count(*) AS rows_after, sum(total) AS total_sum
FROM {staged_rows("orders", extra=_IN_EARLIER_RUN + " AS is_early,")}
WHERE is_early OR event_date BETWEEN DATE '2025-03-16' AND DATE '2025-03-24' GROUP BY ALL
"""

STAGE_SCHEMA_EVOLUTION = f"""
SELECT 1 AS spec_version, id, customer_id, status, total::DECIMAL(10,2) AS total, NULL::VARCHAR AS channel,
       NULL::BOOLEAN AS gift, event_date
FROM {staged_rows("orders")}
UNION ALL
SELECT 2, {json_field("after.id")}, {json_field("after.customer_id")}, {json_field("after.status", "VARCHAR")},
       {json_field("after.total", "DECIMAL(10,2)")}, {json_field("after.channel", "VARCHAR")},
       {json_field("after.gift", "BOOLEAN")}, {date_from_micros(json_field("after.created_at"))}
FROM {DISTINCT_MESSAGES} m ANTI JOIN raw_orders USING (log_partition, log_offset)
WHERE topic = 'storefront.public.orders' AND m.{HAS_AFTER_IMAGE}
"""

STAGE_ERASE_CUSTOMERS = f"""
SELECT id, full_name, email, address, city, country, event_date
FROM {staged_rows("customers")} ANTI JOIN (SELECT id FROM {latest_events("customers")} WHERE op = 'd') USING (id)
"""

STAGE_CREATE = f"""
SELECT 'event_date' AS partitioned_by, '2' AS format_version, 'zstd' AS codec, count(*) AS row_count
FROM {staged_rows("products")}
"""

STAGE_SKIP_EMPTY = union_tables(
    lambda table: f"""
SELECT count(*) > 0 AS created, count(*) AS row_count
FROM raw_{table} WHERE op = 'r' AND source.lsn > (SELECT min(source.lsn) FROM raw_{table} WHERE op = 'r')"""
)

FILTER_OPS = union_tables(
    lambda table: f"SELECT {_POSITION_COLUMNS} op, id AS row_id FROM {events(table)} WHERE {HAS_AFTER_IMAGE}"
)

FLATTEN_PROJECT = """
SELECT log_partition, log_offset, after.id AS id, before.price AS old_price, after.price AS new_price,
       source.txid AS txid, "transaction".total_order AS place
FROM raw_products WHERE op = 'u'
"""

TYPED_CAST = f"""
SELECT {_POSITION_COLUMNS} id, source_total, total FROM {staged_rows("orders", extra=_POSITION_COLUMNS + " after.total AS source_total,")}
"""

EVENT_DATE_BUSINESS = union_tables(
    lambda table: f"SELECT id, event_date, event_date_source FROM {staged_rows(table)}",
    ("customers", "products", "orders"),
)

EVENT_DATE_FALLBACK = union_tables(
    lambda table: f"SELECT id, event_date, event_date_source FROM {staged_rows(table)}",
    ("order_items", "payments"),
)
