"""DuckDB reference queries for the shop's business rules."""

from millrace.sql_fragments import DISTINCT_MESSAGES, LOG_ORDER, NOW, events, json_field

PRICE_ORDER_ITEMS = """
SELECT l.id, order_id, product_id, quantity, price AS price_at_purchase,
       CAST(quantity * price::DECIMAL(21,2) AS DECIMAL(21,2)) AS line_amount
FROM shop_order_items l JOIN shop_products p ON p.id = l.product_id
"""

ORDER_TOTALS = """
SELECT order_id, count(*) AS line_count, sum(quantity * price_at_purchase::DECIMAL(28,2)) AS total
FROM shop_order_items GROUP BY ALL
"""

APPLY_ORDER_TOTALS = f"""
SELECT id, customer_id, status, created_at, coalesce(t.total, 0) AS total, coalesce(line_count, 0) AS line_count,
       o.total IS DISTINCT FROM coalesce(t.total, 0) AS changed
FROM shop_orders o LEFT JOIN ({ORDER_TOTALS}) t ON t.order_id = o.id
"""

DERIVE_PAYMENTS = f"""
SELECT order_id, payment_method, p.status, o.total AS amount, CASE WHEN p.status = 'paid' THEN {NOW} END AS paid_at
FROM ({APPLY_ORDER_TOTALS}) o JOIN shop_payments p ON p.order_id = o.id
QUALIFY p.id = max(p.id) OVER (PARTITION BY order_id)
"""

APPLY_DEFAULTS = f"""
SELECT log_partition, log_offset, {json_field("after.id")} AS id, {json_field("after.name", "VARCHAR")} AS name,
       {json_field("after.category", "VARCHAR")} AS category, {json_field("after.price", "DECIMAL(10,2)")} AS price,
       CASE WHEN stock_defaulted THEN 0 ELSE TRY_CAST({json_field("after.stock_quantity")} AS INT) END AS stock_quantity,
       CASE WHEN created_defaulted THEN {NOW} ELSE make_timestamp({json_field("after.created_at")}) END AS created_at,
       stock_defaulted, created_defaulted
FROM (SELECT *, NOT json_exists(doc, '$.after.stock_quantity') AS stock_defaulted,
             NOT json_exists(doc, '$.after.created_at') AS created_defaulted
      FROM {DISTINCT_MESSAGES})
WHERE topic = 'storefront.public.products' AND op = 'c' AND json_type(doc, '$.after') = 'OBJECT'
"""

ASSIGN_SERIAL_IDS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM shop_order_items) + row_number() OVER (ORDER BY {LOG_ORDER}) AS new_id,
       log_partition, log_offset, after.order_id AS order_id, after.product_id AS product_id
FROM (SELECT DISTINCT * FROM {events("order_items")} WHERE op = 'c')
"""
