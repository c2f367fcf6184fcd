"""DuckDB reference queries for the serving jobs. The payment model is tested on held-out accuracy instead."""

from millrace.sql_fragments import (
    LOG_ORDER_DESC,
    current,
    date_from_micros,
    date_from_millis,
    events,
)

_LINE_AMOUNT = "quantity * price_at_purchase::DECIMAL(28,2)"

SERVE_ORDER_FACTS = f"""
SELECT l.id AS line_id, l.order_id, product_id, quantity, CAST({_LINE_AMOUNT} AS DECIMAL(21,2)) AS line_amount,
       {date_from_micros("o.created_at")} AS order_date, o.status AS order_status, customer_id, country, category,
       pay.status AS payment_status
FROM {current("order_items")} l
JOIN {current("orders")} o ON o.id = l.order_id
LEFT JOIN {current("customers")} c ON c.id = o.customer_id
LEFT JOIN {current("products")} p ON p.id = l.product_id
LEFT JOIN (SELECT * FROM {current("payments")} QUALIFY id = max(id) OVER (PARTITION BY order_id)) pay
       ON pay.order_id = o.id
"""

SERVE_DAILY_REVENUE = f"""
SELECT order_date, category, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue
FROM ({SERVE_ORDER_FACTS}) WHERE order_status IS DISTINCT FROM 'cancelled' GROUP BY ALL
"""

SERVE_CUSTOMER_SUMMARY = f"""
SELECT c.id AS customer_id, country, count(o.id) AS order_count,
       {date_from_micros("min(o.created_at)")} AS first_order_date,
       {date_from_micros("max(o.created_at)")} AS last_order_date,
       coalesce(sum(total), 0) AS ordered_total, coalesce(sum(paid), 0) AS paid_total
FROM {current("customers")} c
LEFT JOIN (SELECT * FROM {current("orders")} WHERE status IS DISTINCT FROM 'cancelled') o ON o.customer_id = c.id
LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM {current("payments")} WHERE status = 'paid' GROUP BY ALL) p
       ON p.order_id = o.id
GROUP BY c.id, country
"""

SERVE_TOP_PRODUCTS = f"""
SELECT week_start, category,
       row_number() OVER (PARTITION BY week_start, category ORDER BY revenue DESC, product_id)::INTEGER AS sales_rank,
       product_id, name, units, revenue
FROM (SELECT date_trunc('week', o.created_at)::DATE AS week_start, category, product_id, name,
             sum(quantity)::BIGINT AS units, sum({_LINE_AMOUNT}) AS revenue
      FROM shop_order_items JOIN shop_orders o ON o.id = order_id JOIN shop_products p ON p.id = product_id
      WHERE o.created_at IS NOT NULL AND status <> 'cancelled' GROUP BY ALL)
QUALIFY sales_rank <= 10
"""

SERVE_DAILY_STOCK = f"""
WITH dated AS (
    SELECT *, {date_from_millis("commit_ms")} AS day FROM {events("products")}
    WHERE id IS NOT NULL AND commit_ms IS NOT NULL
), states AS (
    SELECT stock_date, op, after.category AS category, after.stock_quantity AS stock, after.price AS price
    FROM dated JOIN (SELECT DISTINCT day AS stock_date FROM dated) ON day <= stock_date
    QUALIFY row_number() OVER (PARTITION BY stock_date, id ORDER BY {LOG_ORDER_DESC}) = 1)
SELECT stock_date, category, count(*) AS product_count, count(*) FILTER (stock <= 0) AS out_of_stock_count,
       coalesce(sum(stock), 0)::BIGINT AS units, coalesce(sum(stock * price::DECIMAL(28,2)), 0) AS stock_value
FROM states WHERE op <> 'd' GROUP BY ALL
"""

SERVE_CUSTOMER_COHORTS = f"""
WITH taken AS (
    SELECT customer_id, total, date_trunc('week', {date_from_micros("created_at")})::DATE AS week FROM {current("orders")}
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
), cohorts AS (
    SELECT customer_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM taken GROUP BY customer_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       count(*) AS order_count, coalesce(sum(total), 0) AS ordered_total
FROM taken JOIN cohorts USING (customer_id) GROUP BY cohort_week, week, cohort_size
"""

SERVE_BOUGHT_TOGETHER = f"""
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM (
        SELECT DISTINCT order_id, product_id FROM {current("order_items")} JOIN {current("orders")} o ON o.id = order_id
        WHERE product_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'))
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS partner_rank,
       b.product_id AS partner_id, count(*) AS shared_orders, a.orders AS product_orders, b.orders AS partner_orders,
       count(*) / a.orders AS confidence,
       count(*) / a.orders * (SELECT count(DISTINCT order_id) FROM baskets) / b.orders AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders QUALIFY partner_rank <= 10
"""
