"""DuckDB reference queries for the shape jobs. The two grouping jobs are tested against a graph search instead."""

from millrace.sql_fragments import (
    ALL_EVENTS,
    HAS_AFTER_IMAGE,
    IS_CHANGE,
    LOG_ORDER,
    current,
    union_tables,
    events,
    first_existing_column,
    latest_events,
    money_expr,
    union,
)

_CUSTOMER_DETAIL_FIELDS = ("full_name", "email", "address", "city", "country")
_ID_WINDOW = f"w AS (PARTITION BY id ORDER BY {LOG_ORDER})"
_CUSTOMER_MESSAGES = f"""(
    SELECT DISTINCT id, lsn, log_partition, log_offset, op, commit_ms,
           {", ".join(f"after.{name} AS {name}" for name in _CUSTOMER_DETAIL_FIELDS)}
    FROM {events("customers")} WHERE id IS NOT NULL)"""

SHAPE_CURRENT_TABLES = union_tables(lambda table: f"""
SELECT id, lsn AS last_lsn, {first_existing_column(table, ("email", "name", "status"), "VARCHAR")} AS text_value,
       {money_expr(table)} AS money_value,
       make_timestamp({first_existing_column(table, ("created_at", "paid_at"), "BIGINT")}) AS time_value
FROM {current(table)}""")

SHAPE_ORDERS_MERGE = f"""
SELECT id, customer_id, status, total, make_timestamp(created_at) AS created_at, lsn AS last_lsn
FROM {current("orders")}
"""

SHAPE_CUSTOMERS_HISTORY = f"""
WITH judged AS (
    SELECT *, op <> 'd' AND (coalesce(lag(op) OVER w, 'd') = 'd'
                             OR ({", ".join(_CUSTOMER_DETAIL_FIELDS)}) IS DISTINCT FROM lag(({", ".join(_CUSTOMER_DETAIL_FIELDS)})) OVER w) AS opens
    FROM {_CUSTOMER_MESSAGES} WINDOW {_ID_WINDOW})
SELECT id, CAST(count(*) FILTER (opens) OVER w AS INTEGER) AS version_no, {", ".join(_CUSTOMER_DETAIL_FIELDS)},
       commit_ms AS valid_from_ms, lead(commit_ms) OVER w AS valid_to_ms, lead(op) OVER w IS NULL AS is_current
FROM judged WHERE opens OR op = 'd' WINDOW {_ID_WINDOW} QUALIFY opens
"""

SHAPE_PRODUCTS_AS_OF = f"""
SELECT id, name, category, price, stock_quantity, lsn, commit_ms
FROM {current("products", "epoch_ms(commit_ms) <= TIMESTAMP '2025-03-20 18:00:00'")}
"""

RESNAPSHOT_RECOVERY = f"""
SELECT id, fate, lsn AS last_lsn, live.name, live.category, live.price, live.stock_quantity
FROM (SELECT *, CASE WHEN op = 'd' THEN 'deleted'
                     WHEN newest IS NOT NULL AND (lsn IS NULL OR lsn < newest) THEN 'vanished' ELSE 'live' END AS fate,
             CASE WHEN fate = 'live' THEN after END AS live
      FROM (SELECT *, (SELECT max(source.lsn) FROM raw_products WHERE op = 'r') AS newest
            FROM {latest_events("products")}))
"""

CDC_COLUMN_CHANGES = union(
    f"""
SELECT log_partition, log_offset, '{name}' AS column_name, id, lsn, commit_ms,
       lag({name}) OVER w AS old_value, {name} AS new_value
FROM {_CUSTOMER_MESSAGES} WINDOW {_ID_WINDOW}
QUALIFY op <> 'd' AND lag(op) OVER w <> 'd' AND old_value IS DISTINCT FROM new_value"""
    for name in _CUSTOMER_DETAIL_FIELDS
)

ORDER_STATUS_TRANSITIONS = f"""
WITH stays AS (
    SELECT id, lsn, log_partition, log_offset, after.status AS status, commit_ms FROM {events("orders")}
    WHERE {HAS_AFTER_IMAGE} AND after.id IS NOT NULL AND after.status IS NOT NULL AND commit_ms IS NOT NULL
    WINDOW {_ID_WINDOW} QUALIFY after.status IS DISTINCT FROM lag(after.status) OVER w
), moves AS (
    SELECT id, lag(status) OVER w AS from_status, status AS to_status, commit_ms - lag(commit_ms) OVER w AS ms
    FROM stays WINDOW {_ID_WINDOW})
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT id) AS order_count,
       min(ms) AS min_ms, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""

CDC_TRANSACTIONS = f"""
SELECT source.txid AS txid,
       count(DISTINCT (table_name, id, lsn)) FILTER (op = 'c') AS create_count,
       count(DISTINCT (table_name, id, lsn)) FILTER (op = 'u') AS update_count,
       count(DISTINCT (table_name, id, lsn)) FILTER (op = 'd') AS delete_count,
       string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS table_names,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(commit_ms) AS commit_ms
FROM {ALL_EVENTS} WHERE {IS_CHANGE} AND source.txid IS NOT NULL GROUP BY ALL
"""
