"""DuckDB SQL equivalents of the capture jobs."""

from millrace.sql_fragments import (
    ALL_EVENTS,
    TABLE_COLUMNS,
    MESSAGES,
    LOG_ORDER_DESC,
    NOW,
    events,
    first_existing_column,
    log_changes,
    json_field,
    money_expr,
    union,
)

CDC_SNAPSHOT = union(f"""
SELECT 'storefront.public.{table}' AS topic, id AS row_id, 'r' AS op, '{table}' AS source_table,
       epoch_ms({NOW}) AS source_ts_ms,
       {first_existing_column(table, ("full_name", "name", "status"), "VARCHAR")} AS text_value,
       {money_expr(table)} AS money_value,
       epoch_us({first_existing_column(table, ("created_at", "paid_at"), "TIMESTAMP")}) AS time_us,
       0::BIGINT AS lsn
FROM shop_{table}""" for table in TABLE_COLUMNS)

CDC_LOG_CAPTURE = union(f"""
SELECT 'storefront.public.{table}' AS topic, op, CASE WHEN op = 'd' THEN old_id ELSE new_id END AS row_id,
       txid, commit_lsn, lsn, CASE WHEN op IN ('c', 'u') THEN text_value END AS text_value,
       CASE WHEN op IN ('c', 'u') THEN money_value END AS money_value
FROM (SELECT *, unnest(CASE WHEN action = 'I' THEN ['c']
                            WHEN action = 'U' AND old_id IS NOT NULL AND old_id IS DISTINCT FROM new_id THEN ['d', 'c']
                            ELSE [lower(action)] END) AS op
      FROM {log_changes(table)})""" for table in TABLE_COLUMNS)

CDC_CHANGES = f"""
WITH earlier AS (
    SELECT unnest(after) FROM {events("orders")} WHERE op = 'r' AND after.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after.id ORDER BY {LOG_ORDER_DESC}) = 1
), later AS (SELECT * REPLACE (epoch_us(created_at) AS created_at) FROM shop_orders)
SELECT coalesce(n.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       'storefront.public.orders' AS topic,
       o.customer_id AS before_customer_id, o.status AS before_status, o.total AS before_total,
       o.created_at AS before_created_at,
       n.customer_id AS after_customer_id, n.status AS after_status, n.total AS after_total,
       n.created_at AS after_created_at
FROM earlier o FULL JOIN later n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR (o.customer_id, o.status, o.total, o.created_at) IS DISTINCT FROM (n.customer_id, n.status, n.total, n.created_at)
"""

CDC_TOPIC_ROUTE = f"""
SELECT 'storefront.' || source."schema" || '.' || source."table" AS topic, log_partition,
       count(*) AS event_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM {ALL_EVENTS} GROUP BY ALL
"""

CDC_DROP_TOMBSTONES = """
SELECT topic, log_partition, log_offset, broker_time, msg_key, msg_value FROM topic_messages WHERE msg_value IS NOT NULL
"""

CDC_DECODE_MESSAGES = f"""
WITH judged AS (
    SELECT *, coalesce(op IN ('c', 'u', 'd', 'r'), false) AS is_valid FROM {MESSAGES}
    WHERE topic = 'storefront.public.orders' AND msg_value IS NOT NULL)
SELECT log_partition, log_offset, is_valid, {json_field("op", "VARCHAR")} AS op, {json_field("before.id")} AS before_id,
       {json_field("after.id")} AS id, {json_field("after.customer_id")} AS customer_id,
       {json_field("after.status", "VARCHAR")} AS status, {json_field("after.total", "DECIMAL(10,2)")} AS total,
       {json_field("after.created_at")} AS created_at, {json_field("source.lsn")} AS lsn, {json_field("ts_ms")} AS ts_ms
FROM (SELECT * REPLACE (CASE WHEN is_valid THEN doc END AS doc) FROM judged)
"""

CDC_SOURCE_METADATA = """
SELECT log_partition, log_offset, op, source.name || '.' || source."schema" || '.' || source."table" AS topic,
       source.txid AS txid, source.lsn AS lsn, source.snapshot AS snapshot_phase,
       CASE WHEN regexp_full_match(head, '[+-]?[0-9]+') THEN TRY_CAST(head AS BIGINT) END AS last_commit_lsn,
       epoch_ms(source.ts_ms) AS committed_at, epoch_ms(ts_ms) AS captured_at, ts_ms - source.ts_ms AS lag_ms
FROM (SELECT *, json_extract_string(TRY_CAST(source."sequence" AS JSON), '$[0]') AS head FROM raw_orders)
"""
