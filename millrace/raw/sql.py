"""DuckDB reference queries that define the expected output of the raw zone jobs."""

from millrace.sql_fragments import (
    DISTINCT_MESSAGES,
    TABLE_COLUMNS,
    MONEY_COLUMNS,
    NOW,
    union_tables,
    events,
    json_field,
    union,
)

RAW_LANDING = union(
    f"""
SELECT topic, log_partition, log_offset, op, coalesce({json_field("after.id")}, {json_field("before.id")}) AS row_id,
       {json_field("source.lsn")} AS lsn, {json_field("ts_ms")} AS ts_ms,
       {json_field("after." + MONEY_COLUMNS[table][0], "DECIMAL(10,2)") if table in MONEY_COLUMNS else "NULL::DECIMAL(10,2)"} AS money_value
FROM {DISTINCT_MESSAGES} WHERE topic = 'storefront.public.{table}' AND op IN ('c', 'u', 'd', 'r')"""
    for table in TABLE_COLUMNS
)

RAW_FILE_ROLL = """
SELECT log_partition, file_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS record_count
FROM (SELECT *, (row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) - 1) // 1000 AS file_no
      FROM (SELECT DISTINCT log_partition, log_offset FROM raw_order_items))
GROUP BY ALL
"""

_CUSTOMER_TEXTS = ", ".join(
    f"{json_field('after.' + name, 'VARCHAR')} AS {name}"
    for name in TABLE_COLUMNS["customers"][1:-1]
)

RAW_SCHEMA_UNION = f"""
SELECT log_partition, log_offset, {json_field("after.id")} AS id, {_CUSTOMER_TEXTS},
       {json_field("after.created_at")} AS created_at, {json_field("after.loyalty_points")} AS loyalty_points
FROM {DISTINCT_MESSAGES} WHERE topic = 'storefront.public.customers' AND json_type(doc, '$.after') = 'OBJECT'
"""

RAW_SCAN = "SELECT log_partition, log_offset, op, ts_ms, source.lsn AS lsn, unnest(after) FROM raw_payments"

RAW_SAMPLE = union_tables(lambda table: f"""
SELECT CAST(row_number() OVER (ORDER BY log_partition, log_offset) AS INTEGER) AS sample_no,
       log_partition, log_offset, op, id AS row_id, source.snapshot AS snapshot_phase, lsn, ts_ms
FROM (SELECT DISTINCT * FROM {events(table)}) QUALIFY sample_no <= 5""")

FILE_INVENTORY = r"""
SELECT object_key, size_bytes, modified_at, nullif(parts.topic, '') AS topic,
       TRY_CAST(parts.part AS INTEGER) AS log_partition, TRY_CAST(parts.head AS BIGINT) AS first_offset
FROM (SELECT *, regexp_extract(object_key, '^kafka/([^/]+)/partition=([0-9]{1,9})/[^/]+\+([0-9]{1,18})\.avro$',
                               ['topic', 'part', 'head']) AS parts
      FROM raw_objects)
WHERE starts_with(object_key, 'kafka/') AND ends_with(object_key, '.avro')
"""

TOPIC_DISCOVERY = """
SELECT topic, split_part(topic, '.', -1) AS table_name, count(*) AS object_count,
       count(*) FILTER (is_avro) AS avro_count, min(object_key) FILTER (is_avro) AS first_avro_key
FROM (SELECT object_key, split_part(object_key, '/', 2) AS topic,
             starts_with(object_key, 'kafka/' || topic || '/') AND ends_with(object_key, '.avro') AS is_avro
      FROM raw_objects WHERE starts_with(object_key, 'kafka/'))
WHERE topic <> '' GROUP BY ALL
"""

LOG_COMPACTION = f"""
SELECT topic, log_partition, msg_key, log_offset, broker_time, msg_value FROM topic_messages WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, log_partition, msg_key ORDER BY log_offset DESC) = 1
    AND (msg_value IS NOT NULL OR broker_time >= {NOW} - INTERVAL 1 DAY)
"""

LOG_RETENTION = f"""
SELECT topic, log_partition, count(*) FILTER (kept) AS kept_count, count(*) FILTER (NOT kept) AS expired_count,
       min(log_offset) FILTER (kept) AS first_kept_offset,
       coalesce(sum(strlen(msg_value)) FILTER (kept), 0)::BIGINT AS kept_bytes
FROM (SELECT DISTINCT *, broker_time >= {NOW} - INTERVAL 1 DAY AS kept FROM topic_messages) GROUP BY ALL
"""
