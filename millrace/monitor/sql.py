"""DuckDB reference SQL for the exact monitoring reports. Approximate reports are tested against their error bounds."""

from millrace.sql_fragments import date_from_micros, date_from_millis, union_tables

LATE_ARRIVAL_REPORT = union_tables(
    lambda table: f"""
SELECT *, sum(row_count) OVER (PARTITION BY event_date ORDER BY days_late)
          / sum(row_count) OVER (PARTITION BY event_date) AS arrived_share
FROM (SELECT {date_from_micros("after.created_at")} AS event_date,
             CAST({date_from_millis("ts_ms")} - event_date AS INTEGER) AS days_late, count(*) AS row_count
      FROM raw_{table} WHERE op IN ('c', 'u') AND after.created_at IS NOT NULL GROUP BY ALL)""",
    ("customers", "products", "orders"),
)
