"""DuckDB SQL equivalents of the inference jobs.

DuckDB discards the original formatting of JSON numbers, so jobs that infer JSON value types have no query here.
"""

from millrace.sql_fragments import (
    DISTINCT_MESSAGES,
    TABLE_COLUMNS,
    MONEY_COLUMNS,
    union_tables,
    union,
)


def _field_type_sql(table: str, field_name: str, sizing_expr: str) -> str:
    value = f"after.{field_name}"
    if table in MONEY_COLUMNS and field_name == MONEY_COLUMNS[table][0]:
        inferred_type = f"'decimal(' || (2 + length((abs({sizing_expr}) * 100)::BIGINT::VARCHAR)) || ',2)'"
    else:
        inferred_type = f"CASE WHEN typeof(min({value})) = 'VARCHAR' THEN 'string' ELSE 'bigint' END"
    return f"CASE WHEN count({value}) = 0 THEN 'string' ELSE {inferred_type} END"


def _spec_column_sql(table: str, position: int, field_name: str) -> str:
    column_type = _field_type_sql(table, field_name, f"max(abs(after.{field_name}))")
    return f"""
SELECT '{field_name}' AS column_name, 'storefront.public.{table}' AS topic, {position} AS "position",
       {column_type} AS column_type, 'after.{field_name}' AS source_field
FROM raw_{table} HAVING count(after) > 0"""


def _sampled_field_sql(table: str, field_name: str) -> str:
    field_type = _field_type_sql(
        table, field_name, f"arg_max(after.{field_name}, (log_partition, log_offset))"
    )
    return f"""
SELECT '{field_name}' AS field_name, {field_type} AS field_type, count(after.{field_name}) AS value_count
FROM (SELECT DISTINCT log_partition, log_offset, after FROM raw_{table} ORDER BY log_partition, log_offset LIMIT 50)
HAVING count(after) > 0"""


GENERATE_STAGE_SPEC = union_tables(
    lambda table: union(
        _spec_column_sql(table, *column)
        for column in enumerate(sorted(TABLE_COLUMNS[table]), start=1)
    )
)

INFER_PAYLOAD_SCHEMA = union_tables(
    lambda table: union(
        _sampled_field_sql(table, name) for name in TABLE_COLUMNS[table]
    )
)

SCHEMA_DRIFT_REPORT = f"""
WITH taken AS (
    SELECT topic, broker_time, json_keys(doc, '$.after') AS members
    FROM {DISTINCT_MESSAGES} WHERE json_type(doc, '$.after') = 'OBJECT'
), pairs AS (
    SELECT *, list_contains(members, field_name) AS present
    FROM taken JOIN (SELECT DISTINCT topic, unnest(members) AS field_name FROM taken) USING (topic))
SELECT topic, field_name, count(*) FILTER (present) AS present_count, count(*) FILTER (NOT present) AS absent_count,
       min(broker_time) FILTER (present) AS first_present, max(broker_time) FILTER (present) AS last_present,
       min(broker_time) FILTER (NOT present) AS first_absent, max(broker_time) FILTER (NOT present) AS last_absent
FROM pairs GROUP BY ALL HAVING absent_count > 0
"""
