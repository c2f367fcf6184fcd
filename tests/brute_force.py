"""Reference checks for jobs whose expected output cannot be expressed in SQL. Each is named after its job."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from duckdb import DuckDBPyConnection as Database

from millrace.sql_fragments import (
    ALL_EVENTS,
    TABLE_COLUMNS,
    HAS_AFTER_IMAGE,
    IS_CHANGE,
    union_tables,
    events,
    staged_rows,
)
from tests.support import assert_same_table, to_multiset


def check_table_profile(result: pa.Table, db: Database) -> None:
    counts_sql = union_tables(lambda table: f"""
        SELECT count(*) AS row_count, count(DISTINCT event_date) AS date_count,
               count(*) - count(event_date) AS undated_count, min(event_date) AS first_date,
               max(event_date) AS last_date
        FROM {staged_rows(table)} HAVING count(*) > 0""")
    assert_same_table(
        result.drop(["schema_text", "file_count"]), db.sql(counts_sql).to_arrow_table()
    )
    for row in result.to_pylist():
        columns = sorted(
            db.sql(f"DESCRIBE {staged_rows(row['table_name'])}").fetchall()
        )
        expected_schema = ", ".join(
            f"{name} {dtype.lower().replace('varchar', 'string')}"
            for name, dtype, *_ in columns
        )
        assert row["schema_text"] == expected_schema
        assert row["file_count"] == row["date_count"] + (row["undated_count"] > 0)


def check_stage_compact_files(result: pa.Table, db: Database) -> None:
    expected_sql = f"""
        SELECT event_date, count(*) AS row_count, count(DISTINCT id) AS id_count, sum(quantity)::BIGINT AS quantity_sum,
               count(DISTINCT log_partition) AS files_before, 1::BIGINT AS files_after
        FROM {staged_rows("order_items", extra="log_partition,")} GROUP BY ALL"""
    assert_same_table(result, db.sql(expected_sql).to_arrow_table())


def check_stage_clustered_write(result: pa.Table, db: Database) -> None:
    expected_sql = f"SELECT event_date, count(*) AS row_count, 1::BIGINT AS file_count FROM {staged_rows('orders')} GROUP BY 1"
    assert_same_table(result, db.sql(expected_sql).to_arrow_table())


def _collect_observed_types(
    db: Database,
) -> dict[tuple[str, str], list[tuple[str, object]]]:
    """Return (type, value) pairs for all payload values by topic and field. Decimal values become (precision, scale)."""

    def parse_float_literal(text: str) -> object:
        _, digits, exponent = Decimal(text).as_tuple()
        return (
            float(text)
            if "e" in text.lower()
            else (min(len(digits) - exponent, 38), min(-exponent, 38))
        )

    type_names = {bool: "boolean", int: "bigint", float: "double", tuple: "decimal"}
    observed = defaultdict(list)
    for topic, text in db.sql(
        "SELECT topic, msg_value FROM (SELECT DISTINCT * FROM topic_messages)"
    ).fetchall():
        try:
            fields = json.loads(text, parse_float=parse_float_literal)["after"].items()
        except (ValueError, TypeError, KeyError, AttributeError):
            continue
        for name, value in fields:
            observed[topic, name].append((type_names.get(type(value), "string"), value))
    return observed


def _format_type_name(kind: str, value: object) -> str:
    return "decimal({},{})".format(*value) if kind == "decimal" else kind


def check_infer_value_types(result: pa.Table, db: Database) -> None:
    expected = Counter()
    for field, observed in _collect_observed_types(db).items():
        null_count = sum(value is None for _, value in observed)
        for type_name, count in Counter(
            _format_type_name(*item) for item in observed
        ).items():
            expected[
                (*field, type_name, count, null_count if type_name == "string" else 0)
            ] += 1
    assert to_multiset(result) == expected


def check_merge_field_types(result: pa.Table, db: Database) -> None:
    expected = Counter()
    for field, observed in _collect_observed_types(db).items():
        merged_type = min(
            (kind for kind, _ in observed),
            key=["decimal", "double", "bigint", "boolean", "string"].index,
        )
        if decimals := [value for kind, value in observed if kind == "decimal"]:
            scale = max(s for _, s in decimals)
            merged_type = (
                f"decimal({min(scale + max(p - s for p, s in decimals), 38)},{scale})"
            )
        expected[
            (*field, merged_type, len({_format_type_name(*item) for item in observed}))
        ] += 1
    assert to_multiset(result) == expected


def check_capture_lag_quantiles(result: pa.Table, db: Database) -> None:
    groups = db.sql(
        f"""SELECT table_name, epoch_ms(commit_ms)::DATE, list_sort(list(ts_ms - commit_ms))
        FROM {ALL_EVENTS} WHERE {IS_CHANGE} AND commit_ms IS NOT NULL GROUP BY 1, 2"""
    )
    lags_by_day = {(table, day): lags for table, day, lags in groups.fetchall()}
    for row in result.to_pylist():
        lags = lags_by_day.pop((row["table_name"], row["commit_date"]))
        assert (row["event_count"], row["max_lag_ms"]) == (len(lags), lags[-1])
        for percent in (50, 95, 99):
            low = math.floor((percent / 100 - 0.002) * len(lags))
            high = math.ceil((percent / 100 + 0.002) * len(lags))
            assert row[f"p{percent}_ms"] in lags[max(low, 1) - 1 : high]
    assert not lags_by_day


def check_change_volume_baseline(result: pa.Table, db: Database) -> None:
    for table in TABLE_COLUMNS:
        hourly_sql = f"SELECT date_trunc('hour', epoch_ms(ts_ms)), count(*) FROM raw_{table} WHERE {IS_CHANGE} GROUP BY 1"
        counts_by_hour = dict(db.sql(hourly_sql).fetchall())
        hours = sorted(
            {start.replace(hour=hour) for start in counts_by_hour for hour in range(24)}
        )
        rows = [
            row
            for row in result.sort_by("hour_start").to_pylist()
            if row["table_name"] == table
        ]
        assert [(row["hour_start"], row["event_count"]) for row in rows] == [
            (h, counts_by_hour.get(h, 0)) for h in hours
        ]
        if not hours:
            continue
        counts = np.array([row["event_count"] for row in rows])
        trend = [(hour - hours[0]) / timedelta(days=365) for hour in hours]
        design = np.column_stack(
            [
                np.eye(24)[[h.hour for h in hours]],
                np.eye(7)[[h.weekday() for h in hours]],
                trend,
            ]
        )
        fitted = design @ np.linalg.lstsq(design, counts, rcond=1e-10)[0]
        residuals = counts - fitted
        assert [row["expected_count"] for row in rows] == pytest.approx(
            fitted, abs=1e-6
        )
        assert [row["score"] for row in rows] == pytest.approx(
            residuals / max(np.sqrt(np.mean(residuals**2)), 1), abs=1e-6
        )


def check_approx_column_profile(result: pa.Table, db: Database) -> None:
    assert set(to_multiset(result.select([0, 1]))) == {
        (table, name) for table in TABLE_COLUMNS for name in TABLE_COLUMNS[table]
    }
    for table, name, row_count, null_count, estimate in to_multiset(result):
        exact_sql = f"SELECT count(*), count(after.{name}), count(DISTINCT after.{name}) FROM raw_{table} WHERE {HAS_AFTER_IMAGE}"
        ((total_count, non_null_count, distinct_count),) = db.sql(exact_sql).fetchall()
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert estimate == pytest.approx(
            distinct_count, rel=0.05, abs=2 if distinct_count else 0
        )


def check_approx_hot_keys(result: pa.Table, db: Database) -> None:
    for key_name in ("order_items.product_id", "orders.customer_id", "products.id"):
        table, column = key_name.split(".")
        keys = db.sql(f"SELECT after.{column} FROM raw_{table}").fetchall()
        counts = Counter(key for (key,) in keys if key is not None)
        total = counts.total()
        reported = {
            row["key_value"]: row
            for row in result.to_pylist()
            if row["key_name"] == key_name
        }
        assert {
            key for key, count in counts.items() if count >= 0.005 * total
        } <= reported.keys()
        for key, row in reported.items():
            assert counts[key] >= 0.004 * total
            assert row["total_count"] == total
            assert abs(row["count_estimate"] - counts[key]) <= 0.001 * total


def find_connected_components(memberships: Iterable[tuple[int, Hashable]]) -> Counter:
    """Return a multiset of (node, minimum node in its component, component size) using breadth-first search.

    Nodes are connected when they share a non-null key.
    """
    keys_by_node = defaultdict(set)
    nodes_by_key = defaultdict(set)
    for node, key in memberships:
        keys_by_node[node].add(key)
        nodes_by_key[key].add(node)
    nodes_by_key.pop(None, None)
    assignments = Counter()
    unvisited = set(keys_by_node)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = (
                set().union(*(nodes_by_key.pop(key, ()) for key in keys_by_node[node]))
                & unvisited
            )
            unvisited -= neighbours
            component.extend(neighbours)
        component_id = min(component)
        assignments.update((node, component_id, len(component)) for node in component)
    return assignments


def check_transaction_replay_groups(result: pa.Table, db: Database) -> None:
    changes_sql = f"SELECT source.txid, table_name, id FROM {ALL_EVENTS} WHERE {IS_CHANGE} AND source.txid IS NOT NULL"
    memberships = (
        (txid, None if key is None else (table, key))
        for txid, table, key in db.sql(changes_sql).fetchall()
    )
    assert to_multiset(result) == find_connected_components(memberships)


def check_customer_identity_clusters(result: pa.Table, db: Database) -> None:
    versions_sql = "SELECT id, email, full_name, address, city FROM (SELECT unnest(after) FROM raw_customers)"
    memberships = []
    for customer_id, *fields in db.sql(
        f"{versions_sql} WHERE id IS NOT NULL"
    ).fetchall():
        email, *postal_fields = (
            (field or "").strip(" ").encode().lower() for field in fields
        )
        memberships += [
            (customer_id, email or None),
            (customer_id, tuple(postal_fields) if all(postal_fields) else None),
        ]
    assert to_multiset(result) == find_connected_components(memberships)


def check_payment_failure_model(result: pa.Table, db: Database) -> None:
    labels_sql = """
        SELECT p.id AS payment_id, CASE p.status WHEN 'failed' THEN true WHEN 'paid' THEN false END AS failed,
               CASE WHEN failed IS NULL THEN 'open' WHEN created_at < '2025-03-25' THEN 'train' ELSE 'test' END AS split
        FROM shop_payments p JOIN shop_orders o ON o.id = order_id"""
    assert_same_table(
        result.drop("failure_probability"), db.sql(labels_sql).to_arrow_table()
    )
    scored = result.to_pandas()
    assert scored.failure_probability.between(0, 1, inclusive="neither").all()
    train = scored[scored.split == "train"]
    failed = train.failed.to_numpy(bool)
    if 0 < failed.sum() < len(failed):
        log_losses = [
            -np.log(np.where(failed, p, 1 - p)).mean()
            for p in (train.failure_probability, failed.mean())
        ]
        assert log_losses[0] <= log_losses[1] + 0.01


def check_stream_deduplicate(result: pa.Table, db: Database) -> None:
    fields = "id, lsn, op, log_partition, log_offset, after.order_id, after.product_id, after.quantity"
    source_rows = set(
        db.sql(f"SELECT {fields} FROM {events('order_items')}").fetchall()
    )
    assert set(to_multiset(result)) <= source_rows
    assert to_multiset(result.select([0, 1, 2])) == Counter(
        {row[:3] for row in source_rows}
    )
