"""Tests for load verification and building current-state tables from the raw zone. All events are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from millrace.audit.reconcile import VerificationError
from millrace.raw.landing import roll_files
from millrace.sources.tables import Table
from millrace.storefront import ORDERS, STOREFRONT, stage_spec
from millrace.streaming.continuous import ContinuousLoad
from tests.support import ORDERS_TOPIC, event, make_events_df, values

# Covers a duplicate ID, a null ID, a deleted row and a null operation.
EDGE_CASE_EVENTS = [
    *(event(0, "r", 1), event(1, "r", 1), event(2, "c", None)),
    *(event(3, "c", 2), event(4, "d", 2), event(5, None, 3)),
]


@pytest.fixture
def load(zone, lake):
    spec = stage_spec("orders", zone.topic_path(ORDERS_TOPIC), "avro")
    return ContinuousLoad(
        replace(STOREFRONT, tables=(ORDERS,)), zone, lake, [spec], snapshot_lsn=0
    )


@pytest.fixture
def land(spark, zone):
    return lambda *events: roll_files(make_events_df(spark, events), zone, ORDERS_TOPIC)


@pytest.mark.parametrize(
    ("events", "staged_count", "ids", "scans"),
    [
        ([], 0, [], 0),
        (EDGE_CASE_EVENTS, 4, [1], 1),
        ([*EDGE_CASE_EVENTS, event(6, "t", None), event(7, "c", 4)], 5, [4], 2),
    ],
)
def test_topic_is_scanned_twice_only_with_truncate_event(
    load, land, monkeypatch, events, staged_count, ids, scans
):
    plans, original_replace = [], Table.replace

    def spy_replace(table, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_replace(table, df)

    land(*events)
    load.stage()
    verification = load.verify()
    assert verification["orders"].staged_count == staged_count
    monkeypatch.setattr(Table, "replace", spy_replace)
    assert values(load.shape(verification)["orders"], "id") == ids
    assert plans[0].count("- Relation") == scans
    assert values(load.shape()["orders"], "id") == ids


def test_new_files_are_excluded_until_next_verification(load, land):
    land(*EDGE_CASE_EVENTS)
    load.stage()
    verification = load.verify()
    land(event(6, "t", None), event(7, "c", 4))
    assert values(load.shape(verification)["orders"], "id") == [1]
    with pytest.raises(VerificationError, match="orders: counts_match"):
        load.verify()
    load.stage()
    assert values(load.shape(load.verify())["orders"], "id") == [4]
