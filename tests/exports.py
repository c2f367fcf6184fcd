"""Generate storefront datasets for tests. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from millrace.functions.envelope import LOG_SCHEMA, MESSAGE_SCHEMA, event_schema
from millrace.functions.epoch import EPOCH, epoch_millis
from millrace.plans.schema import SourceTable
from millrace.storefront import EXPORT_LSN, STOREFRONT
from tests.support import make_arrow_table

_IDS = [*range(2, 40), -5, 0, 2**40, 2**53 + 1]
_TEXTS = [
    "Ann",
    " ann ",
    "ANN",
    "",
    " ",
    "Zoë",
    "Zoe\u0308",
    "ZOË",
    'say "hi"\n',
    "🙂",
    "\uff21",
    "12",
    "1.5|",
    "|a",
]
_STATUSES = [
    "pending",
    "shipped",
    "cancelled",
    "paid",
    "paid",
    "failed",
    "Paid",
    " pending",
    "",
]
_MONEY_VALUES = [
    Decimal(text)
    for text in ("0.00", "0.05", "37.50", "-4.20", "9999.99", "10000.00", "-100000.00")
]
_MONEY_VALUES += [Decimal("99999.99"), Decimal("99999999.99")]
# Day boundaries, pre-epoch timestamps, and a time in the daylight saving gap of the test session's time zone.
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 16),
    datetime(2025, 3, 24, 23, 59, 59, 999999),
    datetime(2025, 3, 25),
    datetime(2099, 12, 31),
]
_BASE_TIMESTAMPS_MS = [
    epoch_millis(datetime(2025, *day))
    for day in ((3, 10), (3, 15), (3, 20), (3, 20, 18), (4, 1), (4, 2))
]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"op":"c"}]',
    "{}",
    "not json",
    '{"op":"c","after":{"id":1}',
    '{"op":"c","after":{"id":1}} trailing',
    '{"op":"c","after":{"id":1}}{"op":"d"}',
    "{'op':'c','after':{'id':1}}",
    '{"op":"c","after":{"id":01}}',
    '{"after":{"id":tru,"total":1},"op":"c"}',
    '{"OP":"c","after":{"ID":1}}',
    '{"op":"C","after":{"id":1}}',
    '{"op":"c","after":{}}',
    '{"op":"c","after":{"id":1}},null]}',
    '{"op":"c","after":{"id":1}},null],"x":[1',
    '{"op":"c","after":{"id":3,"total":"12,50","price":"1.5","status":{"a":1},"name":5,"email":[1]}}',
    '{"op":"c","after":[1]}',
    '{"op":"u","after":"text","before":{"id":4},"source":7,"ts_ms":"soon"}',
    '{"op":"\\u0063","after":{"\\u0069d":2,"total":"n/a","price":"n/a","stock_quantity":"many","created_at":null}}',
    '{"op":"c","after":{"id":"7","total":123456789.12,"stock_quantity":3000000000,"gift":"yes","created_at":1.5}}',
    '{"op":"c","after":{"id":{"deep":[1]},"weight":0.0710,"volume":5.5E-4,"stops":["a|"],"flag":true,"big":1e2}}',
    ' { "after" : { "weight" : -12.5 , "volume" : 3, "flag": "true", "note": "a \\"1.5\\" b\\\\" } , "op" : "r" } ',
]
_OBJECT_KEYS = [
    "kafka/a.b.orders/partition=0/a.b.orders+0+0000000007.avro",
    "kafka/a.b.orders/partition=12/x+y+5.avro",
    "kafka/a.b.orders/partition=1/+5.avro",
    "kafka/a.b.orders/partition=1234567890/x+5.avro",
    "kafka/a.b.orders/partition=0/x+5.avro\n",
    "kafka/a.b.orders/partition=0/line\nbreak+5.avro",
    "kafka/a.b.orders/partition=0/x+5.avro.tmp",
    "kafka/a.b.orders_old/partition=0/x+5.AVRO",
    "kafka/plain/🙂.avro",
    "kafka/plain/\uff21.avro",
    "kafka/lonely.avro",
    "kafka/dot./x",
    "kafka//x.avro",
    "kafka/",
    "Kafka/a/x.avro",
]
_OBJECT_SCHEMA = (
    StructType()
    .add("object_key", "string")
    .add("size_bytes", "long")
    .add("modified_at", "timestamp_ntz")
)


def write_export(output_dir: Path, seed: int | None) -> Path:
    """Write a small dataset with nulls, ties, duplicates and hot keys, or empty tables if ``seed`` is None."""
    rng = random.Random(seed)

    def write_table(
        name: str,
        rows: Iterator[dict],
        schema: StructType,
        add_duplicates: bool = False,
    ) -> None:
        records = [] if seed is None else list(rows)
        if records and add_duplicates:
            records += rng.choices(records, k=len(records) // 10) + [
                rng.choice(records)
            ] * rng.choice([3, 120])
            rng.shuffle(records)
        pq.write_table(
            make_arrow_table(records, schema), output_dir / f"{name}.parquet"
        )

    for table in STOREFRONT.tables:
        write_table(
            f"shop_{table.name}", _generate_source_rows(rng, table), table.columns
        )
        write_table(
            f"raw_{table.name}",
            _events(rng, table, 260),
            event_schema(table.image),
            add_duplicates=True,
        )
    write_table(
        "topic_messages", _generate_messages(rng), MESSAGE_SCHEMA, add_duplicates=True
    )
    objects = (
        {"object_key": key, "size_bytes": n, "modified_at": _TIMESTAMPS[1]}
        for n, key in enumerate(_OBJECT_KEYS)
    )
    write_table("raw_objects", objects, _OBJECT_SCHEMA)
    write_table("wal_lines", _generate_log_lines(rng), LOG_SCHEMA, add_duplicates=True)
    return output_dir


def _value(rng: random.Random, column: str) -> object:
    if column == "id" or column.endswith("_id"):
        return 1 if rng.random() < 1 / 3 else rng.choice(_IDS + [77] * (column != "id"))
    if column.endswith("_at"):
        return rng.choice(_TIMESTAMPS)
    if column.endswith("quantity"):
        return rng.choice([-2, 0, 1, 1, 5, 2**31 - 1])
    if column in ("price", "price_at_purchase", "total", "amount"):
        return rng.choice(_MONEY_VALUES)
    if column == "email" and rng.random() < 0.9:
        return f"{rng.randrange(3000)}@shop.example"
    return rng.choice(_STATUSES if column == "status" else _TEXTS)


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _generate_source_rows(rng: random.Random, table: SourceTable) -> Iterator[dict]:
    for row_id in [1, *rng.sample(_IDS, 35)]:
        row = {name: _value(rng, name) for name in table.columns.names}
        yield {
            name: v if name in table.required else _maybe_null(rng, v)
            for name, v in row.items()
        } | {"id": row_id}


def _generate_row_image(rng: random.Random, table: SourceTable) -> dict:
    row = {name: _maybe_null(rng, _value(rng, name)) for name in table.columns.names}
    return {
        name: (v - EPOCH) // timedelta(microseconds=1) if isinstance(v, datetime) else v
        for name, v in row.items()
    }


def _generate_timestamp_ms(rng: random.Random) -> int:
    return rng.choice([*_BASE_TIMESTAMPS_MS, 0]) + rng.choice(
        [-1, 0, 1, 60_000, 60_001, 3_600_000, 3_600_001]
    )


def _events(
    rng: random.Random, table: SourceTable, count: int, first_offset: int = 0
) -> Iterator[dict]:
    offsets = dict.fromkeys(range(3), first_offset)
    image = _generate_row_image(rng, table)
    for i in range(count):
        partition = rng.choice([0, 0, 1, 2])
        op = rng.choice("cccuuuuddrrCt")
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 5])
        image = image if rng.random() < 0.2 else _generate_row_image(rng, table)
        sequence = rng.choice(
            [
                '["12","13"]',
                '[null,"5"]',
                "[7]",
                "[-7]",
                "[1.5]",
                '["x"]',
                "[]",
                "[3",
                "[3]]",
                "4",
            ]
        )
        source = {
            "name": "storefront",
            "schema": "public",
            "table": rng.choice([table.name, table.name, "orders", "Orders ", "a/b=ü"]),
            "ts_ms": _generate_timestamp_ms(rng),
            "snapshot": "false",
            "sequence": sequence,
            "txid": rng.randrange(2500),
            "lsn": 20 if op == "r" else i // 6 + rng.randrange(4),
        }
        yield {
            "log_partition": partition,
            "log_offset": offsets[partition],
            "before": (
                _maybe_null(rng, _generate_row_image(rng, table))
                if op in "ud"
                else None
            ),
            "after": (
                None if op == "d" and rng.random() < 0.9 else _maybe_null(rng, image)
            ),
            "source": {name: _maybe_null(rng, value) for name, value in source.items()},
            "op": op,
            "ts_ms": _generate_timestamp_ms(rng),
        }


def _generate_messages(rng: random.Random) -> Iterator[dict]:
    extra_fields = [{}, {}, {"channel": "web", "gift": True}, {"loyalty_points": 12}]
    topics = {
        **STOREFRONT.topics,
        "storefront.public.orders_old": STOREFRONT.table("orders"),
    }
    for topic, table in topics.items():
        for i, event in enumerate(_events(rng, table, 80, first_offset=90)):
            position = {
                name: event.pop(name) for name in ("log_partition", "log_offset")
            }
            if event["after"]:
                omitted_field = rng.choice(
                    ["city", "stock_quantity", "created_at", None, None]
                )
                event["after"] = {
                    name: v
                    for name, v in event["after"].items()
                    if name != omitted_field
                }
                event["after"] |= rng.choice(extra_fields)
            payload = json.dumps(event, default=float, ensure_ascii=rng.random() < 0.5)
            base_time = rng.choice(
                [datetime(2025, 4, 10), datetime(2025, 4, 11, 6), datetime(2025, 4, 13)]
            )
            yield {
                "topic": topic,
                **position,
                "broker_time": base_time
                + timedelta(microseconds=rng.choice([-1, 0, 1, i])),
                "msg_key": _maybe_null(rng, json.dumps({"id": _value(rng, "id")})),
                "msg_value": (
                    _EDGE_CASE_PAYLOADS[i]
                    if i < len(_EDGE_CASE_PAYLOADS)
                    else _maybe_null(rng, payload)
                ),
            }


def _generate_log_lines(rng: random.Random) -> Iterator[dict]:
    """Generate WAL lines for interleaved transactions around the export LSN.

    Includes key changes, truncates, malformed lines, and missing or duplicate commits.
    """

    def generate_columns(table: SourceTable) -> list[dict]:
        row = {
            name: rng.choice([*[_value(rng, name)] * 12, None, "7", 7])
            for name in table.columns.names
        }
        return [
            {"name": name, "value": value}
            for name, value in row.items()
            if rng.random() < 0.95
        ]

    for i in range(900):
        table, action = rng.choice(STOREFRONT.tables), (
            "T" if i % 290 == 0 else rng.choice("BIIIUUUUDCCCMi")
        )
        entry = {
            "action": action,
            "schema": rng.choice([*["public"] * 9, "archive"]),
            "table": table.name,
        }
        entry |= {
            "columns": _maybe_null(rng, generate_columns(table)),
            "identity": _maybe_null(rng, generate_columns(table)),
        }
        line = json.dumps(
            entry,
            default=lambda value: (
                float(value) if isinstance(value, Decimal) else str(value)
            ),
        )
        yield {
            "lsn": EXPORT_LSN - 100 + i,
            "txid": i // 6 + rng.randrange(8),
            "committed_at": _maybe_null(rng, _TIMESTAMPS[1]),
            "line": rng.choice([*[line] * 30, line[:-1], "", None]),
        }
