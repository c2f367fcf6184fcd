"""Reconstruct source transactions from per-table CDC topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelope import CHANGE_OPS, op_counts, op_in, row_id
from millrace.operators.changes import Events
from millrace.operators.components import group_linked_nodes
from millrace.operators.frames import union_tables


def _get_transaction_events(events: Events) -> DataFrame:
    return union_tables(
        events,
        lambda rows: rows.filter(
            op_in(CHANGE_OPS) & F.col("source.txid").isNotNull()
        ).select(
            "source.txid",
            row_id().alias("id"),
            "source.lsn",
            "op",
            F.col("source.ts_ms").alias("commit_ms"),
        ),
    )


def summarize_transactions(events: Events) -> DataFrame:
    """Return each transaction's operation counts, tables, LSN range and commit time, after deduplicating changes."""
    changes = _get_transaction_events(events).groupBy(
        "txid", "table_name", "id", "lsn", "op"
    )
    affected_tables = (
        F.when(F.bool_or(F.col("table_name") == name), name) for name in sorted(events)
    )
    return (
        changes.agg(F.max("commit_ms").alias("commit_ms"))
        .groupBy("txid")
        .agg(
            *op_counts(),
            F.concat_ws(",", *affected_tables).alias("table_names"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("commit_ms").alias("commit_ms"),
        )
    )


def find_replay_groups(events: Events) -> DataFrame:
    """Group transactions so that no two groups modify the same row and the groups can be replayed in parallel."""
    modified_rows = _get_transaction_events(events).select(
        F.col("txid").alias("node"), "id", "table_name"
    )
    return group_linked_nodes(modified_rows).withColumnRenamed("node", "txid")
