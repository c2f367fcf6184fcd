"""Materialized views maintained incrementally from change streams.

Micro-batch n reads the state as it was before version n and writes version n, so retries are
idempotent. Results are recomputed and written only for the keys in the batch. Late events are never
dropped. See :func:`millrace.streaming.runner.start` for ``every``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.envelope import CREATE, DELETE, LOG_ORDER, UPDATE, op_in
from millrace.functions.epoch import HOUR_MS, time_from_millis
from millrace.functions.money import line_amount, money_or_zero
from millrace.monitor.timing import change_rates
from millrace.operators.changes import Events, row_changes
from millrace.operators.joins import join_lookup
from millrace.operators.latest import last_per_key
from millrace.shape.current import Replica
from millrace.shop.orders import PAID
from millrace.sources.versions import VersionedState
from millrace.streaming.runner import start

PAYMENT_DEADLINE_MS = HOUR_MS


def replicate(
    events: DataFrame, replica: Replica, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of ``events`` into ``replica``."""
    return start(
        events.sparkSession,
        events.writeStream.foreachBatch(replica.merge),
        checkpoint,
        every,
    )


class ChangeRates:
    """Hourly change counts and capture lag for each table, stored under ``folder``."""

    _SCHEMA = (
        "table_name string, hour bigint, create_count bigint, update_count bigint, delete_count bigint, "
        "slow_count bigint, max_lag_ms bigint, version bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._checkpoint = f"{folder}/progress"
        self._rates = VersionedState(
            spark,
            f"{folder}/rates",
            self._SCHEMA,
            "hour",
            _newest("table_name", "hour"),
        )

    def start(self, events: Events, every: str | None = None) -> StreamingQuery:
        """Start consuming the streams in ``events``, which are keyed by table name."""
        writer = (
            change_rates(events)
            .writeStream.outputMode("update")
            .foreachBatch(partial(_overwrite, self._rates))
        )
        return start(self._spark, writer, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the hourly metrics so far, including the current partial hour."""
        rates = (
            self._rates.read()
            .drop("version")
            .withColumn("hour", time_from_millis(F.col("hour") * HOUR_MS))
        )
        return rates.withColumnRenamed("hour", "hour_start")


class OrderTotals:
    """Current line count and total amount for each order, stored under ``folder``."""

    _LINES = "id bigint, lsn bigint, log_partition int, log_offset bigint, order_id bigint, amount decimal(21,2)"
    _TOTALS = "order_id bigint, line_count bigint, total decimal(38,2)"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._checkpoint = f"{folder}/progress"
        self._lines = VersionedState(
            spark, f"{folder}/lines", self._LINES, "id", self._current
        )
        self._totals = VersionedState(
            spark, f"{folder}/totals", self._TOTALS, "order_id", self._sum
        )

    def start(self, line_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream of order line events. Deleted lines are stored with a null ``order_id``."""
        lines = row_changes(
            line_events, ["order_id", "quantity", "price_at_purchase"]
        ).select(
            "id",
            *LOG_ORDER,
            F.when(F.col("op") != DELETE, F.col("order_id")).alias("order_id"),
            line_amount().alias("amount"),
        )
        return start(
            self._spark,
            lines.writeStream.foreachBatch(self._update),
            self._checkpoint,
            every,
        )

    def read(self) -> DataFrame:
        """Return the totals for orders that have at least one line."""
        return self._totals.read().filter(F.col("line_count") > 0)

    def _update(self, batch_df: DataFrame, version: int) -> None:
        changed_lines = self._lines.append(batch_df, version)
        old_lines = self._lines.read(before=version, keys=changed_lines)
        new_lines = self._current(old_lines.unionByName(changed_lines))
        # Retract the old versions of the changed lines and add the new ones to get the net delta.
        self._totals.append(
            self._signed(new_lines, 1).unionByName(self._signed(old_lines, -1)), version
        )

    @staticmethod
    def _current(lines: DataFrame) -> DataFrame:
        return last_per_key(
            lines, ["id"], LOG_ORDER, [*LOG_ORDER, "order_id", "amount"]
        )

    @staticmethod
    def _signed(lines: DataFrame, sign: int) -> DataFrame:
        active_lines = lines.filter(F.col("order_id").isNotNull())
        return active_lines.select(
            "order_id",
            F.lit(sign).alias("line_count"),
            (F.col("amount") * sign).alias("total"),
        )

    @staticmethod
    def _sum(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("order_id").agg(
            F.sum("line_count").alias("line_count"),
            money_or_zero(F.sum("total")).alias("total"),
        )


class PaymentMatches:
    """Tracks whether each new order was paid within ``deadline_ms``, storing the results under ``folder``.

    Either side may arrive first or very late, which a watermarked stream-stream join would not tolerate. Instead,
    distinct order and payment events are stored by order ID, and matches are recomputed for the orders in each batch.
    """

    _SIGHTINGS = (
        "order_id bigint, is_payment boolean, payment_id bigint, commit_ms bigint"
    )
    _MATCHES = "order_id long, placed_ms long, paid_ms long, payment_count long, overdue boolean, version long"

    def __init__(
        self, spark: SparkSession, folder: str, deadline_ms: int = PAYMENT_DEADLINE_MS
    ) -> None:
        self._spark = spark
        self._checkpoint = f"{folder}/progress"
        self._deadline_ms = deadline_ms
        self._sightings = VersionedState(
            spark,
            f"{folder}/sightings",
            self._SIGHTINGS,
            "order_id",
            lambda rows: rows.distinct(),
        )
        self._matches = VersionedState(
            spark, f"{folder}/matches", self._MATCHES, "order_id", _newest("order_id")
        )

    def start(
        self,
        order_events: DataFrame,
        payment_events: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the order and payment streams."""

        def normalize_events(
            events: DataFrame, order_id_col: str, is_payment: bool
        ) -> DataFrame:
            return events.select(
                F.col(order_id_col).alias("order_id"),
                F.lit(is_payment).alias("is_payment"),
                F.when(F.lit(is_payment), F.col("after.id")).alias("payment_id"),
                F.col("source.ts_ms").alias("commit_ms"),
            ).dropna(subset=["order_id", "commit_ms"])

        placed_df = order_events.filter(F.col("op") == CREATE)
        paid_df = payment_events.filter(
            op_in([CREATE, UPDATE]) & (F.col("after.status") == PAID)
        )
        combined_df = normalize_events(placed_df, "after.id", False).unionByName(
            normalize_events(paid_df, "after.order_id", True)
        )
        return start(
            self._spark,
            combined_df.writeStream.foreachBatch(self._update),
            self._checkpoint,
            every,
        )

    def read(self) -> DataFrame:
        """Return all orders seen so far. Unpaid orders are marked overdue even if their deadline has not passed."""
        return self._matches.read().drop("version")

    def _update(self, batch_df: DataFrame, version: int) -> None:
        batch_events = self._sightings.append(batch_df, version)
        _overwrite(
            self._matches, self._match(self._sightings.read(keys=batch_events)), version
        )

    def _match(self, events: DataFrame) -> DataFrame:
        orders = (
            events.filter(~F.col("is_payment"))
            .groupBy("order_id")
            .agg(F.min("commit_ms").alias("placed_ms"))
        )
        is_on_time = F.col("is_payment") & (
            F.col("commit_ms") - F.col("placed_ms")
        ).between(0, self._deadline_ms)
        return (
            join_lookup(events, orders, "order_id", "inner")
            .groupBy("order_id", "placed_ms")
            .agg(
                F.min(F.when(is_on_time, F.col("commit_ms"))).alias("paid_ms"),
                F.count_distinct(F.when(is_on_time, F.col("payment_id"))).alias(
                    "payment_count"
                ),
            )
            .withColumn("overdue", F.col("paid_ms").isNull())
        )


def _overwrite(state: VersionedState, rows: DataFrame, version: int) -> None:
    """Upsert ``rows`` into a ``state`` that uses :func:`_newest` to keep the latest version of each key."""
    state.append(rows.withColumn("version", F.lit(version)), version)


def _newest(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: last_per_key(
        rows,
        key_cols,
        ["version"],
        [name for name in rows.columns if name not in key_cols],
    )
