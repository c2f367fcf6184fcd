"""CDC timing metrics: capture lag, late arrivals and hourly volume. Inputs are change events keyed by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.envelope import (
    CHANGE_OPS,
    CREATE,
    UPDATE,
    capture_lag_ms,
    op_counts,
    op_in,
)
from millrace.functions.epoch import (
    HOUR_MS,
    date_from_micros,
    date_from_millis,
    floor_div,
    time_from_millis,
)
from millrace.operators.changes import Events
from millrace.operators.frames import union_tables
from millrace.plans.spec import EVENT_DATE

SLOW_LAG_MS = 60_000
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 95, 99)


def _get_committed_changes(events: Events) -> DataFrame:
    return union_tables(
        events,
        lambda df: df.filter(
            op_in(CHANGE_OPS) & F.col("source.ts_ms").isNotNull()
        ).select(
            "op",
            F.col("source.ts_ms").alias("commit_ms"),
            capture_lag_ms().alias("lag_ms"),
        ),
    )


def compute_lag_quantiles(events: Events) -> DataFrame:
    """Estimate the median and tail percentiles of capture lag per table and commit date."""
    quantiles = F.percentile_approx(
        "lag_ms", [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        _get_committed_changes(events)
        .groupBy(
            "table_name", date_from_millis(F.col("commit_ms")).alias("commit_date")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.max("lag_ms").alias("max_lag_ms"),
            *(
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def change_rates(events: Events, slow_lag_ms: int = SLOW_LAG_MS) -> DataFrame:
    """Aggregate change counts and capture lag per table and commit ``hour`` since the epoch, in batch or streaming."""
    return (
        _get_committed_changes(events)
        .groupBy("table_name", floor_div(F.col("commit_ms"), HOUR_MS).alias("hour"))
        .agg(
            *op_counts(),
            F.count_if(F.col("lag_ms") > slow_lag_ms).alias("slow_count"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def summarize_late_arrivals(events: Events) -> DataFrame:
    """Count inserts and updates by table, business date and days late, with the cumulative share received."""
    created_at = F.col("after.created_at")
    capture_date = date_from_millis(F.col("ts_ms"))
    arrivals = union_tables(
        events,
        lambda df: df.filter(op_in([CREATE, UPDATE]) & created_at.isNotNull()).select(
            date_from_micros(created_at).alias(EVENT_DATE),
            capture_date.alias("capture_date"),
        ),
    )
    grouped = arrivals.groupBy(
        "table_name",
        EVENT_DATE,
        F.datediff("capture_date", EVENT_DATE).alias("days_late"),
    )
    by_date = Window.partitionBy("table_name", EVENT_DATE)
    arrived_share = F.sum("row_count").over(by_date.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(by_date)
    return grouped.agg(F.count("*").alias("row_count")).withColumn(
        "arrived_share", arrived_share
    )


def compute_volume_baseline(events: Events) -> DataFrame:
    """Compute actual and expected change counts per capture hour, and score the residual in units of RMSE.

    The baseline is a least-squares fit of hour-of-day effects, weekday effects and a linear trend.
    Every day has all 24 hours, so the hour effects can be fitted independently, and the trend is the
    regression slope within weekdays. The windows process one row per hour regardless of event volume.
    """
    by_table = Window.partitionBy("table_name")
    by_weekday = Window.partitionBy("table_name", F.pmod("day", F.lit(7)))
    by_hour = Window.partitionBy("table_name", "hour_of_day")
    count = F.col("event_count")
    offset = F.col("days_from_mean")

    levels = _count_hourly_changes(events).withColumns(
        {
            "days_from_mean": F.col("day") - F.avg("day").over(by_weekday),
            "level": F.avg(count).over(by_weekday)
            + F.avg(count).over(by_hour)
            - F.avg(count).over(by_table),
        }
    )
    slope = F.zeroifnull(
        F.try_divide(
            F.sum(offset * count).over(by_table), F.sum(offset * offset).over(by_table)
        )
    )
    fitted = levels.withColumn("expected_count", F.col("level") + slope * offset)
    residual = count - F.col("expected_count")
    return fitted.select(
        "table_name",
        time_from_millis((F.col("day") * 24 + F.col("hour_of_day")) * HOUR_MS).alias(
            "hour_start"
        ),
        count,
        "expected_count",
        (
            residual
            / F.greatest(F.sqrt(F.avg(residual * residual).over(by_table)), F.lit(1.0))
        ).alias("score"),
    )


def _count_hourly_changes(events: Events) -> DataFrame:
    """Count changes per table and hour, zero-filling the missing hours of days that have changes."""
    hour = floor_div(F.col("ts_ms"), HOUR_MS).alias("hour")
    event_hours = union_tables(
        events, lambda df: df.filter(op_in(CHANGE_OPS)).select(hour)
    )
    counts = event_hours.groupBy("table_name", "hour").count().repartition("table_name")
    days = counts.groupBy("table_name", floor_div(F.col("hour"), 24).alias("day")).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.pmod("hour", F.lit(24)), "count"))
        ).alias("counts")
    )
    hours = days.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.withColumn(
        "event_count", F.zeroifnull(F.try_element_at("counts", "hour_of_day"))
    ).drop("counts")
