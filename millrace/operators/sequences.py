"""Ordered per-key window calculations that handle data skew.

A window partitioned by key sorts all rows of a key in one task. A :class:`SegmentedWindow` samples the data,
range-partitions each skewed key into segments and runs the window per segment. Each segment is
also aggregated to one summary row, which is used to carry state across segment boundaries.
Sampling only determines the boundaries; results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Limits the number of boundaries in a query plan, the sample size and the broadcast summaries.
MAX_SEGMENTS = 8192
MIN_SEGMENT_ROWS = 200
SAMPLES_PER_SEGMENT = 16
# Segments are hash-partitioned across tasks, so many small segments are needed to balance the load.
_SEGMENTS_PER_TASK = 16
# Keys that span at most this many segments are not split.
_UNCUT_SEGMENTS = 4
_SIGN_BIT = -(2**63)


@dataclass(frozen=True)
class SegmentedScan:
    """A window calculation that can be computed per segment and then merged.

    Attributes:
        within: Computes the partial result within one segment.
        summary: The aggregate that summarizes a segment. It must be insensitive to duplicates.
        across: Computes the value carried over from the summaries of the key's other segments.
        combine: Merges ``within`` and ``across`` into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SegmentedWindow:
    """A window partitioned by ``key`` and ordered by the integer columns ``order``, nulls first.

    Rows with the same ``key`` and ``order`` are treated as duplicates and count once. An empty ``key`` orders
    the whole table. Sorting is fastest with the highest-cardinality key column first.

    Attributes:
        key: The columns to partition by.
        order: The columns to order by.
        cut_keys: The hashes of the skewed keys that are split into segments.
        cuts: The segment start boundaries, encoded as sortable strings.
        has_hot_copies: Whether the duplicates of a single row would exceed the target segment size.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    cut_keys: frozenset[int]
    cuts: tuple[str, ...]
    has_hot_copies: bool

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        segments: int | None = None,
    ) -> SegmentedWindow:
        """Choose boundaries from a bounded sample of ``rows``, which may be a cheaper proxy for the real input."""
        return cls.fit_each(rows, [(key, order)], segments)[0]

    @classmethod
    def fit_each(
        cls,
        rows: DataFrame,
        orders: Sequence[tuple[Sequence[str], Sequence[str]]],
        segments: int | None = None,
    ) -> list[SegmentedWindow]:
        """Like :meth:`fit`, but for several (key, order) pairs that share one count and one sample."""
        row_count = rows.count()
        segments = min(
            segments or _default_segment_count(rows.sparkSession, row_count),
            MAX_SEGMENTS,
        )
        sample = []
        if segments > _UNCUT_SEGMENTS:
            sample_columns = dict.fromkeys(
                name for key, order in orders for name in (*key, *order)
            )
            fraction = min(1.0, segments * SAMPLES_PER_SEGMENT / max(row_count, 1))
            exprs = (
                F.struct(_place(_key_hash(key), order).alias("place"), _key_hash(key))
                for key, order in orders
            )
            sample = (
                rows.select(*sample_columns)
                .sample(fraction=fraction, seed=0)
                .select(*exprs)
                .collect()
            )
        return [
            cls._cut(*pair, sorted(row[index] for row in sample))
            for index, pair in enumerate(orders)
        ]

    @classmethod
    def _cut(
        cls, key: Sequence[str], order: Sequence[str], sample: Sequence[Row]
    ) -> SegmentedWindow:
        skew_threshold = _UNCUT_SEGMENTS * SAMPLES_PER_SEGMENT
        key_counts = Counter(row.key_hash for row in sample)
        skewed_keys = frozenset(
            key_hash for key_hash, count in key_counts.items() if count > skew_threshold
        )
        boundaries = dict.fromkeys(
            row.place
            for row in sample[::SAMPLES_PER_SEGMENT]
            if row.key_hash in skewed_keys
        )
        has_duplicate_skew = (
            max(Counter(sample).values(), default=0) > SAMPLES_PER_SEGMENT
        )
        return cls(
            tuple(key), tuple(order), skewed_keys, tuple(boundaries), has_duplicate_skew
        )

    def aligned(self, rows: DataFrame, batch_size: int) -> SegmentedWindow:
        """Align the boundaries so that each segment except a key's last has a multiple of ``batch_size`` rows."""
        if not self.cuts:
            return self
        numbered = self.scan(
            rows.filter(self._is_cut()).select(*self.key, *self.order),
            _number=self.running_count(),
        )
        batch_starts = numbered.filter((F.col("_number") - 1) % batch_size == 0)
        boundaries = batch_starts.groupBy(*self.key, self.segment_column).agg(
            F.min(self._place()).alias("place")
        )
        return replace(
            self, cuts=tuple(sorted(row.place for row in boundaries.collect()))
        )

    @property
    def segment_column(self) -> str:
        """The name of the segment number column added by :meth:`scan`."""
        return "_".join(("_segment", *self.key, *self.order))

    def previous(self, value: Column) -> SegmentedScan:
        """Build a scan for the last non-null ``value`` before each row. Wrap values in a struct to preserve nulls."""
        return SegmentedScan(
            within=lambda window: F.last(value, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            summary=F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            across=lambda summary, window: F.last(summary, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            combine=F.coalesce,
        )

    def following(self, *columns: str) -> SegmentedScan:
        """Build a scan for the next row's ``columns`` as a struct, which is null for a key's last row."""
        value = F.struct(*columns)
        return SegmentedScan(
            within=F.lead(value).over,
            summary=F.min_by(value, F.struct(*self.order)),
            across=lambda summary, window: F.lead(summary).over(window),
            combine=F.coalesce,
        )

    def highest_before(self, value: Column) -> SegmentedScan:
        """Build a scan for the maximum ``value`` over the preceding rows."""
        return SegmentedScan(
            within=lambda window: F.max(value).over(_preceding_rows_frame(window)),
            summary=F.max(value),
            across=lambda summary, window: F.max(summary).over(
                _preceding_rows_frame(window)
            ),
            combine=F.greatest,
        )

    def running_count(self, condition: Column | None = None) -> SegmentedScan:
        """Build a scan for the inclusive running count of rows matching ``condition`` (the row number if omitted)."""
        predicate = F.lit(True) if condition is None else condition
        return SegmentedScan(
            within=lambda window: F.count_if(predicate).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=F.count_distinct(F.when(predicate, F.struct(*self.order))),
            across=lambda summary, window: F.sum(summary).over(
                _preceding_rows_frame(window)
            ),
            combine=lambda local_count, preceding_count: local_count
            + F.zeroifnull(preceding_count),
        )

    def scan(self, rows: DataFrame, **scans: SegmentedScan) -> DataFrame:
        """Deduplicate ``rows`` and add one column for each of ``scans``, with one shuffle.

        The result retains the segment column, so scanning it again requires no shuffle.
        """
        group_keys = (*self.key, self.segment_column)
        window = Window.partitionBy(*group_keys).orderBy(*self.order)
        deduplicated = rows
        if self.segment_column not in rows.columns:
            # Duplicates of a row always share a segment, so drop them before the shuffle if they would cause skew.
            rows = self._with_segment(
                rows.dropDuplicates([*self.key, *self.order])
                if self.has_hot_copies
                else rows
            )
            is_duplicate = F.row_number().over(window) > F.rank().over(window)
            deduplicated = (
                rows.withColumn("_is_copy", is_duplicate)
                .filter(~F.col("_is_copy"))
                .drop("_is_copy")
            )
        result = deduplicated.select(
            "*", *(scan.within(window).alias(name) for name, scan in scans.items())
        )
        if not self.cuts or not scans:
            return result

        # There is one row per segment of a skewed key, so at most about 2 * MAX_SEGMENTS rows are broadcast.
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in group_keys
        ]
        return result.join(
            F.broadcast(self._carried(rows, scans)), join_condition, "left"
        ).select(
            *rows.columns,
            *(
                scan.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )

    def _carried(
        self, rows: DataFrame, scans: Mapping[str, SegmentedScan]
    ) -> DataFrame:
        """Compute the values carried into each segment of a skewed key from that key's other segments."""
        group_keys = (*self.key, self.segment_column)
        summaries = rows.filter(self._is_cut()).groupBy(*group_keys)
        summaries = summaries.agg(
            *(scan.summary.alias(name) for name, scan in scans.items())
        )
        summary_window = Window.partitionBy(*self.key).orderBy(self.segment_column)
        return summaries.select(
            *(F.col(name).alias(f"_carried_{name}") for name in group_keys),
            *(
                scan.across(F.col(name), summary_window).alias(f"_carried_{name}")
                for name, scan in scans.items()
            ),
        )

    def _with_segment(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment number: the count of boundaries at or before the row.

        Uses a binary search whose query plan does not grow with the number of boundaries.
        """
        if not self.cuts:
            return rows.withColumn(self.segment_column, F.lit(0))
        boundaries = F.split(F.lit(",".join(self.cuts)), ",")
        steps = F.lit(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance_index(index: Column, step: Column) -> Column:
            return index + F.when(
                F.try_element_at(boundaries, index + step) <= F.col("_place"), step
            ).otherwise(0)

        segment = F.when(
            F.col("_place").isNotNull(), F.aggregate(steps, F.lit(0), advance_index)
        ).otherwise(0)
        with_sort_key = rows.withColumn("_place", F.when(self._is_cut(), self._place()))
        return with_sort_key.withColumn(self.segment_column, segment).drop("_place")

    def _place(self) -> Column:
        return _place(_key_hash(self.key), self.order)

    def _is_cut(self) -> Column:
        return _key_hash(self.key).isin(sorted(self.cut_keys))


def _key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *key).alias("key_hash")


def _place(key_hash: Column, order: Sequence[str]) -> Column:
    """Encode the key hash and order columns as a string sort key, which compares much faster than a struct."""
    unsigned = (
        column.cast("bigint").bitwiseXOR(_SIGN_BIT)
        for column in (key_hash, *map(F.col, order))
    )
    hex_columns = (
        F.coalesce(F.hex(column), F.lit("")).cast("binary") for column in unsigned
    )
    return F.concat(*(F.lpad(column, 16, F.lit(b" ")) for column in hex_columns)).cast(
        "string"
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _default_segment_count(spark: SparkSession, row_count: int) -> int:
    task_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(task_count * _SEGMENTS_PER_TASK, row_count // MIN_SEGMENT_ROWS)
