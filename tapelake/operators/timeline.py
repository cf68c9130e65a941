"""Skew-resistant running totals and trailing windows that avoid sorting a whole key in one task.

A standard window sends all rows of a key to one task, and here a single exchange or user can
account for a third of a table. Each key's rows are therefore sorted only within one-minute buckets.
A single seed row, computed from per-bucket totals, supplies the aggregate from outside the bucket.

Both steps are bounded by time rather than data volume: after pre-aggregating by timestamp, a bucket
has at most one row per microsecond, and a key has one total per minute. The busiest minutes of a
large table are split further into 250 ms sub-buckets. The task count scales with the row count, so
a larger table uses more tasks rather than larger ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tapelake.execution import (
    checkpoint_with_metric,
    fits_single_partition,
    repartition_for_sort,
)
from tapelake.functions.times import MINUTE, interval, period_number
from tapelake.operators.frames import union_by_name

Aggregate = Callable[[Column | str], Column]

BUCKET_WIDTH = MINUTE
_NUM_SUB_BUCKETS = 240
# Up to this many rows, sorting a key in one task is cheaper than splitting it into buckets.
HOT_KEY_THRESHOLD = 1000
_MOST_CROWDED_KEYS = 10_000


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over the rows preceding or following each row.

    ``aggregate`` must give the same result when applied to its own partial results, as ``F.sum``,
    ``F.min`` and ``F.max`` do. ``before`` and ``aggregate_after`` require a unique row ordering.
    """

    aggregate: Aggregate
    value: Column
    looks_ahead: bool = False
    includes_own_row: bool = False

    def ordered(self, names: Sequence[str]) -> list[Column]:
        """Return the sort order that puts the rows in this aggregate's frame first."""
        return [F.desc(name) if self.looks_ahead else F.asc(name) for name in names]


def before(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Aggregate ``value`` over the rows before each row."""
    return WindowAggregate(aggregate, value)


def aggregate_up_to(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Aggregate ``value`` over all rows up to and including the current row and its ties."""
    return WindowAggregate(aggregate, value, includes_own_row=True)


def aggregate_after(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Aggregate ``value`` over the rows after each row."""
    return WindowAggregate(aggregate, value, looks_ahead=True)


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], crowd: int = HOT_KEY_THRESHOLD
) -> Column:
    """Count rows per key and return a predicate matching the hot keys worth bucketing.

    A hot key has more than ``crowd`` rows, and more than ``1 / _MOST_CROWDED_KEYS`` of the rows
    of all keys above that threshold. This bounds the number of hashes in the predicate and ensures
    that no other key exceeds that share of a large table.
    """
    return profile_key_skew(rows, keys, crowd)[0]


def profile_key_skew(
    rows: DataFrame, keys: Sequence[str], crowd: int = HOT_KEY_THRESHOLD
) -> tuple[Column, int]:
    """Return the ``detect_hot_keys`` predicate and the total row count from a single pass."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = rows.groupBy(F.expr(key_hash).alias("key_hash")).count()
    observation = Observation()
    counts = counts.observe(observation, F.sum("count").alias("size"))
    candidates, candidate_row_count = checkpoint_with_metric(
        counts.filter(F.col("count") > crowd), F.sum("count")
    )
    hot_keys = candidates.filter(
        F.col("count") > candidate_row_count // _MOST_CROWDED_KEYS
    ).collect()
    hashes = ", ".join(f"{key.key_hash}L" for key in hot_keys)
    is_hot_key = F.expr(f"{key_hash} IN ({hashes})") if hot_keys else F.lit(False)
    return is_hot_key, observation.get["size"] or 0


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and ordered by ``time`` and ``ties``, with null times first.

    ``sliced`` selects the keys to split into time buckets: all, none, or those matching a predicate
    such as the one from ``detect_hot_keys``. ``size`` is the approximate row count; if omitted,
    large tables are counted. Both affect only speed and memory use, never the result.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    sliced: Column | bool = True
    size: int | None = None

    def scan(self, rows: DataFrame, **window_aggs: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate, which is null where the frame has no values."""
        values = {name: agg.value for name, agg in window_aggs.items()}
        df, partition_keys = (
            rows.withColumns({"_is_own": F.lit(True), **values}),
            self.keys,
        )
        if self.sliced is not False:
            df = self._sliced_and_seeded(df, window_aggs)
            # Spark sorts fastest when the leading column has high cardinality.
            partition_keys = (
                ["_slice", *partition_keys]
                if self.sliced is True
                else [*partition_keys, "_slice"]
            )
        df = repartition_for_sort(df, partition_keys, self._size_of(rows))

        def build_window_expr(name: str, agg: WindowAggregate) -> Column:
            seed_first_order = ["_is_own", *agg.ordered([self.time, *self.ties])]
            window = Window.partitionBy(*partition_keys).orderBy(*seed_first_order)
            frame = window if agg.includes_own_row else _preceding_frame(window)
            return agg.aggregate(name).over(frame)

        results = {
            name: build_window_expr(name, agg) for name, agg in window_aggs.items()
        }
        return (
            df.withColumns(results)
            .filter("_is_own")
            .select(*rows.columns, *window_aggs)
        )

    def trailing(
        self,
        rows: DataFrame,
        span: timedelta,
        include_start: bool,
        **aggregates: Aggregate,
    ) -> DataFrame:
        """Add ``trailing_<column>`` with each column's sum, min or max over the last ``span``.

        Spark's sliding frame recomputes the whole window for every row. Instead, time is split
        into blocks of ``span``, so each window is a suffix of one block plus a prefix of the next
        (van Herk, 1992). To combine the two, a copy of every row is shifted forward by one block.
        Nothing is subtracted, so a huge value causes no rounding error after it leaves the window.
        """
        time = F.col(self.time)
        is_shifted = F.col("_is_echo")
        shuffle_row_count = self._size_of(rows)
        if self.sliced is False:
            # Without bucketing, shifted copies stay in their key's partition and need no extra shuffle.
            rows = repartition_for_sort(rows, self.keys, shuffle_row_count)
            shuffle_row_count = 0
        duplicated = (
            rows.withColumn("_is_echo", F.explode(F.lit([False, True])))
            .withColumn(
                self.time, F.when(is_shifted, time + interval(span)).otherwise(time)
            )
            .withColumn("_block", period_number(time, span))
            .withColumn("_comes_second", is_shifted if include_start else ~is_shifted)
        )
        window_aggs, trailing_columns = {}, {}
        for name, aggregate in aggregates.items():
            prefix_col = f"_block_start_{name}"
            suffix_col = f"_block_end_{name}"
            window_aggs[prefix_col] = aggregate_up_to(
                aggregate, F.when(~is_shifted, F.col(name))
            )
            window_aggs[suffix_col] = aggregate_after(
                aggregate, F.when(is_shifted, F.col(name))
            )
            trailing_columns[f"trailing_{name}"] = _PAIRWISE_COMBINERS[aggregate](
                F.col(prefix_col), F.col(suffix_col)
            )

        block_timeline = replace(
            self,
            keys=[*self.keys, "_block"],
            ties=["_comes_second"],
            size=2 * shuffle_row_count,
        )
        aggregated = block_timeline.scan(duplicated, **window_aggs).filter(~is_shifted)
        return aggregated.withColumns(trailing_columns).select(
            *rows.columns, *trailing_columns
        )

    def _size_of(self, rows: DataFrame) -> int:
        """Return the row count used to size partitions, skipping the count for small tables."""
        if self.size is not None:
            return self.size
        return 0 if fits_single_partition(rows) else rows.count()

    def _sliced_and_seeded(
        self, df: DataFrame, window_aggs: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Assign rows to ``_slice`` buckets and add a seed row to each that aggregates the others."""
        time = F.col(self.time)
        is_bucketed = F.lit(self.sliced)
        bucket_id = F.coalesce(
            period_number(time, BUCKET_WIDTH) * _NUM_SUB_BUCKETS, F.lit(-1)
        )
        if not fits_single_partition(df):
            df = df.withColumn("_slice", bucket_id)
            is_hot_bucket = detect_hot_keys(
                df.filter(is_bucketed), [*self.keys, "_slice"]
            )
            sub_bucket_id = period_number(time, BUCKET_WIDTH / _NUM_SUB_BUCKETS)
            bucket_id = F.coalesce(F.when(is_hot_bucket, sub_bucket_id), bucket_id)
        bucketed_df = df.withColumn("_slice", F.when(is_bucketed, bucket_id))
        bucket_totals = (
            bucketed_df.filter(is_bucketed)
            .groupBy(*self.keys, "_slice")
            .agg(
                *(agg.aggregate(name).alias(name) for name, agg in window_aggs.items())
            )
        )
        key_window = Window.partitionBy(*self.keys)
        seeds = {
            name: agg.aggregate(name).over(
                _preceding_frame(key_window.orderBy(*agg.ordered(["_slice"])))
            )
            for name, agg in window_aggs.items()
        }
        return union_by_name([bucketed_df, bucket_totals.withColumns(seeds)])


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


_PAIRWISE_COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}
