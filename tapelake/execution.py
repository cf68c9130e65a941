"""Helpers for checkpointing, caching, partitioning, broadcast sizing and concurrent actions."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tapelake.session import get_shared_folder

Result = TypeVar("Result")

_BYTES_PER_FIELD = 8
# Range of compressed bytes per task within which repartitioning text input is worthwhile.
_LEAST_TASK_BYTES = 128 * 2**10
_AMPLE_TASK_BYTES = 8 * 2**20
# Chained windows each buffer a sorted copy of a task's rows, up to 1 KB per row in total.
_SORTED_ROWS_PER_TASK = 2**18


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and compute ``metric`` (a count or sum) in the same pass."""
    observation = Observation()
    checkpoint_df = checkpointed(rows.observe(observation, metric.alias("total")))
    return checkpoint_df, observation.get["total"] or 0


@contextmanager
def cached(rows: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    ``fill`` materializes the cache eagerly so that concurrent actions do not each compute it.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across cores if the input is too small for its scan to use them all.

    Spark splits a scan by size on disk, and JSON compresses so well that a few megabytes can take
    many seconds to parse. Large inputs and streams are returned unchanged, without a shuffle.
    """
    if rows.isStreaming:
        return rows
    size_bytes = _estimate_plan_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size_bytes // _LEAST_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < cores * _AMPLE_TASK_BYTES
        else rows
    )


def repartition_for_sort(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` so each partition is small enough to sort.

    Adaptive execution coalesces window partitions but never splits them, so partition size would
    grow with the table. Inputs that fit the session's default partitioning are returned unchanged.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(row_count / _SORTED_ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(cores, spark._jconf.numShufflePartitions()):
        return rows
    return rows.repartition(cores * math.ceil(num_tasks / cores), *keys)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    return _estimate_plan_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def fits_single_partition(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the advisory partition size."""
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return _estimate_plan_bytes(rows) <= java_utils.byteStringAsBytes(advisory_size)


def checkpoint_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for a join, with a broadcast hint if their measured size allows it.

    Spark cannot predict how small an aggregate will be, and would shuffle the large side of the
    join before finding out. It must also not broadcast a large table that it has underestimated.
    """
    return checkpoint_lookup_with_broadcast_flag(rows)[0]


def checkpoint_lookup_with_broadcast_flag(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the ``checkpoint_lookup`` result and whether it is small enough to broadcast."""
    checkpoint_df, size_bytes = checkpoint_with_metric(
        rows, F.sum(_estimate_value_bytes(F.struct("*"), rows.schema))
    )
    can_broadcast = size_bytes <= _broadcast_threshold(rows.sparkSession)
    return checkpoint_df.hint("broadcast" if can_broadcast else "merge"), can_broadcast


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` fixed-width rows fit, and a merge join otherwise."""
    size_bytes = row_count * _BYTES_PER_FIELD * (len(rows.columns) + 1)
    return rows.hint(
        "broadcast"
        if size_bytes <= _broadcast_threshold(rows.sparkSession)
        else "merge"
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently and return their results keyed by name."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of ``value`` within a row, in bytes."""
    field_bytes = F.lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            field_bytes,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            field_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, field_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(field_bytes + F.octet_length(value), field_bytes)
    return field_bytes


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
