"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed, checkpoint_with_metric, checkpoint_lookup
from tapelake.operators.hot_keys import unique_column_name, join_lookup

NO_ID = -(2**63)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows) as df:
        return checkpointed(df)


def reliable_checkpoint_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and compute ``metric``, a count or sum, in the same pass."""
    with _shuffle_cleanup_enabled(rows) as df:
        return checkpoint_with_metric(df, metric)


def reliable_checkpoint_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for a join, broadcasting them if their measured size is small enough."""
    with _shuffle_cleanup_enabled(rows) as df:
        return checkpoint_lookup(df)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return a non-null composite key (``doc``, ``version``) identifying a row's id and text."""
    return {
        "doc": F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)),
        "version": F.xxhash64(text_column),
    }


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing columns with the same names."""
    temp_col = unique_column_name(rows, "result")
    df = rows.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    rows: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    transform: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``results`` to ``rows`` and add the struct fields returned by ``transform``.

    ``transform`` receives the single ``results`` row matching ``join_keys`` as a struct, or null
    if there is none. Joining on a struct avoids name collisions with the columns of ``rows``.
    """
    match_col = unique_column_name(rows, "found")
    lookup = reliable_checkpoint_lookup(results).select(F.struct("*").alias(match_col))
    conditions = [
        F.col(match_col)[field] == value for field, value in join_keys.items()
    ]
    return with_struct_fields(
        rows.join(lookup, conditions, "left"), transform(F.col(match_col))
    ).drop(match_col)


def bounded_sample(rows: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample up to ``size`` distinct rows, overall or for each non-null value of column ``per``.

    Rows are selected by content hash, so the sample does not depend on row order or partitioning.
    Only about twice the requested number of rows is shuffled.
    """
    group_col, hash_col, count_col = (
        unique_column_name(rows, name) for name in ("group", "draw", "distinct")
    )
    hashed = rows.withColumn(hash_col, F.xxhash64(*rows.columns))
    hash_fraction = F.col(hash_col) / 2.0**64 + 0.5
    oversample_size = 2 * size + 32
    if per is None:
        (count,) = hashed.agg(F.approx_count_distinct(hash_col)).first()
        return (
            hashed.filter(hash_fraction * count <= oversample_size)
            .distinct()
            .orderBy(hash_col)
            .limit(size)
            .drop(hash_col)
        )
    hashed = hashed.withColumn(group_col, F.col(per))
    counts = hashed.groupBy(group_col).agg(
        F.approx_count_distinct(hash_col).alias(count_col)
    )
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(hash_col))
    return (
        join_lookup(hashed, counts, [group_col], spread_by=[hash_col])
        .filter(hash_fraction * F.col(count_col) <= oversample_size)
        .distinct()
        .withColumn(hash_col, row_number)
        .filter(F.col(hash_col) <= size)
        .select(*rows.columns)
    )


def with_running_total(
    rows: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[str | Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group of non-null ``per`` keys.

    Rows are range-partitioned. Each partition computes a local running total, offset by the totals
    of the preceding partitions, so a group of any size is distributed across tasks.
    """
    partition_col = unique_column_name(rows, "part")
    offset_col = unique_column_name(rows, "offset")
    partitioned = reliable_checkpoint(
        rows.repartitionByRange(*per, *order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, Window.currentRow)
    offset_window = Window.partitionBy(*per).orderBy(partition_col).rowsBetween(*frame)
    local_window = (
        Window.partitionBy(partition_col, *per).orderBy(*order_by).rowsBetween(*frame)
    )
    offsets = (
        partitioned.groupBy(partition_col, *per)
        .agg(F.sum(value).alias(offset_col))
        .withColumn(
            offset_col, F.sum(offset_col).over(offset_window) - F.col(offset_col)
        )
    )
    return (
        partitioned.join(offsets, [partition_col, *per])
        .withColumn(output_column, F.col(offset_col) + F.sum(value).over(local_window))
        .drop(partition_col, offset_col)
    )


@contextmanager
def _shuffle_cleanup_enabled(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily enable shuffle file cleanup.

    Spark reads the setting when a DataFrame is created, so this yields a new one to execute.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield rows.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
