"""Common DataFrame helpers shared by the other operators."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so they are evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the expression, which would parse the
    same JSON once per predicate. Predicates on a generator's output are not pushed down, so the
    new columns are wrapped in a single-row generator.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each row's source name in ``label_col``."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def top_n_rows(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top N."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns per key. Nulls sort lowest, NaN highest.

    Partial aggregation leaves one row per key in each task before the shuffle, so hot keys do not
    cause skew.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("best"))
        .select(*keys, "best.*")
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions)
    )
    return joined.drop(*right_aliases.values())
