"""Salted joins for data skewed by hot keys.

Each key's rows are hashed across 64 salts. The salts a key actually uses are aggregated into a
bitmask, and the matching row on the other side is replicated only for those. A rare key therefore
costs no more than in a plain join, while a hot key is spread over 64 tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpoint_lookup_with_broadcast_flag

_NUM_SALTS = 64


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it collides with no column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    spread_by: Sequence[str | Column],
    having: Column | None = None,
) -> DataFrame:
    """Add the group aggregates ``totals`` to each row without shuffling a group to one task.

    The salt is derived from ``spread_by``, whose columns should vary within a group. Rows with a
    null key and groups whose totals fail ``having`` are dropped. ``df`` is scanned twice.
    """
    salted, salt_col = _add_salt(df, spread_by)
    aggregates = [total.alias(name) for name, total in totals.items()]
    groups = salted.groupBy(*keys).agg(_salt_bitmask(salt_col), *aggregates)
    if having is not None:
        groups = groups.filter(having)
    return salted.join(_explode_salts(groups, salt_col), [*keys, salt_col]).drop(
        salt_col
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table with one row per key.

    The lookup table is broadcast if its measured size allows it; otherwise the join is salted.
    """
    lookup, is_broadcast = checkpoint_lookup_with_broadcast_flag(lookup)
    if is_broadcast:
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, salting to split hot keys in ``left``. Its keys are scanned twice."""
    salted, salt_col = _add_salt(left, spread_by)
    matched = salted.groupBy(*keys).agg(_salt_bitmask(salt_col)).join(right, list(keys))
    return salted.join(_explode_salts(matched, salt_col), [*keys, salt_col], how).drop(
        salt_col
    )


def _add_salt(
    df: DataFrame, spread_by: Sequence[str | Column]
) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(df, "salt")
    return (
        df.withColumn(
            salt_col, F.pmod(F.xxhash64(*spread_by), F.lit(_NUM_SALTS)).cast("int")
        ),
        salt_col,
    )


def _salt_bitmask(salt_col: str) -> Column:
    return F.expr(f"bit_or(shiftleft(1L, {salt_col}))").alias(salt_col)


def _explode_salts(groups: DataFrame, salt_col: str) -> DataFrame:
    used_salts = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), bit -> bit_get({salt_col}, bit) = 1)"
    )
    return groups.withColumn(salt_col, F.explode_outer(used_salts))
