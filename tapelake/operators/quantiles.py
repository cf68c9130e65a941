"""Exact medians and percentiles of groups that are too large for one task.

Spark's exact ``percentile`` collects all of a group's values in one task. This module instead
builds a histogram per group and locates the bin containing the target rank. If that bin has one
distinct value, it is the result; otherwise only that bin is subdivided in another pass. Prices
are discrete, so one pass is usually enough, and any double converges within a few.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpoint_with_metric, checkpoint_lookup
from tapelake.operators.frames import null_safe_join

RankFunction = Callable[[Column], Column]

_BIN_WIDTH = 1e-5
_REFINEMENT_BINS = 2**14


def percentile_rank(percent: int) -> RankFunction:
    """Return a function that computes the nearest rank, ``ceil(percent * n / 100)``."""
    return lambda count: F.call_function("div", count * percent + 99, F.lit(100))


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, RankFunction],
    bin_width: float = _BIN_WIDTH,
) -> DataFrame:
    """Return ``row_count`` and the value at each rank per key, with one column per rank.

    A rank function maps the group size to a 1-based position in ascending order. Values must be
    finite. ``bin_width`` is the relative width of the initial bins and only affects performance.
    """
    aggregates = [
        F.max(F.when(F.col("target") == name, F.col("low"))).alias(name)
        for name in ranks
    ]
    resolved = _resolve_brackets(rows, keys, value, ranks, bin_width)
    return resolved.groupBy(*keys, "row_count").agg(*aggregates)


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``row_count`` and ``median`` per key, averaging the middle two for even counts."""
    ranks = {
        "lower": percentile_rank(50),
        "upper": lambda count: F.shiftright(count, 1) + 1,
    }
    median = (F.col("lower") / 2 + F.col("upper") / 2).alias("median")
    return values_at_ranks(rows, keys, value, ranks).select(*keys, "row_count", median)


def lower_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``row_count`` and the lower ``median`` per key, which is always an observed value."""
    resolved = _resolve_brackets(
        rows, keys, value, {"lower": percentile_rank(50)}, _BIN_WIDTH
    )
    return resolved.select(*keys, "row_count", F.col("low").alias("median"))


def _resolve_brackets(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, RankFunction],
    bin_width: float,
) -> DataFrame:
    """Refine the bracket for each key and ``target`` rank until ``low`` equals ``high``."""
    values = rows.select(*keys, F.col(value).alias("value"))
    is_unresolved = F.col("low") < F.col("high")
    brackets = _initial_brackets(values, keys, ranks, bin_width)
    while True:
        brackets, unresolved_count = checkpoint_with_metric(
            brackets, F.count_if(is_unresolved)
        )
        if not unresolved_count:
            return brackets
        refined = _refine_brackets(
            values, keys, checkpoint_lookup(brackets.filter(is_unresolved))
        )
        brackets = brackets.filter(~is_unresolved).unionByName(refined)


def _initial_brackets(
    values: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, RankFunction],
    bin_width: float,
) -> DataFrame:
    log_bin = F.floor(F.log(F.abs("value")) / bin_width)
    bins = _build_histogram(values, keys, F.signum("value"), log_bin)
    targets = [
        F.struct(F.lit(name).alias("target"), rank_func(F.col("total")).alias("rank"))
        for name, rank_func in ranks.items()
    ]
    per_target = bins.select(
        "*", F.col("total").alias("row_count"), F.inline(F.array(*targets))
    )
    return _select_rank_bins(per_target, keys)


def _refine_brackets(
    values: DataFrame, keys: Sequence[str], brackets: DataFrame
) -> DataFrame:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    candidates = null_safe_join(values, brackets, keys).filter(value.between(low, high))
    bin_index = F.floor((value - low) / (high - low) * _REFINEMENT_BINS)
    bins = _build_histogram(
        candidates, [*keys, "row_count", "target", "rank"], bin_index
    )
    return _select_rank_bins(bins, keys)


def _build_histogram(
    values: DataFrame, group_keys: Sequence[str], *bin_keys: Column
) -> DataFrame:
    """Compute each bin's ``size``, range, count of values ``below`` it and group ``total``."""
    bins = values.groupBy(*group_keys, *bin_keys).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy(*group_keys).orderBy("low")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "below": F.sum("size").over(running_window) - F.col("size"),
            "total": F.sum("size").over(full_window),
        }
    )


def _select_rank_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bin containing each target ``rank`` and make the rank relative to that bin."""
    rank_in_bin = F.col("rank") - F.col("below")
    return bins.filter(rank_in_bin.between(1, F.col("size"))).select(
        *keys, "row_count", "target", rank_in_bin.alias("rank"), "low", "high"
    )
