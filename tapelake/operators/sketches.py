"""Approximate aggregations using sketches whose size is independent of the number of trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.numbers import is_finite
from tapelake.functions.times import DAY, DateRange, day_of, period_number
from tapelake.operators.hot_keys import join_lookup
from tapelake.operators.traders import drop_null_users

# 2**14 registers: at most 16 KB per day, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error is at most 1/10,000 of the group size.
_QUANTILE_ACCURACY = 10_000


def daily_user_sketches(trades: DataFrame) -> DataFrame:
    """Return the daily trade count and a HyperLogLog ``sketch`` of users, excluding null users."""
    return (
        drop_null_users(trades)
        .groupBy(day_of("event_ts"))
        .agg(
            F.count("*").alias("tx_count"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_users(sketches: DataFrame, dates: DateRange) -> DataFrame:
    """Return one row with the estimated number of distinct ``users`` in the date range."""
    in_range = sketches.filter(dates.covers("day_ts"))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct users for each day.

    The window runs only over the daily sketches, which have one bounded-size row per day.
    """
    day_window = Window.orderBy(period_number(F.col("day_ts"), DAY))
    frame_starts = {"users_7d": -6, "users_total": Window.unboundedPreceding}
    window_estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_window.rangeBetween(start, 0))
        )
        for name, start in frame_starts.items()
    }
    daily_estimate = {"users_1d": F.hll_sketch_estimate("sketch")}
    return sketches.withColumns(daily_estimate | window_estimates).drop("sketch")


def estimate_notional_quantiles(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 notional per country using mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "notional", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    valid_trades = trades.filter(is_finite("notional"))
    enriched_trades = join_lookup(
        valid_trades, users, ["user_id"], spread_by=["notional", "event_ts"]
    )
    return enriched_trades.groupBy("country_code").agg(
        F.count("*").alias("tx_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_heavy_hitters(trades: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users with at least ``min_share`` of all trades, without keeping a count per user.

    A frequent-items summary (Karp, Shenker and Papadimitriou, 2003) yields at most
    ``2 / min_share`` candidates with no false negatives. A second pass counts only those
    candidates, so the counts are exact.
    """
    user_ids = drop_null_users(trades).select("user_id")
    frequent_items = user_ids.stat.freqItems(["user_id"], min_share / 2)
    candidates = frequent_items.select(
        F.explode("user_id_freqItems").alias("candidate")
    )
    joined = user_ids.join(
        F.broadcast(candidates), F.col("user_id") == F.col("candidate"), "left"
    )
    counts = checkpointed(
        joined.groupBy(F.col("candidate").alias("user_id")).agg(
            F.count("*").alias("est_tx_count")
        )
    )
    total = counts.agg(F.sum("est_tx_count")).scalar()
    candidate_counts = drop_null_users(counts).withColumn("total_count", total)
    return candidate_counts.filter(
        F.col("est_tx_count") / F.col("total_count") >= min_share
    )
