"""Daily mean prices with iterative sigma clipping to remove outliers.

Trades are pre-aggregated to a count per day and price, which every pass reuses. A day's retained
prices always form an interval, so each pass only broadcasts one row per day to the next.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed, checkpoint_with_metric, broadcast_if_small
from tapelake.functions.numbers import is_finite
from tapelake.functions.times import day_of

# Tolerance that prevents floating-point error from flagging identical prices as outliers.
_EPSILON = 1e-9
# Scale factor that lets the largest doubles be squared and summed without overflow.
_OVERFLOW_SCALE = 2.0**-600


def daily_clipped_means(
    trades: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute raw and clipped daily mean prices and the number of passes that removed outliers."""

    def is_outlier(col_name: str) -> Column:
        return (
            F.abs(F.col(col_name) - F.col("robust_price"))
            > sigmas * F.col("deviation") + _EPSILON
        )

    has_outliers = is_outlier("low") | is_outlier("high")
    is_inlier = F.col("price").between(F.col("low"), F.col("high")) & ~is_outlier(
        "price"
    )
    aggregates = _clipping_aggregates()

    prices = trades.filter(is_finite("price")).select(day_of("event_ts"), "price")
    price_counts = checkpointed(prices.groupBy("day_ts", "price").count())
    state, unconverged_count = checkpoint_with_metric(
        _initial_clipping_state(prices), F.count_if(has_outliers)
    )
    day_count = state.count()
    for _ in range(max_passes):
        if not unconverged_count:
            break
        updated_state = state.withColumn(
            "rounds", F.col("rounds") + has_outliers.cast("int")
        )
        inliers = price_counts.join(
            broadcast_if_small(updated_state, day_count), "day_ts"
        ).filter(is_inlier)
        clipped = inliers.groupBy("day_ts").agg(*aggregates)
        state, unconverged_count = checkpoint_with_metric(
            clipped, F.count_if(has_outliers)
        )
    return state.select(
        "day_ts", "tx_count", "avg_price", "kept_count", "robust_price", "rounds"
    )


def _initial_clipping_state(prices: DataFrame) -> DataFrame:
    price = F.col("price")
    mean = _with_overflow_fallback(lambda scale: F.avg(price * scale))
    return prices.groupBy("day_ts").agg(
        F.count("*").alias("tx_count"),
        mean.alias("avg_price"),
        F.percentile_approx("price", 0.5, 100).alias("centre"),
        F.lit(0).alias("rounds"),
        F.count("*").alias("kept_count"),
        mean.alias("robust_price"),
        _with_overflow_fallback(lambda scale: F.stddev_pop(price * scale)).alias(
            "deviation"
        ),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )


def _clipping_aggregates() -> list[Column]:
    """Build the aggregates that compute a day's next state from its retained prices and counts.

    Squares are summed around the daily median to avoid catastrophic cancellation, even with
    extreme outliers.
    """
    price = F.col("price")
    count = F.col("count")
    centre = F.col("centre")

    def moment(scale: float, squared: bool = False) -> Column:
        offset = price * scale - centre * scale
        return F.sum(count * (offset * offset if squared else offset)) / F.sum(count)

    def stddev(scale: float) -> Column:
        variance = moment(scale, squared=True) - moment(scale) * moment(scale)
        return F.sqrt(F.greatest(variance, F.lit(0.0)))

    mean = _with_overflow_fallback(lambda scale: F.max(centre) * scale + moment(scale))
    return [
        *(
            F.max(name).alias(name)
            for name in ("tx_count", "avg_price", "centre", "rounds")
        ),
        F.sum(count).alias("kept_count"),
        mean.alias("robust_price"),
        _with_overflow_fallback(stddev).alias("deviation"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    ]


def _with_overflow_fallback(statistic: Callable[[float], Column]) -> Column:
    """Compute ``statistic`` at scale 1. On overflow, scale the prices down and the result back."""
    unscaled = statistic(1.0)
    return F.when(F.abs(unscaled) < math.inf, unscaled).otherwise(
        statistic(_OVERFLOW_SCALE) / _OVERFLOW_SCALE
    )
