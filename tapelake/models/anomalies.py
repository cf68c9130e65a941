"""Anomaly scores that rank trades for review based on size, timing and price."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpoint_lookup
from tapelake.functions.numbers import is_positive
from tapelake.functions.times import hour_of
from tapelake.models.market_level import with_market_features
from tapelake.operators.hot_keys import join_lookup

# Z-scores assigned to invalid values (zero, negative or non-finite). An invalid notional can be
# recomputed, whereas an invalid price corrupts every average that includes it.
_HARD_LIMITS = {"notional": 30.0, "price": 10_000.0}

# Prior weight, in trades, used to shrink each user's baseline towards the global baseline.
_PRIOR_TRADES = 5
# Ratio of a normal distribution's standard deviation to the geometric mean of its absolute values.
_TYPICAL_ERROR_TO_STDDEV = 1.887
_MIN_SIZE_DEVIATION = 0.1
_MIN_PRICE_ERROR = 5e-5


@dataclass(frozen=True)
class _BaselineStats:
    """Baseline statistics across all trades. Sizes and price errors are on a log scale."""

    trade_count: int
    mean_size: float
    size_variance: float
    usual_miss: float


def score_trades(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each trade with three component scores, ``anomaly_score`` and ``main_reason``.

    Size is compared with the user's own trades, timing with the user's expected share of that
    hour's trades, and price with the market. Each z-score is converted to a common scale: the
    negative log10 of its tail probability under a Cauchy distribution. A score of 1 is about six
    standard deviations, and each additional point is a tenfold increase.
    """
    log_size = F.when(is_positive("notional"), F.log("notional"))
    trades_with_size = trades.select("*", hour_of("event_ts"), log_size.alias("size"))
    price_error = F.when(
        is_positive("price"), F.abs(F.log("price") - F.log("market_price"))
    )
    features = (
        with_market_features(trades_with_size, ticks)
        .withColumn("market_price", F.col("level") * F.exp("drift"))
        .withColumn("miss", price_error)
    )
    hourly_stats = checkpoint_lookup(
        features.groupBy("hour_ts").agg(*_size_aggregates(), *_price_error_aggregates())
    )
    global_stats = _compute_global_stats(hourly_stats)

    size_zscore = F.abs(F.col("size") - F.col("usual_size")) / F.col("size_deviation")
    price_zscore = F.col("miss") / (_TYPICAL_ERROR_TO_STDDEV * global_stats.usual_miss)
    # A struct join key is null-safe, so trades with a null user_id still match.
    join_key = F.struct("user_id", "hour_ts").alias("user_hour")
    baselines = (
        _compute_user_baselines(trades_with_size, hourly_stats, global_stats)
        .select(join_key, "*")
        .drop("user_id", "hour_ts")
    )
    enriched = join_lookup(
        features.select("*", join_key), baselines, ["user_hour"], ["transaction_id"]
    )
    scored = enriched.select(
        "transaction_id",
        "user_id",
        "event_ts",
        "price",
        "notional",
        "market_price",
        _deviation_score("notional", size_zscore).alias("size_score"),
        "timing_score",
        _deviation_score("price", price_zscore).alias("price_score"),
    )
    return _with_anomaly_score(scored)


def _size_aggregates() -> list[Column]:
    return [
        F.count("*").alias("count"),
        F.count("size").alias("size_count"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("size_sum"),
        F.coalesce(F.sum(F.col("size") * F.col("size")), F.lit(0.0)).alias(
            "size_squares"
        ),
    ]


def _price_error_aggregates() -> list[Column]:
    log_error = F.log(F.col("miss") + _MIN_PRICE_ERROR)
    return [
        F.count(log_error).alias("miss_count"),
        F.sum(log_error).alias("log_miss_sum"),
    ]


def _compute_global_stats(hourly_stats: DataFrame) -> _BaselineStats:
    mean_size = F.try_divide(F.sum("size_sum"), F.sum("size_count"))
    size_variance = (
        F.try_divide(F.sum("size_squares"), F.sum("size_count")) - mean_size**2
    )
    typical_error = F.exp(F.try_divide(F.sum("log_miss_sum"), F.sum("miss_count")))
    aggregates = [
        F.coalesce(stat, F.lit(1.0))
        for stat in (mean_size, size_variance, typical_error)
    ]
    return _BaselineStats(*hourly_stats.agg(F.sum("count"), *aggregates).first())


def _compute_user_baselines(
    trades: DataFrame, hourly_stats: DataFrame, global_stats: _BaselineStats
) -> DataFrame:
    """Return the user's log-size mean and standard deviation, and a timing score, per user and hour.

    A user's expected count is their overall share of trades times the hour's total, so market-wide
    spikes are not flagged. The timing score is the Poisson deviance residual of the user's count,
    excluding their first trade of the hour, or 0 if that does not exceed the expected count.
    """
    user_window = Window.partitionBy("user_id")
    effective_count = F.sum("size_count").over(user_window) + _PRIOR_TRADES
    prior_mean_square = global_stats.size_variance + global_stats.mean_size**2
    mean_size = (
        F.sum("size_sum").over(user_window) + _PRIOR_TRADES * global_stats.mean_size
    ) / effective_count
    mean_square = (
        F.sum("size_squares").over(user_window) + _PRIOR_TRADES * prior_mean_square
    ) / effective_count
    variance = F.greatest(mean_square - mean_size**2, F.lit(_MIN_SIZE_DEVIATION**2))

    observed = F.col("count") - 1
    expected = F.col("expected")
    deviance = F.greatest(
        2 * (observed * F.log(observed / expected) - observed + expected), F.lit(0)
    )
    hourly_shares = hourly_stats.select(
        "hour_ts", (F.col("count") / global_stats.trade_count).alias("hour_share")
    )
    return (
        trades.groupBy("user_id", "hour_ts")
        .agg(*_size_aggregates())
        .join(hourly_shares, "hour_ts")
        .withColumn("expected", F.sum("count").over(user_window) * F.col("hour_share"))
        .select(
            "user_id",
            "hour_ts",
            mean_size.alias("usual_size"),
            F.sqrt(variance).alias("size_deviation"),
            F.when(observed > expected, F.sqrt(deviance))
            .otherwise(0.0)
            .alias("timing_score"),
        )
    )


def _deviation_score(column: str, zscore: Column) -> Column:
    """Return ``zscore``, a fixed score for invalid values, or 0 if the value or baseline is null."""
    return F.when(~is_positive(column), _HARD_LIMITS[column]).otherwise(
        F.coalesce(zscore, F.lit(0.0))
    )


def _with_anomaly_score(scored: DataFrame) -> DataFrame:
    scores = {
        reason: F.col(f"{reason}_score") for reason in ("size", "timing", "price")
    }
    score_structs = [
        F.struct(scores[name].alias("score"), F.lit(name).alias("name"))
        for name in scores
    ]
    return scored.withColumns(
        {
            **{
                f"{reason}_score": _cauchy_surprisal(score)
                for reason, score in scores.items()
            },
            "anomaly_score": _cauchy_surprisal(
                F.sqrt(sum(score * score for score in scores.values()))
            ),
            "main_reason": F.greatest(*score_structs)["name"],
        }
    )


def _cauchy_surprisal(zscore: Column) -> Column:
    return F.log10(math.pi / 2 / F.atan2(F.lit(1.0), zscore))
