"""Comparisons between exchanges and between quote currencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.times import MINUTE, hour_of, period_number
from tapelake.operators.price_series import bucket_by_period, minute_closes
from tapelake.operators.quantiles import lower_medians, medians


def minute_spreads(ticks: DataFrame) -> DataFrame:
    """Return the median, lowest and highest close per quote and minute with two or more exchanges.

    Ticks are aggregated to closes first, so each group holds only one row per exchange.
    """
    close = F.col("close_price")
    count = F.col("exchange_count")
    minute_stats = (
        minute_closes(ticks.filter(F.col("quote_symbol").isNotNull()))
        .groupBy("quote_symbol", "minute_ts")
        .agg(
            F.count("*").alias("exchange_count"),
            F.sort_array(F.collect_list(close)).alias("closes"),
            F.min(F.struct(close, "exchange"))["exchange"].alias("low_exchange"),
            F.min(close).alias("low_price"),
            F.min(F.struct(-close, "exchange"))["exchange"].alias("high_exchange"),
            F.max(close).alias("high_price"),
        )
    )
    lower, upper = (F.get("closes", (n / 2).cast("int")) for n in (count - 1, count))
    return (
        minute_stats.filter(count >= 2)
        .withColumn("closes", lower / 2 + upper / 2)
        .withColumnRenamed("closes", "median_price")
        .withColumn("spread_ratio", F.col("high_price") / F.col("low_price"))
    )


def find_wide_spread_episodes(
    ticks: DataFrame, threshold: float = 1.005, min_minutes: int = 3
) -> DataFrame:
    """Find runs of consecutive minutes where the high/low close ratio exceeds ``threshold``."""
    minute = F.col("minute_ts")
    ratio = F.col("spread_ratio")
    row_number = F.row_number().over(Window.partitionBy("quote_symbol").orderBy(minute))
    return (
        minute_spreads(ticks)
        .filter(ratio > threshold)
        .withColumn("episode", period_number(minute, MINUTE) - row_number)
        .groupBy("quote_symbol", "episode")
        .agg(
            F.min(minute).alias("first_minute"),
            F.max(minute).alias("last_minute"),
            F.count("*").alias("minute_count"),
            F.max(ratio).alias("peak_ratio"),
            F.min_by(minute, F.struct(-ratio, minute)).alias("peak_minute"),
        )
        .filter(F.col("minute_count") >= min_minutes)
        .drop("episode")
    )


def hourly_quote_basis(
    ticks: DataFrame, base_quote: str = "USD", other_quote: str = "USDT"
) -> DataFrame:
    """Return the hourly ``base_quote`` per ``other_quote`` rate implied by the asset's prices."""
    bucketed = bucket_by_period(
        ticks.filter(F.col("quote_symbol").isin(base_quote, other_quote)),
        MINUTE,
        "minute_ts",
    )
    prices = medians(bucketed, ["minute_ts", "quote_symbol"], "last_price")
    base_price, other_price = (
        F.max(F.when(F.col("quote_symbol") == quote, F.col("median")))
        for quote in (base_quote, other_quote)
    )
    rates = prices.groupBy("minute_ts").agg((base_price / other_price).alias("rate"))
    return (
        rates.filter(F.col("rate").isNotNull())
        .groupBy(hour_of("minute_ts"))
        .agg(
            F.count("*").alias("minute_count"),
            F.avg("rate").alias("avg_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def minute_prices(ticks: DataFrame) -> DataFrame:
    """Return the lower median tick ``price`` per exchange and minute, across all quotes."""
    keys = ["minute_ts", "exchange"]
    median_prices = lower_medians(
        bucket_by_period(ticks, MINUTE, "minute_ts"), keys, "last_price"
    )
    return median_prices.select(*keys, F.col("median").alias("price"))


def compute_lead_lag_correlations(
    ticks: DataFrame, max_lag: int = 5, max_return: float = 0.02
) -> DataFrame:
    """Correlate minute log returns for each pair of exchanges at lags from 0 to ``max_lag``.

    Absolute returns above ``max_return`` are dropped as bad ticks. The join uses one return per
    exchange and minute, so its size does not grow with the number of ticks.
    """
    minute = F.col("minute")
    log_return = F.col("change")
    window = Window.partitionBy("exchange").orderBy(minute)
    prev_price = F.when(
        F.lag(minute).over(window) == minute - 1, F.lag("price").over(window)
    )
    returns = (
        minute_prices(ticks)
        .withColumn("minute", period_number(F.col("minute_ts"), MINUTE))
        .withColumn("change", F.log(F.col("price") / prev_price))
        .filter(F.abs(log_return) <= max_return)
    )
    lagged = returns.withColumn(
        "lag_minutes", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    )
    leaders = lagged.select(
        F.col("exchange").alias("leader"),
        "lag_minutes",
        (minute + F.col("lag_minutes")).alias("minute"),
        log_return.alias("x"),
    )
    followers = returns.select(
        F.col("exchange").alias("follower"), minute, log_return.alias("y")
    )
    is_valid_sample = (
        (F.count("*") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    )
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        leaders.join(followers, "minute")
        .filter(F.col("leader") != F.col("follower"))
        .groupBy("leader", "follower", "lag_minutes")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(is_valid_sample, correlation).alias("correlation"),
        )
    )
