"""Chart data and indicators for individual price series, keyed by exchange and quote symbol.

Window functions run over one row per minute or period, so partition size is bounded by the time
range. Operations that need individual ticks in order use a ``Timeline``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.numbers import is_finite, is_positive
from tapelake.functions.times import (
    FIVE_MINUTES,
    HOUR,
    MICROSECOND,
    MINUTE,
    day_of,
    hour_of,
    interval,
    period_start,
    periods_between,
    seconds_between,
)
from tapelake.operators.frames import max_per_key
from tapelake.operators.quantiles import lower_medians, medians
from tapelake.operators.timeline import Timeline, aggregate_after
from tapelake.schemas import SERIES_KEYS


def filter_valid_prices(ticks: DataFrame) -> DataFrame:
    """Return ticks with a finite, positive price."""
    return ticks.filter(is_positive("last_price"))


def bucket_by_period(ticks: DataFrame, period: timedelta, bucket_col: str) -> DataFrame:
    """Filter to ticks with valid prices and add their period start as ``bucket_col``."""
    return filter_valid_prices(ticks).withColumn(
        bucket_col, period_start("event_ts", period)
    )


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the last price per series and minute as ``close_price``, using the highest on ties."""
    keys = ["minute_ts", *SERIES_KEYS]
    latest = max_per_key(
        bucket_by_period(ticks, MINUTE, "minute_ts"), keys, ["event_ts", "last_price"]
    )
    return latest.select(*keys, F.col("last_price").alias("close_price"))


def build_candles(ticks: DataFrame, period: timedelta = FIVE_MINUTES) -> DataFrame:
    """Build OHLC candles per series and period."""
    tick = F.struct("event_ts", "last_price")
    aggregates = {
        "open_price": F.min(tick)["last_price"],
        "high_price": F.max("last_price"),
        "low_price": F.min("last_price"),
        "close_price": F.max(tick)["last_price"],
        "tick_count": F.count("*"),
    }
    return (
        bucket_by_period(ticks, period, "period_ts")
        .groupBy("period_ts", *SERIES_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(*SERIES_KEYS, "period_ts", *aggregates)
    )


def downsample_m4(ticks: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Downsample to the first, last, lowest and highest tick in each time bucket.

    This is M4 aggregation (Jugel et al., VLDB 2014), which preserves the rendered line chart.
    """
    event_ts = F.col("event_ts")
    price = F.col("last_price")
    point = F.struct(event_ts, price)
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(price, event_ts)),
        F.min_by(point, F.struct(-price, event_ts)),
    )
    buckets = ticks.filter(is_finite("last_price")).groupBy(
        period_start(event_ts, period), *SERIES_KEYS
    )
    return buckets.agg(m4_points.alias("kept")).select(
        *SERIES_KEYS, F.inline(F.array_distinct("kept"))
    )


def hourly_twap(ticks: DataFrame, max_hold: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compute the hourly time-weighted average price, holding each price for up to ``max_hold``."""
    if max_hold > HOUR:
        raise ValueError("A price can hold for at most an hour.")
    start = F.col("event_ts")
    price = F.col("last_price")
    deduplicated = (
        filter_valid_prices(ticks)
        .groupBy(*SERIES_KEYS, start)
        .agg(F.max(price).alias("last_price"))
    )
    price_intervals = Timeline(SERIES_KEYS, "event_ts").scan(
        checkpointed(deduplicated), next_ts=aggregate_after(F.min, start)
    )

    end = F.least("next_ts", start + interval(max_hold))
    hour = F.col("hour_ts")
    next_hour = F.col("hour_ts") + interval(HOUR)
    seconds_by_hour = F.create_map(
        hour,
        seconds_between(start, F.least(end, next_hour)),
        next_hour,
        seconds_between(next_hour, end),
    )
    seconds = F.col("seconds")
    return (
        price_intervals.select("*", hour_of(start))
        .select(
            *SERIES_KEYS, price, F.explode(seconds_by_hour).alias("hour_ts", "seconds")
        )
        .filter(seconds > 0)
        .groupBy(*SERIES_KEYS, "hour_ts")
        .agg(
            F.round(F.sum(seconds), 6).alias("covered_seconds"),
            (F.sum(price * seconds) / F.sum(seconds)).alias("twap"),
        )
    )


def resample_to_minutes(
    ticks: DataFrame, max_age: timedelta = 15 * MINUTE
) -> DataFrame:
    """Resample to minute boundaries, forward-filling the latest tick for up to ``max_age``."""
    rounded_up = period_start(
        F.col("event_ts") + interval(MINUTE - MICROSECOND), MINUTE
    )
    bucketed = filter_valid_prices(ticks).withColumn("known_at", rounded_up)
    latest = max_per_key(
        bucketed, ["known_at", *SERIES_KEYS], ["event_ts", "last_price"]
    )

    known_at = F.col("known_at")
    next_known_at = F.lead(known_at).over(
        Window.partitionBy(*SERIES_KEYS).orderBy(known_at)
    )
    valid_until = F.least(
        next_known_at - interval(MINUTE), F.col("event_ts") + interval(max_age)
    )
    steps = F.sequence(F.lit(0), periods_between(known_at, F.col("until"), MINUTE))
    return (
        latest.withColumn("until", valid_until)
        .filter(known_at <= F.col("until"))
        .withColumn("step", F.explode(steps))
        .select(
            *SERIES_KEYS,
            (known_at + interval(MINUTE) * F.col("step")).alias("minute_ts"),
            F.col("event_ts").alias("tick_ts"),
            "last_price",
        )
    )


def rolling_band(ticks: DataFrame, span: timedelta = 2 * HOUR) -> DataFrame:
    """Compute the rolling mean, min, max and count at each tick timestamp.

    The window covers the trailing ``span``, inclusive of both bounds.
    """
    timestamp_stats = (
        filter_valid_prices(ticks)
        .groupBy(*SERIES_KEYS, "event_ts")
        .agg(
            F.sum("last_price").alias("sum"),
            F.min("last_price").alias("low"),
            F.max("last_price").alias("high"),
            F.count("*").alias("count"),
        )
    )
    merge_funcs = {"sum": F.sum, "low": F.min, "high": F.max, "count": F.sum}
    bands = Timeline(SERIES_KEYS, "event_ts").trailing(
        checkpointed(timestamp_stats), span, include_start=True, **merge_funcs
    )
    return bands.select(
        *SERIES_KEYS,
        "event_ts",
        (F.col("trailing_sum") / F.col("trailing_count")).alias("avg_price"),
        F.col("trailing_low").alias("min_price"),
        F.col("trailing_high").alias("max_price"),
        F.col("trailing_count").alias("tick_count"),
    )


def daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute daily realized volatility per series from log returns of five-minute medians."""
    bucketed = bucket_by_period(ticks, FIVE_MINUTES, "period_ts")
    prices = medians(bucketed, ["period_ts", *SERIES_KEYS], "last_price").select(
        "*", day_of("period_ts")
    )
    prev_price = F.lag("median").over(
        Window.partitionBy(*SERIES_KEYS, "day_ts").orderBy("period_ts")
    )
    log_return = F.col("change")
    return (
        prices.withColumn("change", F.log(F.col("median") / prev_price))
        .filter(log_return.isNotNull())
        .groupBy(*SERIES_KEYS, "day_ts")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )


def daily_drawdowns(ticks: DataFrame, min_ticks: int = 3) -> DataFrame:
    """Compute daily maximum drawdown from each series' all-time peak, using five-minute medians."""
    bucketed = bucket_by_period(ticks, FIVE_MINUTES, "period_ts")
    prices = lower_medians(bucketed, ["period_ts", *SERIES_KEYS], "last_price")
    period_ts = F.col("period_ts")
    price = F.col("median")
    running_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(period_ts)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak = F.min(
        F.struct(-price, period_ts.alias("peak_ts"), price.alias("peak_price"))
    ).over(running_window)
    drawdown = F.struct(
        (price / F.col("peak.peak_price")).alias("trough_ratio"),
        period_ts.alias("trough_ts"),
        price.alias("trough_price"),
        "peak.peak_ts",
        "peak.peak_price",
    )
    output_cols = ("peak_ts", "peak_price", "trough_ts", "trough_price", "trough_ratio")
    return (
        prices.filter(F.col("row_count") >= min_ticks)
        .withColumn("peak", peak)
        .groupBy(*SERIES_KEYS, day_of(period_ts))
        .agg(F.min(drawdown).alias("deepest"))
        .select(*SERIES_KEYS, "day_ts", *(f"deepest.{name}" for name in output_cols))
    )
