"""Data quality checks for price feeds: gaps, stale prices and spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed, checkpoint_lookup
from tapelake.functions.numbers import is_finite
from tapelake.functions.times import (
    FIVE_MINUTES,
    interval,
    period_start,
    seconds_between,
)
from tapelake.operators.quantiles import medians
from tapelake.operators.timeline import BUCKET_WIDTH


def find_gaps(ticks: DataFrame, gap_threshold: timedelta = FIVE_MINUTES) -> DataFrame:
    """Find feed gaps per exchange. Ongoing gaps are marked open and end at the latest tick overall.

    A gap longer than ``gap_threshold`` cannot fit inside a time bucket of that width, so only each
    bucket's first and last tick need to be sorted.
    """
    buckets = ticks.groupBy(
        "exchange", period_start("event_ts", gap_threshold).alias("slice")
    ).agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("gap_start"))
    buckets = checkpointed(buckets)
    next_tick_ts = F.lead("first_ts").over(
        Window.partitionBy("exchange").orderBy("slice")
    )
    latest_tick_ts = buckets.agg(F.max("gap_start")).scalar()
    return (
        buckets.withColumn("resumed", next_tick_ts)
        .withColumn("gap_end", F.coalesce("resumed", latest_tick_ts))
        .select(
            "exchange",
            "gap_start",
            "gap_end",
            seconds_between(F.col("gap_start"), F.col("gap_end")).alias("gap_seconds"),
            F.col("resumed").isNull().alias("is_open"),
        )
        .filter(F.col("gap_seconds") > gap_threshold.total_seconds())
    )


def find_stale_price_runs(
    ticks: DataFrame,
    min_duration: timedelta = FIVE_MINUTES,
    min_timestamps: int = 5,
    max_gap: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Find intervals in which an exchange repeatedly reported exactly the same price.

    Runs are first detected within short time buckets. Any run that is long enough must touch a
    bucket boundary, so only each bucket's first and last run are merged across buckets.
    """
    initial_runs = (
        ticks.filter(is_finite("last_price"))
        .groupBy("exchange", F.col("event_ts").alias("run_start"))
        .agg(F.max("last_price").alias("last_price"))
        .select(
            "*",
            period_start("run_start", min(BUCKET_WIDTH, min_duration)).alias("slice"),
            F.col("run_start").alias("run_end"),
            F.lit(1).alias("instant_count"),
            F.lit(True).alias("may_continue"),
        )
    )
    run_number = F.col("run")
    bucket_keys = ["slice", "exchange"]
    boundary_runs = (
        _merge_adjacent_runs(initial_runs, bucket_keys, max_gap)
        .withColumn(
            "last_run", F.max(run_number).over(Window.partitionBy(*bucket_keys))
        )
        .filter((run_number == 1) | (run_number == F.col("last_run")))
        .withColumn("may_continue", run_number == 1)
    )
    meets_min_duration = F.col("run_end") >= F.col("run_start") + interval(min_duration)
    runs = _merge_adjacent_runs(boundary_runs, ["exchange"], max_gap).drop("run")
    return runs.filter(meets_min_duration & (F.col("instant_count") >= min_timestamps))


def _merge_adjacent_runs(
    runs: DataFrame, group_keys: list[str], max_gap: timedelta
) -> DataFrame:
    """Merge consecutive runs in each group that share a price and are at most ``max_gap`` apart."""
    window = Window.partitionBy(*group_keys).orderBy("run_start")
    same_price = F.col("last_price") == F.lag("last_price").over(window)
    within_max_gap = F.col("run_start") <= F.lag("run_end").over(window) + interval(
        max_gap
    )
    continues_run = F.col("may_continue") & same_price & within_max_gap
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        runs.withColumn("starts", F.when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(cumulative_window))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.max("last_price").alias("last_price"),
            F.sum("instant_count").alias("instant_count"),
        )
    )


def find_spikes(
    ticks: DataFrame, band: tuple[float, float] = (0.975, 1.025), min_ticks: int = 3
) -> DataFrame:
    """Find ticks whose ratio to their quote currency's five-minute median is outside ``band``."""
    group_keys = ["period_ts", "quote_symbol"]
    valid_ticks = ticks.filter(
        is_finite("last_price") & F.col("quote_symbol").isNotNull()
    ).select(
        "exchange",
        "quote_symbol",
        "event_ts",
        "last_price",
        period_start("event_ts", FIVE_MINUTES).alias("period_ts"),
    )
    median = F.col("median")
    median_prices = medians(valid_ticks, group_keys, "last_price")
    reliable_medians = median_prices.filter(
        (F.col("row_count") >= min_ticks) & (median > 0)
    )
    ticks_with_median = valid_ticks.join(
        checkpoint_lookup(reliable_medians), group_keys
    )
    return ticks_with_median.select(
        "exchange",
        "quote_symbol",
        "event_ts",
        "last_price",
        median.alias("median_price"),
        F.try_divide("last_price", median).alias("price_ratio"),
    ).filter(~F.col("price_ratio").between(*band))
