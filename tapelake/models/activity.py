"""Forecast hourly trade counts from daily and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.times import (
    HOUR,
    hour_of,
    interval,
    periods_between,
    utc_literal,
)

WEEK_HOURS = 168

# Hours on each side of the triangular kernel that smooths the hour-of-day profile.
_NEIGHBOUR_HOURS = 2
# Prior weight, in days, used to shrink each weekday factor towards 1.
_PRIOR_DAYS = 1


def _build_hourly_calendar(trades: DataFrame, split_date: date) -> DataFrame:
    """Return zero-filled hourly counts from the first trading day to a week after ``split_date``."""
    end = utc_literal(split_date) + interval(WEEK_HOURS * HOUR)
    trades_in_range = trades.filter(F.col("event_ts") < end)
    counts = checkpointed(trades_in_range.groupBy(hour_of("event_ts")).count())
    first_day = counts.filter(F.col("hour_ts") < utc_literal(split_date)).agg(
        F.min("hour_ts").cast("date").cast("timestamp_ntz").alias("start")
    )
    hour_offsets = F.sequence(F.lit(0), periods_between(F.col("start"), end, HOUR) - 1)
    hours = first_day.select("start", F.explode(hour_offsets).alias("step")).select(
        (F.col("start") + interval(HOUR) * F.col("step")).alias("hour_ts")
    )
    return hours.join(counts, "hour_ts", "left").select(
        "hour_ts",
        F.coalesce("count", F.lit(0)).alias("actual_count"),
        F.hour("hour_ts").alias("hour"),
        F.weekday(F.col("hour_ts").cast("date")).alias("weekday"),
    )


def forecast_next_week(trades: DataFrame, split_date: date) -> DataFrame:
    """Forecast the week from ``split_date`` as an hour-of-day profile times a weekday factor.

    Both are fitted only on earlier hours. The baseline is the unsmoothed mean for each hour of day.
    """
    count = F.col("actual_count")
    distance = F.col("distance")
    calendar = checkpointed(_build_hourly_calendar(trades, split_date))
    is_train = F.col("hour_ts") < utc_literal(split_date)
    train_df = calendar.filter(is_train)

    kernel_offsets = F.sequence(F.lit(-_NEIGHBOUR_HOURS), F.lit(_NEIGHBOUR_HOURS))
    weight = _NEIGHBOUR_HOURS + 1 - F.abs(distance)
    profile = (
        train_df.withColumn("distance", F.explode(kernel_offsets))
        .groupBy(F.pmod(F.col("hour") + distance, 24).alias("hour"))
        .agg(
            F.avg(F.when(distance == 0, count)).alias("baseline_count"),
            (F.sum(weight * count) / F.sum(weight)).alias("usual_count"),
        )
    )
    weekday_stats = train_df.groupBy("weekday").agg(
        F.avg(count).alias("mean"), (F.count("*") / 24).alias("days")
    )
    raw_factor = F.try_divide("mean", train_df.agg(F.avg(count)).scalar())
    factor = (F.col("days") * raw_factor + _PRIOR_DAYS) / (F.col("days") + _PRIOR_DAYS)
    factors = weekday_stats.select("weekday", factor.alias("factor"))

    forecast_df = (
        calendar.filter(~is_train)
        .join(profile, "hour")
        .join(factors, "weekday", "left")
    )
    predicted = F.col("usual_count") * F.coalesce("factor", F.lit(1.0))
    return forecast_df.select(
        "hour_ts", count, "baseline_count", predicted.alias("predicted_count")
    )
