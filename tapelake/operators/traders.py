"""User trading analytics: rankings, running totals, sessions and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed, checkpoint_with_metric
from tapelake.functions.numbers import is_finite, is_positive
from tapelake.functions.times import DAY, MINUTE, interval, period_start
from tapelake.operators.rollups import trade_totals
from tapelake.operators.timeline import (
    HOT_KEY_THRESHOLD,
    Timeline,
    profile_key_skew,
    aggregate_up_to,
)

_RUNNING_TOTAL_COLUMNS = {
    "running_count": "count",
    "running_volume": "volume",
    "running_notional": "notional",
}
_TRAILING_24H_COLUMNS = {
    "trailing_count": "count_24h",
    "trailing_notional": "notional_24h",
}


def drop_null_users(trades: DataFrame) -> DataFrame:
    """Drop trades with a null ``user_id``."""
    return trades.filter(F.col("user_id").isNotNull())


def get_top_users(trades: DataFrame, users: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each country's top users by notional, with their share of the country total.

    Filtering on rank directly after the window lets each task keep only its local top N before
    the shuffle. Country totals come from a separate aggregation for the same reason.
    """
    metric_columns = ("total_notional", "tx_count")
    user_totals = trade_totals(trades.filter(is_positive("notional")), "user_id")
    enriched_totals = checkpointed(
        user_totals.join(users, "user_id").select(
            "country_code", "user_id", *metric_columns
        )
    )
    rank_window = Window.partitionBy("country_code").orderBy(F.desc("cents"), "user_id")
    top_users = (
        enriched_totals.withColumn("cents", F.round("total_notional", 2))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    country_totals = enriched_totals.groupBy("country_code").agg(
        F.sum("total_notional").alias("whole")
    )
    share = (F.col("total_notional") / F.col("whole")).alias("country_share")
    ranked = top_users.join(country_totals, "country_code")
    return ranked.select("country_code", "position", "user_id", *metric_columns, share)


def running_totals(trades: DataFrame, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return each trade with its user's cumulative and trailing 24-hour totals.

    Trades with the same timestamp get the same totals. Null and non-finite values count as zero.
    Most users need only one shuffle. The few hot keys are pre-aggregated by timestamp and split
    into time buckets, and their totals are joined back to their trades.
    """
    id_columns = ("transaction_id", "user_id", "event_ts")
    amounts = [
        F.when(is_finite(name), F.col(name)).otherwise(0.0).alias(name)
        for name in ("volume", "notional")
    ]
    user_trades = drop_null_users(trades).select(
        *id_columns, F.lit(1).alias("count"), *amounts
    )
    is_hot_key, row_count = profile_key_skew(user_trades, ["user_id"], crowd)
    regular_totals = _with_totals(
        user_trades.filter(~is_hot_key), row_count, sliced=False
    )

    hot_trades = user_trades.filter(is_hot_key)
    join_keys = ["event_ts", "user_id"]
    sums = hot_trades.groupBy(*join_keys).agg(
        *(F.sum(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS.values())
    )
    sums, group_count = checkpoint_with_metric(sums, F.count("*"))
    hot_totals = hot_trades.select(*id_columns).join(
        _with_totals(sums, group_count, sliced=True), join_keys
    )
    return regular_totals.unionByName(hot_totals).select(
        *id_columns, *_RUNNING_TOTAL_COLUMNS, *_TRAILING_24H_COLUMNS.values()
    )


def _with_totals(amounts: DataFrame, row_count: int, sliced: bool) -> DataFrame:
    timeline = Timeline(["user_id"], "event_ts", sliced=sliced, size=row_count)
    window_aggs = {
        total: aggregate_up_to(F.sum, F.col(name))
        for total, name in _RUNNING_TOTAL_COLUMNS.items()
    }
    with_running = timeline.scan(amounts, **window_aggs)
    with_trailing = timeline.trailing(
        with_running, DAY, include_start=False, count=F.sum, notional=F.sum
    )
    return with_trailing.withColumnsRenamed(_TRAILING_24H_COLUMNS)


def sessionize_trades(trades: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Group each user's trades into sessions. A gap longer than ``max_gap`` starts a new session.

    Trades within a time bucket of that width always share a session, so they are pre-aggregated.
    The window then processes at most one row per user and bucket, however active the user is.
    """
    buckets = (
        drop_null_users(trades)
        .groupBy("user_id", period_start("event_ts", max_gap).alias("slice"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("tx_count"),
            F.sum("volume").alias("total_volume"),
            F.sum("notional").alias("total_notional"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("slice")
    continues_session = F.col("session_start") <= F.lag("session_end").over(
        window
    ) + interval(max_gap)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        buckets.withColumn("starts", F.when(continues_session, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(cumulative_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("tx_count", "total_volume", "total_notional")
            ),
        )
        .drop("session")
    )


def weekly_retention(trades: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by the week of their first trade."""
    week = F.trunc(F.col("event_ts").cast("date"), "week").alias("week")
    user_weeks = drop_null_users(trades).select("user_id", week).distinct()
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
