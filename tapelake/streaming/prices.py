"""Streaming jobs for price ticks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.functions.times import from_instant, interval, to_instant
from tapelake.lake import Lake
from tapelake.operators import rollups
from tapelake.operators.dashboard import recent_window_start
from tapelake.operators.trade_quality import LATE_ARRIVAL_THRESHOLD
from tapelake.schemas import INPUT_SCHEMAS, SERIES_KEYS
from tapelake.streaming.sinks import AppendOnlySink, start_overwrite_sink

CLOSED_HOURS = AppendOnlySink(
    "gold/closed_price_hourly",
    "hour_ts timestamp_ntz, exchange string, quote_symbol string, "
    "avg_price double, min_price double, max_price double, tick_count bigint",
)
OUT_OF_WINDOW_TICKS = AppendOnlySink(
    "audit/untimely_ticks", INPUT_SCHEMAS["price_ticks"]
)
PRICE_BOARD = "price_board"


def is_on_time() -> Column:
    """Return whether a tick arrived at or after its event time and within the allowed lateness."""
    event_ts = F.col("event_ts")
    return F.col("arrived_at").between(
        event_ts, event_ts + interval(LATE_ARRIVAL_THRESHOLD)
    )


def start_closed_hours(
    lake: Lake, ticks: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append each hourly price rollup to ``CLOSED_HOURS`` once its window is finalized.

    Ticks must be in arrival order. Late and future-dated ticks are filtered out first so they
    cannot advance the watermark. On-time ticks therefore never fall behind it, and the result
    does not depend on micro-batch boundaries.
    """
    watermarked_df = (
        ticks.filter(is_on_time())
        .withColumn("event_time", to_instant(F.col("event_ts")))
        .withWatermark(
            "event_time", f"{LATE_ARRIVAL_THRESHOLD.total_seconds():.0f} seconds"
        )
    )
    hourly_df = rollups.figures(
        rollups.price_totals(watermarked_df, F.window("event_time", "1 hour"))
    )
    closed_df = hourly_df.select(
        from_instant(F.col("window.start")).alias("hour_ts"), "*"
    ).drop("window")
    return CLOSED_HOURS.start(closed_df, lake, every)


def start_untimely_ticks(
    lake: Lake, ticks: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append the ticks that ``start_closed_hours`` filters out to ``OUT_OF_WINDOW_TICKS``."""
    return OUT_OF_WINDOW_TICKS.start(ticks.filter(~is_on_time()), lake, every)


def start_price_board(
    lake: Lake, ticks: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the latest price per series in the gold table ``PRICE_BOARD``.

    Out-of-order ticks only affect ``tick_count``.
    """

    def add_stale_flag(df: DataFrame) -> DataFrame:
        return df.withColumn("is_stale", F.col("event_ts") < recent_window_start(df))

    latest_prices_df = (
        ticks.groupBy(*SERIES_KEYS)
        .agg(
            F.max(F.struct("event_ts", "arrived_at", "last_price")).alias("newest"),
            F.count("*").alias("tick_count"),
        )
        .select(*SERIES_KEYS, "newest.event_ts", "newest.last_price", "tick_count")
    )
    return start_overwrite_sink(
        latest_prices_df, lake, PRICE_BOARD, every, add_stale_flag
    )
