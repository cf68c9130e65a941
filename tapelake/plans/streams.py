"""Plans that run a streaming job until its input is drained and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.paths import date_partition_path
from tapelake.jobs.users import UserDimension
from tapelake.lake import Lake
from tapelake.sources.inputs import read_input, stream_input
from tapelake.sources.landing import Landing
from tapelake.streaming import landing, polls, prices, trades
from tapelake.streaming.sinks import await_queries


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming landing file exactly once and return the bronze rows."""
    lake = Lake.scratch(spark)
    await_queries(
        landing.start_ingest(
            lake, Landing(f"{data_dir}/landing_files.parquet", "table")
        )
    )
    return lake.bronze.read().select(
        F.col("landing_name").alias("file_name"),
        date_partition_path(F.col("folder_date")).alias("folder"),
        "content",
    )


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly trade rollup directly from a stream of raw landing files."""
    lake = Lake.scratch(spark)
    await_queries(
        landing.start_hourly_rollup(
            lake, stream_input(spark, data_dir, "landing_files")
        )
    )
    return lake.gold(landing.LIVE_HOURLY).read()


def stream_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily country rollup from a stream of trades."""
    lake = Lake.scratch(spark)
    users = read_input(spark, data_dir, "user_registry")
    await_queries(
        trades.start_country_rollup(
            lake, stream_input(spark, data_dir, "trades"), users
        )
    )
    return trades.live_country_daily(lake).figures().drop("last_increment")


def stream_price_hourly_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly price rollup, publishing each window once after it closes."""
    lake = Lake.scratch(spark)
    ticks = stream_input(spark, data_dir, "price_ticks")
    await_queries(
        prices.start_closed_hours(lake, ticks), prices.start_untimely_ticks(lake, ticks)
    )
    return prices.CLOSED_HOURS.read(lake)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of the latest price per series."""
    lake = Lake.scratch(spark)
    await_queries(
        prices.start_price_board(lake, stream_input(spark, data_dir, "price_ticks"))
    )
    return lake.gold(prices.PRICE_BOARD).read()


def stream_silver_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streaming exchange responses into clean ticks without waiting for the batch cycle."""
    lake = Lake.scratch(spark)
    await_queries(
        polls.start_ticks(lake, stream_input(spark, data_dir, "exchange_polls"))
    )
    return polls.LIVE_TICKS.read(lake)


def stream_feed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a collector fails to reach an exchange three consecutive times."""
    lake = Lake.scratch(spark)
    await_queries(
        polls.start_alerts(lake, stream_input(spark, data_dir, "exchange_polls"))
    )
    return polls.read_alerts(lake)


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of trades, dropping redeliveries but keeping amendments."""
    lake = Lake.scratch(spark)
    await_queries(
        trades.start_deduplication(lake, stream_input(spark, data_dir, "trades"))
    )
    return lake.silver(trades.DISTINCT_TRADES).read()


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a change stream into the user dimension, handling out-of-order and duplicate rows."""
    lake = Lake.scratch(spark)
    registry = read_input(spark, data_dir, "user_registry")
    updates = stream_input(spark, data_dir, "user_updates")
    await_queries(trades.start_user_upserts(lake, updates, registry))
    return UserDimension(lake).read()


def stream_trades_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trade and market prices per 15-minute window from two independent streams."""
    lake = Lake.scratch(spark)
    stream = partial(stream_input, spark, data_dir)
    await_queries(
        trades.start_market_comparison(lake, stream("trades"), stream("price_ticks"))
    )
    return lake.gold(trades.MARKET_COMPARISON).read()
