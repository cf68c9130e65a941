"""Plans for the user dimension, its history, and user trading activity."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.jobs import erasure, gold, reports, silver
from tapelake.jobs.users import UserDimension, publish_history
from tapelake.lake import Lake
from tapelake.operators import sketches, traders, users
from tapelake.operators.frames import union_by_name
from tapelake.sources.inputs import read_input

log = logging.getLogger(__name__)


def user_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the user dimension and return the action taken for each user."""
    dimension = UserDimension(Lake.scratch(spark))
    read = partial(read_input, spark, data_dir)
    dimension.create_if_missing(read("user_registry"))
    before = dimension.read()
    log.info("%s", dimension.upsert(read("user_updates")))
    return users.upsert_actions(before, dimension.read())


def user_erasure_job(
    spark: SparkSession, data_dir: str, country_code: str = "XQ"
) -> DataFrame:
    """Erase one country's users across the lake and return before and after counts per store."""
    registry = read_input(spark, data_dir, "user_registry")
    lake = Lake.scratch(spark, read_input(spark, data_dir, "bronze_files"))
    UserDimension(lake).create_if_missing(registry)
    silver.refresh_trades(lake)
    gold.refresh_from_silver(lake, registry)
    before = (
        erasure.summarize_stores(lake)
        .withColumnRenamed("count", "before")
        .drop("avg_price")
    )
    erasure.erase_users(lake, registry.filter(F.col("country_code") == country_code))
    return (
        union_by_name([before, erasure.summarize_stores(lake)])
        .groupBy("store_name", "day")
        .agg(
            F.max("before").alias("before_count"),
            F.coalesce(F.max("count"), F.lit(0)).alias("after_count"),
            F.max("avg_price").alias("after_avg_price"),
        )
    )


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the country history that upserts overwrite, with validity intervals."""
    lake = Lake.scratch(spark)
    read = partial(read_input, spark, data_dir)
    log.info("%s", publish_history(lake, read("user_registry"), read("user_updates")))
    return lake.gold("user_country_history").read()


def trades_country_asof_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by day and the user's country as of the trade time."""
    read = partial(read_input, spark, data_dir)
    return users.daily_trades_by_country_then(
        read("trades"), read("user_registry"), read("user_updates")
    )


def top_users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by notional per country, with their share of the country total."""
    read = partial(read_input, spark, data_dir)
    return traders.get_top_users(read("trades"), read("user_registry"))


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its user's cumulative and trailing 24-hour totals for limit checks."""
    return traders.running_totals(read_input(spark, data_dir, "trades"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's trades, splitting on inactivity gaps of more than 30 minutes."""
    return traders.sessionize_trades(read_input(spark, data_dir, "trades"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly trader retention, with cohorts defined by the week of the first trade."""
    return traders.weekly_retention(read_input(spark, data_dir, "trades"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time active traders from stored daily sketches."""
    trades = read_input(spark, data_dir, "trades")
    return sketches.estimate_active_users(
        reports.publish_user_sketches(Lake.scratch(spark), trades)
    )


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade notional per country."""
    read = partial(read_input, spark, data_dir)
    return sketches.estimate_notional_quantiles(read("trades"), read("user_registry"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 0.5% of all trades."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "trades"))
