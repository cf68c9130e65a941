"""Plans that run data quality checks on typed trades and ticks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapelake.operators import tick_quality, trade_quality, users
from tapelake.sources.inputs import read_input


def notional_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose notional is missing or inconsistent with their price and volume."""
    return trade_quality.find_notional_mismatches(read_input(spark, data_dir, "trades"))


def trade_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were redelivered with different values and report what changed."""
    return trade_quality.find_amendments(read_input(spark, data_dir, "trades"))


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed country codes that split a country in gold, with their trading activity."""
    read = partial(read_input, spark, data_dir)
    return users.irregular_codes(read("user_registry"), read("trades"))


def country_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily trading excluded from the country rollup due to null or unregistered users."""
    read = partial(read_input, spark, data_dir)
    return trade_quality.daily_country_coverage(read("trades"), read("user_registry"))


def arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily trade and tick arrival lag to show how long rollups must accept late data."""
    sources = {
        name: read_input(spark, data_dir, name) for name in ("trades", "price_ticks")
    }
    return trade_quality.daily_arrival_lags(sources)


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose published metrics were restated because of late-arriving trades."""
    return trade_quality.find_restated_days(read_input(spark, data_dir, "trades"))


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes in an exchange's ticks."""
    return tick_quality.find_gaps(read_input(spark, data_dir, "price_ticks"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which an exchange repeated the same price, a sign of a stale feed."""
    return tick_quality.find_stale_price_runs(
        read_input(spark, data_dir, "price_ticks")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that deviate sharply from prices across all exchanges around the same time."""
    return tick_quality.find_spikes(read_input(spark, data_dir, "price_ticks"))
