"""Plans that analyse prices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapelake.operators import (
    cross_market,
    outliers,
    price_series,
    smoothing,
    trade_prices,
)
from tapelake.sources.inputs import read_input


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute OHLC candles per exchange and quote."""
    return price_series.build_candles(read_input(spark, data_dir, "price_ticks"))


def price_twap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP), avoiding polling frequency bias."""
    return price_series.hourly_twap(read_input(spark, data_dir, "price_ticks"))


def price_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks to one-minute intervals, forward-filling gaps of up to 15 minutes."""
    return price_series.resample_to_minutes(read_input(spark, data_dir, "price_ticks"))


def rolling_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing two-hour average, min and max price at each tick timestamp."""
    return price_series.rolling_band(read_input(spark, data_dir, "price_ticks"))


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of one-minute closes per series."""
    return smoothing.exponential_moving_averages(
        read_input(spark, data_dir, "price_ticks")
    )


def realized_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility per series from five-minute returns."""
    return price_series.daily_volatility(read_input(spark, data_dir, "price_ticks"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per series and day."""
    return price_series.daily_drawdowns(read_input(spark, data_dir, "price_ticks"))


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consolidated price per minute, with the lowest- and highest-priced exchanges."""
    return cross_market.minute_spreads(read_input(spark, data_dir, "price_ticks"))


def spread_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods in which the cross-exchange spread exceeded 0.5%."""
    return cross_market.find_wide_spread_episodes(
        read_input(spark, data_dir, "price_ticks")
    )


def quote_basis_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly USDT/USD rate to show when the two quotes cannot be charted together."""
    return cross_market.hourly_quote_basis(read_input(spark, data_dir, "price_ticks"))


def exchange_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate one-minute returns at short lags to identify which exchanges lead."""
    return cross_market.compute_lead_lag_correlations(
        read_input(spark, data_dir, "price_ticks")
    )


def trade_vwap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly and cumulative intraday volume-weighted average price (VWAP)."""
    return trade_prices.hourly_vwap(read_input(spark, data_dir, "trades"))


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's slippage against the latest USD market tick as of the trade time."""
    read = partial(read_input, spark, data_dir)
    return trade_prices.compute_slippage(read("trades"), read("price_ticks"))


def robust_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily average trade price that is robust to mistyped and stale prices."""
    return outliers.daily_clipped_means(read_input(spark, data_dir, "trades"))
