"""Trade price analytics: volume-weighted average price (VWAP) and comparison with the market."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.numbers import is_positive
from tapelake.functions.times import HOUR, MINUTE, hour_of, period_start
from tapelake.operators.asof import asof_join
from tapelake.operators.frames import union_by_name
from tapelake.operators.price_series import filter_valid_prices

TRADE_QUOTE = "USD"


def filter_market_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a valid price quoted in the trading currency."""
    return filter_valid_prices(ticks).filter(F.col("quote_symbol") == TRADE_QUOTE)


def _with_turnover(trades: DataFrame) -> DataFrame:
    valid_trades = trades.filter(is_positive("price") & is_positive("volume"))
    return valid_trades.withColumn("turnover", F.col("price") * F.col("volume"))


def hourly_vwap(trades: DataFrame) -> DataFrame:
    """Return each hour's VWAP, cumulative intraday VWAP and unweighted mean price."""
    hourly_totals = (
        _with_turnover(trades)
        .groupBy(hour_of("event_ts"))
        .agg(
            F.sum("volume").alias("total_volume"),
            F.avg("price").alias("avg_price"),
            F.sum("turnover").alias("turnover"),
        )
    )
    intraday_window = Window.partitionBy(F.col("hour_ts").cast("date")).orderBy(
        "hour_ts"
    )
    return hourly_totals.withColumns(
        {
            "vwap": F.col("turnover") / F.col("total_volume"),
            "day_vwap": F.sum("turnover").over(intraday_window)
            / F.sum("total_volume").over(intraday_window),
        }
    ).drop("turnover")


def with_market_tick(
    trades: DataFrame, ticks: DataFrame, max_age: timedelta = 2 * HOUR
) -> DataFrame:
    """Add a ``market`` struct with the ``event_ts`` and ``price`` of the latest tick as of each trade.

    Timestamp ties use the highest price. The struct is null if the tick is older than ``max_age``.
    """
    market_prices = (
        filter_market_ticks(ticks)
        .groupBy("event_ts")
        .agg(F.max("last_price").alias("price"))
    )
    return asof_join(trades, checkpointed(market_prices), "event_ts", max_age, "market")


def compute_slippage(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each trade's price with the latest market tick as of the trade time."""
    return with_market_tick(trades, ticks).select(
        "transaction_id",
        "event_ts",
        "price",
        F.col("market.event_ts").alias("market_ts"),
        F.col("market.price").alias("market_price"),
        (F.col("price") / F.col("market.price")).alias("price_ratio"),
    )


def compare_to_market(
    trades: DataFrame,
    ticks: DataFrame,
    window_duration: timedelta = 15 * MINUTE,
    band: tuple[float, float] = (0.99, 1.01),
) -> DataFrame:
    """Compare each period's trade VWAP with the mean market price.

    The inputs are unioned and aggregated rather than joined. In streaming queries this keeps one
    state row per period, regardless of which input is ahead.
    """
    trade_amounts = _with_turnover(trades).select("event_ts", "volume", "turnover")
    market_prices = filter_market_ticks(ticks).select("event_ts", "last_price")
    ratio = F.col("trade_vwap") / F.col("market_price")
    return (
        union_by_name([trade_amounts, market_prices])
        .groupBy(period_start("event_ts", window_duration).alias("period_ts"))
        .agg(
            F.count("volume").alias("tx_count"),
            F.count("last_price").alias("tick_count"),
            (F.sum("turnover") / F.sum("volume")).alias("trade_vwap"),
            F.avg("last_price").alias("market_price"),
        )
        .filter(F.col("tx_count") > 0)
        .withColumn("off_market", ~ratio.between(*band))
    )
