"""Point-in-time market price for each minute, robust to isolated outlier ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpoint_lookup
from tapelake.functions.tickers import RESPONSE_FORMATS
from tapelake.functions.times import DAY, MINUTE, interval, period_start
from tapelake.models.fitting import bounded_log_ratio
from tapelake.operators.asof import asof_join
from tapelake.operators.price_series import bucket_by_period
from tapelake.operators.quantiles import lower_medians

_DOLLAR_QUOTES = sorted({fmt.quote_symbol for fmt in RESPONSE_FORMATS.values()})
_LEVEL_WINDOW_MINUTES = 9
_MAX_DRIFT = 0.02


def with_market_features(
    trades: DataFrame, ticks: DataFrame, max_age: timedelta = 2 * DAY
) -> DataFrame:
    """Add the market ``level`` and ``drift``, using only ticks from before each trade's minute.

    ``level`` is the intraday rolling median of per-minute prices, or null if the latest price is
    older than ``max_age``. ``drift`` is the log return from the level to the latest price, or 0 if
    it exceeds the outlier threshold.
    """
    bucketed_trades = trades.withColumn("minute_ts", period_start("event_ts", MINUTE))
    minutes = bucketed_trades.select("minute_ts").distinct()
    asof_levels = asof_join(
        minutes, _compute_market_levels(ticks), "minute_ts", max_age, "market"
    )
    market_features = checkpoint_lookup(
        asof_levels.select("minute_ts", "market.level", "market.drift")
    )
    return bucketed_trades.join(market_features, "minute_ts").drop("minute_ts")


def _compute_market_levels(ticks: DataFrame) -> DataFrame:
    minute = F.col("minute_ts")
    recent_prices = F.col("recent")
    dollar_ticks = ticks.filter(F.col("quote_symbol").isin(_DOLLAR_QUOTES))
    prices = lower_medians(
        bucket_by_period(dollar_ticks, MINUTE, "minute_ts"), ["minute_ts"], "last_price"
    )
    day_window = Window.partitionBy(minute.cast("date")).orderBy(minute)
    trailing_prices = F.collect_list("median").over(
        day_window.rowsBetween(1 - _LEVEL_WINDOW_MINUTES, 0)
    )
    level = F.get(recent_prices, F.shiftright(F.size(recent_prices) - 1, 1))
    drift = bounded_log_ratio(F.col("median"), level, _MAX_DRIFT)
    return prices.withColumn("recent", F.sort_array(trailing_prices)).select(
        (minute + interval(MINUTE)).alias("minute_ts"),
        level.alias("level"),
        F.coalesce(drift, F.lit(0.0)).alias("drift"),
    )
