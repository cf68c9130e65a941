"""Forecast each exchange's next-minute price from recent prices across all exchanges."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.numbers import clip
from tapelake.functions.times import DAY, MINUTE, interval, utc_literal
from tapelake.models.fitting import fit_ridge_weights, bounded_log_ratio
from tapelake.operators.asof import asof_join
from tapelake.operators.cross_market import minute_prices

# Absolute log returns above this threshold are treated as bad ticks rather than real price moves.
_MAX_LOG_RETURN = 0.03


def _with_lag_features(prices: DataFrame) -> DataFrame:
    """Add lag features using only data available before each minute.

    ``anchor`` is the exchange's previous price, or the median of its last three if that price was
    a spike. ``reversion`` is the log return from the anchor to that median, and ``gap`` is the log
    return from the anchor to the latest geometric mean price of the other exchanges.
    """
    minute = F.col("minute_ts")
    prev_price = F.col("baseline_price")
    exchange_window = Window.partitionBy("exchange").orderBy(minute)
    price_lags = [F.lag("price", offset).over(exchange_window) for offset in (1, 2, 3)]
    lagged = prices.withColumns(
        {
            "baseline_price": price_lags[0],
            "last_minute": F.lag(minute).over(exchange_window),
            "usual": F.coalesce(F.sort_array(F.array(*price_lags))[1], price_lags[0]),
        }
    ).filter(prev_price.isNotNull())

    market = prices.groupBy(minute.alias("quoted_at")).agg(
        F.round(F.sum(F.log("price")), 9).alias("log_sum"),
        F.count("*").alias("exchanges"),
    )
    lagged_market = market.withColumn(
        "minute_ts", F.col("quoted_at") + interval(MINUTE)
    )
    in_market = (F.col("market.quoted_at") == F.col("last_minute")).cast("int")
    peer_price = F.exp(
        F.try_divide(
            F.col("market.log_sum") - in_market * F.log(prev_price),
            F.col("market.exchanges") - in_market,
        )
    )
    anchor = F.col("anchor")
    rolling_median = F.col("usual")
    is_spike = bounded_log_ratio(prev_price, rolling_median, _MAX_LOG_RETURN).isNull()
    return (
        asof_join(lagged, lagged_market, "minute_ts", DAY, "market")
        .withColumn("anchor", F.when(is_spike, rolling_median).otherwise(prev_price))
        .withColumn(
            "gap",
            F.coalesce(
                bounded_log_ratio(peer_price, anchor, _MAX_LOG_RETURN), F.lit(0.0)
            ),
        )
        .withColumn(
            "reversion", bounded_log_ratio(rolling_median, anchor, _MAX_LOG_RETURN)
        )
        .select("exchange", minute, "price", prev_price, anchor, "gap", "reversion")
    )


def forecast_holdout_prices(ticks: DataFrame, split_date: date) -> DataFrame:
    """Train on the minutes before ``split_date`` and forecast the remaining minutes.

    Weights are fitted per exchange, so an exchange that lags the market gets a high ``gap``
    weight and one that leads it gets a lower weight.
    """
    gap = F.col("gap")
    reversion = F.col("reversion")
    log_return = F.col("move")
    features = checkpointed(_with_lag_features(minute_prices(ticks)))
    is_train = F.col("minute_ts") < utc_literal(split_date)
    weights = (
        features.withColumn(
            "move", bounded_log_ratio(F.col("price"), F.col("anchor"), _MAX_LOG_RETURN)
        )
        .filter(is_train & log_return.isNotNull())
        .groupBy("exchange")
        .agg(
            fit_ridge_weights(log_return, gap, reversion, penalty=1e-4).alias("weights")
        )
    )
    predicted_return = F.col("weights")[0] * gap + F.col("weights")[1] * reversion
    price_multiplier = F.exp(
        F.coalesce(clip(predicted_return, _MAX_LOG_RETURN), F.lit(0.0))
    )
    holdout = features.filter(~is_train).join(weights, "exchange", "left")
    return holdout.select(
        "exchange",
        "minute_ts",
        F.col("price").alias("actual_price"),
        "baseline_price",
        (F.col("anchor") * price_multiplier).alias("predicted_price"),
    )
