"""Plans that fit models. Forecasts are evaluated on a holdout period and their errors reported."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapelake.jobs.reports import publish_estimates
from tapelake.lake import Lake
from tapelake.models import activity, anomalies, next_price, segments, trade_price
from tapelake.plans.defaults import LAST_WEEK_START
from tapelake.sources.inputs import read_input


def trade_price_model(
    spark: SparkSession, data_dir: str, split: date = LAST_WEEK_START
) -> DataFrame:
    """Estimate the price of each trade on or after ``split`` using only market ticks."""
    read = partial(read_input, spark, data_dir)
    estimates = trade_price.estimate_holdout_prices(
        read("trades"), read("price_ticks"), split
    )
    columns = ("price", "predicted_price", "baseline_price")
    return publish_estimates(
        Lake.scratch(spark), "trade_price_estimates", estimates, *columns
    )


def activity_forecast(
    spark: SparkSession, data_dir: str, split: date = LAST_WEEK_START
) -> DataFrame:
    """Forecast hourly trade counts for the week starting at ``split`` from the preceding weeks."""
    forecasts = activity.forecast_next_week(
        read_input(spark, data_dir, "trades"), split
    )
    columns = ("actual_count", "predicted_count", "baseline_count")
    return publish_estimates(
        Lake.scratch(spark), "activity_forecast", forecasts, *columns
    )


def price_forecast(
    spark: SparkSession, data_dir: str, split: date = LAST_WEEK_START
) -> DataFrame:
    """Forecast one-minute prices per exchange from ``split`` onward, each from earlier ticks."""
    forecasts = next_price.forecast_holdout_prices(
        read_input(spark, data_dir, "price_ticks"), split
    )
    columns = ("actual_price", "predicted_price", "baseline_price")
    return publish_estimates(Lake.scratch(spark), "price_forecast", forecasts, *columns)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traders into four segments by trade frequency and size."""
    return segments.segment_traders(read_input(spark, data_dir, "trades"))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trade an anomaly score, used to rank trades for review."""
    read = partial(read_input, spark, data_dir)
    return anomalies.score_trades(read("trades"), read("price_ticks"))
