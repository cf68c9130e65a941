"""Silver to gold: trade and price rollups.

Each rollup is computed in two steps. The first produces *totals*: partial aggregates (sums, counts,
min and max) that can be merged from hours into days, from users into countries, or from new data
into an existing table. The second derives the published metrics, computing the mean last.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed, fits_broadcast, run_concurrently
from tapelake.functions.times import day_of, hour_of
from tapelake.operators.frames import union_with_label
from tapelake.schemas import SERIES_KEYS

TRADE_TABLES = ("hourly", "daily", "country_daily")
PRICE_TABLES = ("price_hourly", "price_daily")

# The merge function for each partial aggregate column.
_MERGE_FUNCTIONS = {
    "price_sum": F.sum,
    "observed_sum": F.sum,
    "observed_count": F.sum,
    "min_price": F.min,
    "max_price": F.max,
    "total_volume": F.sum,
    "total_notional": F.sum,
    "tx_count": F.sum,
    "tick_count": F.sum,
    "last_increment": F.max,
}


def trade_totals(trades: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate trades into mergeable totals per key."""
    return trades.groupBy(*keys).agg(
        F.sum("price").alias("price_sum"),
        F.sum("volume").alias("total_volume"),
        F.sum("notional").alias("total_notional"),
        F.count("*").alias("tx_count"),
    )


def price_totals(ticks: DataFrame, period: Column) -> DataFrame:
    """Aggregate ticks into mergeable totals per period and series. Quote currencies stay separate."""
    return ticks.groupBy(period, *SERIES_KEYS).agg(
        F.sum("last_price").alias("price_sum"),
        F.min("last_price").alias("min_price"),
        F.max("last_price").alias("max_price"),
        F.count("*").alias("tick_count"),
    )


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge trade or price totals per key."""
    agg_exprs = [
        _MERGE_FUNCTIONS[name](name).alias(name)
        for name in totals.columns
        if name in _MERGE_FUNCTIONS
    ]
    return totals.groupBy(*keys).agg(*agg_exprs)


def figures(totals: DataFrame) -> DataFrame:
    """Finalize trade or price totals by replacing ``price_sum`` with ``avg_price``."""
    count_col = "tx_count" if "tx_count" in totals.columns else "tick_count"
    averaged = totals.withColumn("price_sum", F.col("price_sum") / F.col(count_col))
    return averaged.withColumnRenamed("price_sum", "avg_price")


def country_totals(
    trades: DataFrame, users: DataFrame, period: Column, how: str = "inner"
) -> DataFrame:
    """Aggregate trades per period and country. A left join keeps unknown users under a null country.

    The users dimension is broadcast if it is small enough. Otherwise, trades are pre-aggregated
    to one row per user and period to avoid skew in the join.
    """
    users = users.select("user_id", "country_code")
    if fits_broadcast(users):
        return trade_totals(
            trades.join(F.broadcast(users), "user_id", how), period, "country_code"
        )
    user_totals = trade_totals(trades, period, "user_id")
    return merge_totals(
        user_totals.join(users, "user_id", how), user_totals.columns[0], "country_code"
    )


def hourly_trades(trades: DataFrame) -> DataFrame:
    """Return the mean price, total volume, total notional and trade count per hour."""
    return figures(trade_totals(trades, hour_of("event_ts")))


def daily_trades(trades: DataFrame) -> DataFrame:
    """Return the mean price, total volume, total notional and trade count per day."""
    return figures(trade_totals(trades, day_of("event_ts")))


def daily_trades_by_country(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Return the daily trade metrics per country, for registered users only."""
    return figures(country_totals(trades, users, day_of("event_ts")))


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """Return the mean, min and max price and tick count per hour, exchange and quote currency."""
    return figures(price_totals(ticks, hour_of("event_ts")))


def daily_prices(ticks: DataFrame) -> DataFrame:
    """Return the mean, min and max price and tick count per day, exchange and quote currency."""
    return figures(price_totals(ticks, day_of("event_ts")))


def prices_by_grain(ticks: DataFrame) -> DataFrame:
    """Compute the hourly and daily price rollups in one scan, labeled by ``grain``."""
    hourly_totals = price_totals(ticks, hour_of("event_ts")).select(
        "*", day_of("hour_ts")
    )
    periods = F.create_map(F.lit("hour"), "hour_ts", F.lit("day"), "day_ts")
    exploded = hourly_totals.select("*", F.explode(periods).alias("grain", "period_ts"))
    return figures(merge_totals(exploded, "grain", "period_ts", *SERIES_KEYS))


def build_gold_tables(
    trades: DataFrame, ticks: DataFrame | None, users: DataFrame
) -> dict[str, DataFrame]:
    """Build all rollups by name in one scan per input. Skips price rollups if ``ticks`` is None."""
    hour = hour_of("event_ts")
    hourly_totals = {"trades": country_totals(trades, users, hour, how="left")}
    if ticks is not None:
        hourly_totals["prices"] = price_totals(ticks, hour)
    checkpoint_jobs = {
        name: partial(checkpointed, totals) for name, totals in hourly_totals.items()
    }
    materialized = run_concurrently(trades.sparkSession, checkpoint_jobs)
    return roll_up_hourly_totals(
        materialized["trades"], materialized.get("prices"), materialized["trades"]
    )


def roll_up_hourly_totals(
    trades: DataFrame, prices: DataFrame | None, countries: DataFrame
) -> dict[str, DataFrame]:
    """Merge hourly trade, price and country totals into all rollups, keyed by name."""
    day = day_of("hour_ts")
    known_countries = countries.filter(F.col("country_code").isNotNull())
    totals = {
        "hourly": merge_totals(trades, "hour_ts"),
        "daily": merge_totals(trades, day),
        "country_daily": merge_totals(known_countries, day, "country_code"),
    }
    if prices is not None:
        totals |= {
            "price_hourly": prices,
            "price_daily": merge_totals(prices, day, *SERIES_KEYS),
        }
    return {name: figures(df) for name, df in totals.items()}


def union_rollups(label: str, rollups: Mapping[str, DataFrame]) -> DataFrame:
    """Union rollups of any grain, renaming their period columns to ``period_ts``."""
    column_mapping = {"hour_ts": "period_ts", "day_ts": "period_ts"}
    renamed = {
        name: df.withColumnsRenamed(column_mapping) for name, df in rollups.items()
    }
    return union_with_label(label, renamed)
