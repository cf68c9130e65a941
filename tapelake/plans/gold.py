"""Plans that compute and publish the gold rollups."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapelake.functions.times import DAY, DateRange
from tapelake.jobs import bronze, cycle, gold, increments, polling
from tapelake.lake import Lake
from tapelake.operators import rollups, views
from tapelake.plans.defaults import INCREMENT_STARTS
from tapelake.schemas import SERIES_KEYS
from tapelake.sources.inputs import read_input
from tapelake.sources.landing import Landing

log = logging.getLogger(__name__)


def trades_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price, total volume, total notional and trade count per hour."""
    return rollups.hourly_trades(read_input(spark, data_dir, "trades"))


def trades_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price, total volume, total notional and trade count per day."""
    return rollups.daily_trades(read_input(spark, data_dir, "trades"))


def trades_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by day and the user's registered country."""
    read = partial(read_input, spark, data_dir)
    return rollups.daily_trades_by_country(read("trades"), read("user_registry"))


def price_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, min and max price and tick count per hour, exchange and quote."""
    return rollups.hourly_prices(read_input(spark, data_dir, "price_ticks"))


def price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, min and max price and tick count per day, exchange and quote."""
    return rollups.daily_prices(read_input(spark, data_dir, "price_ticks"))


def gold_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three trade rollups as SQL views and return their union."""
    read = partial(read_input, spark, data_dir)
    registered_views = views.register_views(read("trades"), read("user_registry"))
    keys = ("view_name", "period_ts", "country_code")
    measures = ("avg_price", "total_volume", "total_notional", "tx_count")
    return rollups.union_rollups("view_name", registered_views).select(*keys, *measures)


def gold_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full gold refresh and return the stored rows of all five tables."""
    lake = Lake.scratch(spark)
    read = partial(read_input, spark, data_dir)
    log.info(
        "%s",
        gold.refresh_gold(
            lake, read("trades"), read("price_ticks"), read("user_registry")
        ),
    )
    return _read_all_gold_rows(lake)


def lake_cycle_job(
    spark: SparkSession, data_dir: str, files_per_cycle: int | None = None
) -> DataFrame:
    """Run bronze, silver and gold until landing is drained, and return the final gold rows."""
    read = partial(read_input, spark, data_dir)
    lake = Lake.scratch(spark, read("bronze_files"))
    landing = Landing(f"{data_dir}/landing_files.parquet", "table")
    cycle.run_until_drained(
        lake, landing, partial(read, "user_registry"), files_per_cycle
    )
    return _read_all_gold_rows(lake)


def polls_to_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw exchange responses through landing, bronze and silver into hourly gold prices."""
    lake = Lake.scratch(spark)
    read = partial(read_input, spark, data_dir)
    landing = Landing(lake.path("landing"), "bundles")
    log.info("%s", polling.deliver_envelopes(read("exchange_polls"), landing.path))
    cycle.run_until_drained(lake, landing, partial(read, "user_registry"))
    return lake.gold("price_hourly").read()


def gold_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from bronze, ingest landing, then update gold incrementally from the new files."""
    read = partial(read_input, spark, data_dir)
    lake = Lake.scratch(spark, read("bronze_files"))
    log.info("%s", increments.refresh_incrementally(lake, read("user_registry")))
    bronze.ingest(lake, read("landing_files"))
    log.info("%s", increments.refresh_incrementally(lake, read("user_registry")))
    return _read_all_gold_rows(lake)


def gold_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    increment_starts: Sequence[date] = INCREMENT_STARTS,
) -> DataFrame:
    """Build the hourly rollup from an initial load, then merge in each incremental batch."""
    lake = Lake.scratch(spark)
    trades = read_input(spark, data_dir, "trades")
    start_dates = [date.min, *increment_starts]
    end_dates = [*(start - DAY for start in increment_starts), date.max]
    for batch_id, arrival_range in enumerate(map(DateRange, start_dates, end_dates)):
        increments.add_trades(
            lake, trades.filter(arrival_range.covers("arrived_at")), batch_id
        )
    return increments.running_hourly(lake).figures()


def _read_all_gold_rows(lake: Lake) -> DataFrame:
    count_renames = {"tx_count": "row_count", "tick_count": "row_count"}
    published = gold.read_published_tables(lake)
    tables = {
        name: df.withColumnsRenamed(count_renames) for name, df in published.items()
    }
    keys = ("table_name", "period_ts", "country_code", *SERIES_KEYS)
    price_columns = ("avg_price", "min_price", "max_price")
    total_columns = ("total_volume", "total_notional", "row_count")
    return rollups.union_rollups("table_name", tables).select(
        *keys, *price_columns, *total_columns
    )
