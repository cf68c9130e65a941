"""Plans that build, repair and audit the silver tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.times import DateRange, day_of, utc_literal
from tapelake.jobs import silver
from tapelake.lake import Lake
from tapelake.operators import bronze_audits, cleaning, repairs
from tapelake.plans.defaults import BACKFILL_PERIOD, LAST_WEEK_START
from tapelake.schemas import TICK_FIELDS, TRADE_FIELDS
from tapelake.sources.inputs import read_input

log = logging.getLogger(__name__)


def _create_lake_from_bronze(spark: SparkSession, data_dir: str) -> Lake:
    return Lake.scratch(spark, read_input(spark, data_dir, "bronze_files"))


def silver_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver trade table from bronze, imputing missing prices, and return it."""
    lake = _create_lake_from_bronze(spark, data_dir)
    log.info("%s", silver.refresh_trades(lake))
    return lake.silver("trades").read().select(*TRADE_FIELDS)


def silver_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver tick table from bronze envelopes and return it."""
    lake = _create_lake_from_bronze(spark, data_dir)
    log.info("%s", silver.refresh_ticks(lake))
    return lake.silver("ticks").read().select(*TICK_FIELDS)


def silver_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full silver refresh and return a daily summary of its three stored outputs."""
    lake = _create_lake_from_bronze(spark, data_dir)
    report = silver.refresh(lake)
    log.info("%s", report)
    return silver.describe_outputs(lake).withColumn("run_id", F.lit(report.run_id))


def silver_ticks_backfill(
    spark: SparkSession, data_dir: str, dates: DateRange = BACKFILL_PERIOD
) -> DataFrame:
    """Backfill ticks for ``dates`` from bronze and return a daily summary of the whole table."""
    lake = _create_lake_from_bronze(spark, data_dir)
    ticks = lake.silver("ticks")
    ticks.replace(read_input(spark, data_dir, "price_ticks"))
    log.info("%s", silver.backfill_ticks(lake, dates))
    return (
        ticks.read()
        .groupBy(day_of("event_ts"), "exchange")
        .agg(F.count("*").alias("tick_count"), F.avg("last_price").alias("avg_price"))
        .withColumn("rebuilt", dates.covers("day_ts"))
    )


def silver_trades_merge(
    spark: SparkSession, data_dir: str, first_load_until: date = LAST_WEEK_START
) -> DataFrame:
    """Run an initial load, merge in later arrivals, and return one row per transaction."""
    lake = Lake.scratch(spark)
    trades = read_input(spark, data_dir, "trades")
    in_initial_load = F.col("arrived_at") < utc_literal(first_load_until)
    for batch in (trades.filter(in_initial_load), trades.filter(~in_initial_load)):
        log.info("%s", silver.merge_trades(lake, batch))
    return silver.current_trades(lake).read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze files rejected by both silver tables and return the rejection reasons."""
    lake = _create_lake_from_bronze(spark, data_dir)
    log.info("%s", silver.publish_quarantine(lake))
    return lake.audit("quarantine").read().drop("content")


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined records that were rejected only for their timestamp format."""
    lake = _create_lake_from_bronze(spark, data_dir)
    with silver.parsed_bronze(lake) as parsed:
        log.info("%s", silver.refresh(lake, parsed))
        return silver.replay_quarantine(lake, parsed)


def imputation_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputing missing prices with the batch mean shifts the daily average price."""
    return cleaning.daily_imputation_impact(read_input(spark, data_dir, "bronze_files"))


def trade_price_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each missing trade price from the trade's notional or the market price."""
    return repairs.infer_missing_prices(read_input(spark, data_dir, "bronze_files"))


def envelope_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find envelopes whose parsed values change when the raw response is reparsed."""
    return bronze_audits.find_reparse_mismatches(
        read_input(spark, data_dir, "bronze_files")
    )
