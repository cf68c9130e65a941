"""Plans that process raw exchange polls."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tapelake.jobs import polling
from tapelake.lake import Lake
from tapelake.operators import polls
from tapelake.schemas import PARSED_RESPONSE_FIELDS
from tapelake.sources.inputs import read_input

log = logging.getLogger(__name__)


def ticker_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each poll response into a last price and quote symbol, or a parse error."""
    parsed = polls.parse_polls(read_input(spark, data_dir, "exchange_polls"))
    return parsed.select("poll_id", "exchange", *PARSED_RESPONSE_FIELDS)


def poll_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a standard JSON envelope to landing for each poll and return the stored envelopes."""
    landing_dir = Lake.scratch(spark).path("landing")
    delivery = polling.deliver_envelopes(
        read_input(spark, data_dir, "exchange_polls"), landing_dir
    )
    log.info("%s", delivery)
    return polling.read_envelopes(spark, delivery.path)


def poll_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all polls and return the counts and exit code for each collector iteration."""
    lake = Lake.scratch(spark)
    log.info(
        "%s",
        polling.validate_polls(lake, read_input(spark, data_dir, "exchange_polls")),
    )
    return lake.audit("poll_iterations").read()


def collector_paces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each collector met its polling interval or skipped or overran iterations."""
    return polls.collector_paces(read_input(spark, data_dir, "exchange_polls"))


def feed_errors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily reliability of each exchange feed, broken down by failure type."""
    return polls.daily_feed_outcomes(read_input(spark, data_dir, "exchange_polls"))


def bid_ask_spread_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly bid-ask spreads per exchange from raw responses, as silver drops book data."""
    return polls.hourly_bid_ask_spreads(read_input(spark, data_dir, "exchange_polls"))
