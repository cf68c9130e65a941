"""Streaming jobs for trades and user updates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapelake.functions.times import day_of
from tapelake.jobs.increments import RunningTotals
from tapelake.jobs.users import UserDimension
from tapelake.lake import DISTINCT_TRADES, Lake
from tapelake.operators.rollups import country_totals
from tapelake.operators.trade_prices import compare_to_market
from tapelake.operators.trade_quality import DEDUP_COLUMNS, deduplicate_deliveries
from tapelake.sources.tables import Batch
from tapelake.streaming.sinks import for_each_batch, start_overwrite_sink

MARKET_COMPARISON = "trades_versus_market"


def live_country_daily(lake: Lake) -> RunningTotals:
    """Return the daily country rollup maintained by ``start_country_rollup``."""
    return RunningTotals(lake, "live_country_daily", ["day_ts", "country_code"])


def start_country_rollup(
    lake: Lake, trades: DataFrame, users: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Merge each batch of trades into the daily country rollup. Late trades are never dropped."""
    rollup = live_country_daily(lake)

    def update_rollup(batch_df: DataFrame, batch: Batch) -> None:
        rollup.add(country_totals(batch_df, users, day_of("event_ts")), batch)

    projected_df = trades.select("user_id", "event_ts", "price", "volume", "notional")
    return for_each_batch(
        projected_df, lake, "live_country_daily", update_rollup, every
    )


def start_deduplication(
    lake: Lake, trades: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate trades into the silver table ``DISTINCT_TRADES``, with no limit on lateness.

    The table itself serves as the deduplication state: duplicates share an event date, so each
    batch is checked against only its date partitions. A state store would grow without bound.
    """
    table = lake.silver(DISTINCT_TRADES)

    def append_new(batch_df: DataFrame, batch: Batch) -> None:
        existing_df = (
            table.read(table.partitions_of(batch_df)) if table.exists() else None
        )
        table.append(deduplicate_deliveries(batch_df, existing_df), batch)
        table.pack()

    return for_each_batch(
        trades.select(*DEDUP_COLUMNS), lake, DISTINCT_TRADES, append_new, every
    )


def start_market_comparison(
    lake: Lake, trades: DataFrame, ticks: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Refresh the gold table ``MARKET_COMPARISON`` whenever either stream has new data."""
    return start_overwrite_sink(
        compare_to_market(trades, ticks), lake, MARKET_COMPARISON, every
    )


def start_user_upserts(
    lake: Lake, updates: DataFrame, registry: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each batch into the user dimension, initializing it from ``registry`` if missing."""
    dimension = UserDimension(lake)
    dimension.create_if_missing(registry)
    return for_each_batch(
        updates, lake, "users", lambda df, _: dimension.upsert(df), every
    )
