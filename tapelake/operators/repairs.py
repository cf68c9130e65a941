"""Improved price estimates for trades that the silver layer imputes with the batch mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.numbers import is_positive
from tapelake.operators.cleaning import is_tick, is_trade
from tapelake.operators.records import parse_records
from tapelake.operators.trade_prices import TRADE_QUOTE, with_market_tick
from tapelake.schemas import TICK_FIELDS, TRADE_FIELDS

# Notionals are rounded to cents, so smaller values are too imprecise to derive a price from.
_MIN_RELIABLE_NOTIONAL = 1.0


def infer_missing_prices(bronze: DataFrame) -> DataFrame:
    """Estimate a price for each trade record that is missing one.

    Uses notional divided by volume, falling back to the market price as of the trade time.
    ``source`` records the method used. Both it and ``repaired_price`` are null if neither applies.
    """
    records = parse_records(bronze, (*TRADE_FIELDS, *TICK_FIELDS)).withColumns(
        {
            "is_unpriced": is_trade() & F.col("price").isNull(),
            "is_market": is_tick() & (F.col("quote_symbol") == TRADE_QUOTE),
        }
    )
    relevant_records = checkpointed(
        records.filter("is_unpriced OR is_market").drop("content", "url")
    )
    has_reliable_notional = is_positive("notional") & (
        F.col("notional") >= _MIN_RELIABLE_NOTIONAL
    )
    implied_price = F.when(
        has_reliable_notional & is_positive("volume"),
        F.col("notional") / F.col("volume"),
    )
    market_price = F.col("market.price")
    return with_market_tick(
        relevant_records.filter("is_unpriced"), relevant_records.filter("is_market")
    ).select(
        "file_path",
        "transaction_id",
        "event_ts",
        implied_price.alias("implied_price"),
        market_price.alias("market_price"),
        F.coalesce(implied_price, market_price).alias("repaired_price"),
        F.when(implied_price.isNotNull(), "notional")
        .when(market_price.isNotNull(), "market")
        .alias("source"),
    )
