"""Exchange polls: response parsing, envelope serialization and feed validation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.functions import tickers
from tapelake.functions.json_values import (
    parse_json_value,
    to_json_object,
    with_json_text,
)
from tapelake.functions.numbers import is_positive
from tapelake.functions.times import (
    MICROSECOND,
    day_of,
    event_text,
    file_stamp,
    hour_of,
    period_start,
    seconds_between,
)
from tapelake.operators.frames import with_columns_no_pushdown
from tapelake.schemas import ASSET_SYMBOL, PARSED_RESPONSE_FIELDS, TICK_SCHEMA_VERSION


def validate_exchanges(names: Iterable[str]) -> list[str]:
    """Normalize exchange names, raising ``ValueError`` if none are given or any is unknown."""
    selected = {name.strip().lower() for name in names} - {""}
    if not selected or not selected <= tickers.RESPONSE_FORMATS.keys():
        raise ValueError(
            f"Choose one or more of {', '.join(tickers.RESPONSE_FORMATS)}, not {sorted(selected)}."
        )
    return sorted(selected)


def _with_ticker(df: DataFrame, response: Column, response_text: Column) -> DataFrame:
    ticker = tickers.extract_ticker(F.col("exchange"), F.col("answer"), response_text)
    return df.withColumn("answer", response).withColumn("ticker", ticker)


def with_parsed_response(
    df: DataFrame, response: Column, response_text: Column
) -> DataFrame:
    """Add ``answer`` and the ``PARSED_RESPONSE_FIELDS``, using each row's ``exchange`` format.

    ``response`` is a variant and ``response_text`` is its raw JSON. On a parse error, the price
    and quote symbol are null.
    """
    exchange = F.col("exchange")
    ticker = F.col("ticker")
    raw_price = F.col("last")
    validated = (
        _with_ticker(df, response, response_text)
        .withColumn("last", tickers.raw_last_price(exchange, ticker))
        .withColumn(
            "parse_error",
            tickers.parse_error(exchange, F.col("answer"), ticker, raw_price),
        )
    )
    is_valid = F.col("parse_error").isNull()
    return with_columns_no_pushdown(
        validated,
        last_price=F.when(is_valid, tickers.parse_price(raw_price)),
        quote_symbol=F.when(is_valid, tickers.quote_symbol(exchange)),
        parse_error=F.col("parse_error"),
    ).drop("ticker", "last")


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each payload into ``PARSED_RESPONSE_FIELDS``, whether or not the fetch succeeded."""
    responses = with_json_text(repartition_if_small(polls), "payload")
    json_text = F.col("json_text")
    return with_parsed_response(responses, parse_json_value(json_text), json_text).drop(
        "json_text"
    )


def build_envelopes(polls: DataFrame, asset_symbol: str = ASSET_SYMBOL) -> DataFrame:
    """Add a single-line JSON ``envelope`` and its ``file_name`` to each poll.

    The payload is embedded verbatim, or as null if it is invalid JSON. In valid JSON, line breaks
    only occur between tokens, so stripping them does not change any value.
    """
    single_line_payload = F.replace(F.replace("payload", F.lit("\n")), F.lit("\r"))
    fields = {
        "asset_symbol": F.lit(asset_symbol),
        "exchange": F.col("exchange"),
        "url": F.col("url"),
        "event_ts": event_text(F.col("polled_at")),
        "parsed": F.struct(*PARSED_RESPONSE_FIELDS),
        "response": F.when(F.col("answer").isNotNull(), single_line_payload),
        "schema_version": F.lit(TICK_SCHEMA_VERSION),
    }
    envelope = to_json_object(fields, verbatim="response")
    prefix = F.lit(f"{asset_symbol.lower()}_api_")
    timestamp = file_stamp(F.col("polled_at"))
    file_name = F.concat(prefix, "exchange", F.lit("_"), timestamp, F.lit(".json"))
    return parse_polls(polls).withColumns(
        {"envelope": envelope, "file_name": file_name}
    )


def polls_to_ticks(polls: DataFrame) -> DataFrame:
    """Convert polls with a price to ticks, truncating to milliseconds to match their envelopes."""
    return (
        parse_polls(polls)
        .filter(F.col("last_price").isNotNull())
        .select(
            "poll_id",
            "exchange",
            "quote_symbol",
            period_start("polled_at", 1000 * MICROSECOND).alias("event_ts"),
            "last_price",
        )
    )


def fetch_count_aggregates() -> list[Column]:
    """Return aggregates for the ``scanned``, ``succeeded`` and ``failed`` poll counts."""
    return [
        F.count("*").alias("scanned"),
        F.count_if("fetch_ok").alias("succeeded"),
        F.count_if(~F.col("fetch_ok")).alias("failed"),
    ]


def build_validation_records(polls: DataFrame) -> DataFrame:
    """Return each poll's fetch status and parsed fields, excluding the payload."""
    id_cols = ("poll_id", "collector_id", "iteration", "exchange", "url")
    return parse_polls(polls).select(*id_cols, "fetch_ok", *PARSED_RESPONSE_FIELDS)


def summarize_validation(records: DataFrame) -> DataFrame:
    """Count outcomes per collector and iteration, with an exit code on the last iteration.

    A poll fails validation if its fetch failed or it has no price. The exit code is 2 if any poll
    in the collector's last iteration fails validation, and 0 otherwise.
    """
    is_invalid = ~F.col("fetch_ok") | F.col("last_price").isNull()
    iterations = records.groupBy("collector_id", "iteration").agg(
        *fetch_count_aggregates(), F.count_if(is_invalid).alias("validate_failed")
    )
    last_iterations = records.groupBy("collector_id").agg(
        F.max("iteration").alias("iteration"), F.lit(True).alias("is_last")
    )
    exit_code = F.when(
        F.col("is_last"), F.when(F.col("validate_failed") > 0, 2).otherwise(0)
    )
    joined = iterations.join(last_iterations, ["collector_id", "iteration"], "left")
    return joined.withColumn("exit_code", exit_code).drop("is_last")


def collector_paces(polls: DataFrame) -> DataFrame:
    """Summarize each collector's active time range, missed iterations and mean polling interval."""
    iteration = F.col("iteration")
    started_at = F.col("started_at")
    iterations = polls.groupBy("collector_id", iteration).agg(
        F.min("polled_at").alias("started_at"),
        F.max("polled_at").alias("ended_at"),
        *fetch_count_aggregates(),
    )
    interval_count = F.max(iteration) - F.min(iteration)
    elapsed = seconds_between(
        F.min_by(started_at, iteration), F.max_by(started_at, iteration)
    )
    return iterations.groupBy("collector_id").agg(
        F.min(started_at).alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count("*").alias("iteration_count"),
        (interval_count + 1 - F.count("*")).alias("missed_iterations"),
        F.sum("scanned").alias("poll_count"),
        F.sum("failed").alias("failed_count"),
        F.try_divide(elapsed, interval_count).alias("interval_seconds"),
        F.max(seconds_between(started_at, F.col("ended_at"))).alias("slowest_seconds"),
    )


def daily_feed_outcomes(polls: DataFrame) -> DataFrame:
    """Compute the count and share of each poll outcome per day and exchange."""
    error = F.col("parse_error")
    outcome = (
        F.when(~F.col("fetch_ok"), "fetch_failed")
        .when(error.isNotNull(), F.substring_index(error, "=", 1))
        .when(F.col("last_price").isNull(), "no_price")
        .otherwise("ok")
    )
    counts = (
        parse_polls(polls)
        .groupBy(day_of("polled_at"), "exchange", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("poll_count"),
            F.count_distinct("collector_id").alias("collector_count"),
        )
    )
    feed_total = F.sum("poll_count").over(Window.partitionBy("day_ts", "exchange"))
    return counts.withColumn("share", F.col("poll_count") / feed_total)


def hourly_bid_ask_spreads(polls: DataFrame) -> DataFrame:
    """Compute the mean and maximum bid-ask spread in basis points per exchange and hour.

    Crossed quotes are excluded from the spreads and reported in ``crossed_count``.
    """
    exchange = F.col("exchange")
    ticker = F.col("ticker")
    json_text = F.col("json_text")
    responses = with_json_text(
        repartition_if_small(polls.filter("fetch_ok")), "payload"
    )
    quotes = with_columns_no_pushdown(
        _with_ticker(responses, parse_json_value(json_text), json_text),
        bid=tickers.bid_price(exchange, ticker),
        ask=tickers.ask_price(exchange, ticker),
    ).filter(is_positive("bid") & is_positive("ask"))
    bid, ask = F.col("bid"), F.col("ask")
    spread = F.when(bid <= ask, 20000 * (ask - bid) / (ask + bid))
    return quotes.groupBy("exchange", hour_of("polled_at")).agg(
        F.count("*").alias("quote_count"),
        F.count_if(bid > ask).alias("crossed_count"),
        F.avg(spread).alias("avg_spread_bps"),
        F.max(spread).alias("max_spread_bps"),
    )
