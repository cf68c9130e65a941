"""Data quality checks for trades: versions, notionals, coverage, late arrivals and restatements."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.numbers import is_finite, notional_in_cents
from tapelake.functions.times import DAY, HOUR, day_of, interval, seconds_between
from tapelake.operators.frames import union_with_label, with_columns_no_pushdown
from tapelake.operators.narrowing import semi_join
from tapelake.operators.quantiles import percentile_rank, values_at_ranks
from tapelake.operators.rollups import trade_totals

DEDUP_COLUMNS = ("transaction_id", "user_id", "price", "volume", "notional", "event_ts")
# The current version of a transaction is the one that sorts highest by these columns.
VERSION_ORDER = ("arrived_at", "event_ts", "price", "volume", "notional", "user_id")
LATE_ARRIVAL_THRESHOLD = 2 * HOUR

_NOTIONAL_CHECK_LIMIT = 1e9
_NOTIONAL_TOLERANCE = 0.015


def deduplicate_deliveries(trades: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Deduplicate ``trades`` and drop rows already in ``existing``. Amendments count as new rows.

    Only the ``existing`` rows whose transaction ID appears in ``trades`` are shuffled.
    """
    deduplicated = trades.select(*DEDUP_COLUMNS).distinct()
    if existing is None:
        return deduplicated
    return deduplicated.subtract(
        semi_join(existing.select(*DEDUP_COLUMNS), trades, ["transaction_id"])
    )


def find_amendments(trades: DataFrame) -> DataFrame:
    """Find transactions with conflicting deliveries and list the fields that changed.

    A field has changed if its min and max differ or it is null in only some deliveries. This
    avoids collecting a transaction's rows, however many times it is delivered.
    """

    def name_if_changed(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partially_null | (F.min(name) != F.max(name)), name)

    return (
        trades.groupBy("transaction_id")
        .agg(
            F.count("*").alias("delivery_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.concat_ws(",", *map(name_if_changed, DEDUP_COLUMNS[1:])).alias(
                "changed_fields"
            ),
        )
        .filter(F.col("changed_fields") != "")
    )


def find_notional_mismatches(trades: DataFrame) -> DataFrame:
    """Find trades whose notional is missing or differs from price * volume by more than a cent."""
    price = F.col("price")
    volume = F.col("volume")
    notional = F.col("notional")
    in_range = trades.filter(
        (F.abs(price) < _NOTIONAL_CHECK_LIMIT) & (F.abs(volume) < _NOTIONAL_CHECK_LIMIT)
    )

    # Decimal arithmetic is slow, so rule out most trades using doubles first. The margin covers
    # half a cent of rounding plus the maximum error from rounding the factors to nine decimals.
    error_margin = 0.006 + 1e-9 * (F.abs(price) + F.abs(volume) + F.abs(price * volume))
    within_tolerance = (
        F.abs(notional - price * volume) + error_margin < _NOTIONAL_TOLERANCE
    )
    candidates = with_columns_no_pushdown(
        in_range.filter(notional.isNull() | ~within_tolerance),
        expected_notional=notional_in_cents(price, volume),
    )
    is_mismatch = F.abs(notional - F.col("expected_notional")) > _NOTIONAL_TOLERANCE
    problem = F.when(notional.isNull(), "missing").when(
        ~is_finite("notional") | is_mismatch, "mismatch"
    )
    output_columns = (
        "transaction_id",
        "event_ts",
        "price",
        "volume",
        "notional",
        "expected_notional",
    )
    return candidates.filter(problem.isNotNull()).select(
        *output_columns, problem.alias("problem")
    )


def daily_country_coverage(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize daily trading by whether the country rollup can map the user to a country."""
    user_totals = trade_totals(trades, day_of("event_ts"), "user_id")
    registered_users = users.select("user_id", F.lit("registered").alias("standing"))
    unmatched_reason = F.when(F.col("user_id").isNull(), "no_user").otherwise(
        "unregistered"
    )
    coverage_totals = (
        user_totals.join(registered_users, "user_id", "left")
        .groupBy("day_ts", F.coalesce("standing", unmatched_reason).alias("coverage"))
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.count("user_id").alias("user_count"),
            F.sum("total_notional").alias("total_notional"),
        )
    )
    day_total = F.sum("tx_count").over(Window.partitionBy("day_ts"))
    return coverage_totals.withColumn("tx_share", F.col("tx_count") / day_total)


def daily_arrival_lags(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize ingestion lag (seconds from event time to arrival) per source and day."""
    lag, keys = F.col("lag"), ["source", "day_ts"]
    timestamps = {
        name: df.select("event_ts", "arrived_at") for name, df in sources.items()
    }
    lags = union_with_label("source", timestamps).select(
        "source",
        day_of("event_ts"),
        seconds_between(F.col("event_ts"), F.col("arrived_at")).alias("lag"),
    )
    counts = lags.groupBy(*keys).agg(
        F.count_if(lag < 0).alias("early_count"),
        F.count_if(lag > LATE_ARRIVAL_THRESHOLD.total_seconds()).alias("late_count"),
        F.max(lag).alias("max_lag"),
    )
    ranks = {"p50_lag": percentile_rank(50), "p99_lag": percentile_rank(99)}
    percentiles = values_at_ranks(lags, keys, "lag", ranks, bin_width=1e-3)
    return counts.join(percentiles, keys).select(
        *keys, "row_count", "early_count", "late_count", *ranks, "max_lag"
    )


def find_restated_days(trades: DataFrame, publish_delay: timedelta = HOUR) -> DataFrame:
    """Find days that received trades after first publication, with their initial and final metrics.

    A day is first published ``publish_delay`` after it ends.
    """
    is_on_time = F.col("arrived_at") < F.col("day_ts") + interval(DAY + publish_delay)
    return (
        trades.select("*", day_of("event_ts"))
        .groupBy("day_ts")
        .agg(
            F.count_if(is_on_time).alias("first_tx_count"),
            F.count("*").alias("final_tx_count"),
            F.avg(F.when(is_on_time, F.col("price"))).alias("first_avg_price"),
            F.avg("price").alias("final_avg_price"),
            F.sum(F.when(is_on_time, F.col("notional"))).alias("first_notional"),
            F.sum("notional").alias("final_notional"),
            F.max("arrived_at").alias("settled_at"),
        )
        .filter(F.col("first_tx_count") < F.col("final_tx_count"))
    )
