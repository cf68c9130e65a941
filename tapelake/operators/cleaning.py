"""Bronze to silver: trade and tick validation, and imputation of missing prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.times import DAY, EPOCH, period_start, utc_literal
from tapelake.operators.records import parse_records
from tapelake.schemas import TICK_FIELDS, TICK_SCHEMA_VERSION, TRADE_FIELDS

# Fields needed to classify a record as a trade, a tick or neither.
VALIDATION_FIELDS = (
    "transaction_id",
    "event_ts",
    "schema_version",
    "exchange",
    "last_price",
    "parse_error",
)


def is_envelope() -> Column:
    """Check whether a parsed record declares the tick envelope schema version."""
    return F.col("schema_version").eqNullSafe(TICK_SCHEMA_VERSION)


def is_trade() -> Column:
    """Check whether a parsed record has the transaction ID and timestamp required of a trade."""
    return _trade_rejection_reason().isNull()


def is_tick() -> Column:
    """Check whether a record is an envelope with a timestamp, exchange, price and no error."""
    return is_envelope() & _tick_rejection_reason().isNull()


def is_rejected() -> Column:
    """Check whether a parsed record is neither a valid trade nor a valid tick."""
    return ~is_trade() & ~is_tick()


def clean_trades(records: DataFrame, mean_price: Column | None = None) -> DataFrame:
    """Return valid trades, with the file modification time as ``arrived_at``.

    Missing prices are imputed with ``mean_price``, which defaults to the mean over all records,
    including those dropped here. Notional is unchanged. ``records`` is read twice, so cache it.
    """
    if mean_price is None:
        mean_price = records.agg(F.avg("price")).scalar()
    imputed = records.filter(is_trade()).withColumn(
        "price", F.coalesce("price", mean_price)
    )
    priced = imputed.filter(F.col("price").isNotNull())
    return priced.select(*TRADE_FIELDS, F.col("modified_at").alias("arrived_at"))


def clean_ticks(records: DataFrame) -> DataFrame:
    """Return valid ticks, with the file modification time as ``arrived_at``."""
    return records.filter(is_tick()).select(
        *TICK_FIELDS, F.col("modified_at").alias("arrived_at")
    )


def get_rejected_files(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return files that are neither trades nor ticks, with the first validation rule they fail."""
    is_non_object = ~F.col("is_object")
    record_kind = (
        F.when(is_non_object, "other").when(is_envelope(), "tick").otherwise("trade")
    )
    reason = F.when(is_envelope(), _tick_rejection_reason()).otherwise(
        _trade_rejection_reason()
    )
    return records.filter(is_rejected()).select(
        "file_path",
        record_kind.alias("record_kind"),
        F.when(is_non_object, "not_object").otherwise(reason).alias("reason"),
        "content",
        *extra_cols,
    )


def clear_raw_unless_rejected(records: DataFrame) -> DataFrame:
    """Set the file path and content to null unless ``get_rejected_files`` needs them."""
    raw_cols = ("file_path", "content")
    return records.withColumns(
        {name: F.when(is_rejected(), F.col(name)) for name in raw_cols}
    )


def replay_outcomes(records: DataFrame, mean_price: Column) -> DataFrame:
    """Return each parsed file's outcome (trade, tick, both or rejected) and extracted values."""
    price = F.coalesce("price", mean_price)
    has_trade = is_trade() & price.isNotNull()
    has_tick = is_tick()
    outcome = (
        F.when(has_trade & has_tick, "both")
        .when(has_trade, "trade")
        .when(has_tick, "tick")
    )
    return records.select(
        "file_path",
        outcome.otherwise("rejected").alias("outcome"),
        "event_ts",
        F.when(has_trade, F.col("transaction_id")).alias("transaction_id"),
        F.when(has_trade, price).alias("price"),
        *(
            F.when(has_tick, F.col(name)).alias(name)
            for name in ("exchange", "last_price")
        ),
    )


def aggregate_before_imputation(
    records: DataFrame, grain: timedelta, *keys: str
) -> DataFrame:
    """Aggregate trades by ``period_ts`` and ``keys`` before imputation. Supports streaming input.

    Non-trade records still contribute to the imputed price, so they are summed under a null period.
    """
    period = F.when(
        is_trade(), period_start(F.coalesce("event_ts", utc_literal(EPOCH)), grain)
    )
    return (
        records.withColumn("period_ts", period)
        .groupBy("period_ts", *keys)
        .agg(
            F.sum("price").alias("observed_sum"),
            F.count("price").alias("observed_count"),
            F.sum("volume").alias("total_volume"),
            F.sum("notional").alias("total_notional"),
            F.count("*").alias("tx_count"),
        )
    )


def impute_totals(totals: DataFrame, all_totals: DataFrame | None = None) -> DataFrame:
    """Add ``fill_price``, ``filled_count`` and the imputed ``price_sum`` to ``totals``.

    ``totals`` comes from ``aggregate_before_imputation``. Imputing on aggregates lets a new fill
    price restate every period without rescanning its trades. If no record has a price,
    ``price_sum`` is null. If ``totals`` is filtered, pass the unfiltered aggregates as
    ``all_totals`` so that the fill price is computed over all records.
    """
    observed_sum = F.col("observed_sum")
    filled_count = F.col("filled_count")
    mean = F.try_divide(F.sum(observed_sum), F.sum("observed_count"))
    fill_price = (totals if all_totals is None else all_totals).agg(mean).scalar()
    filled_sum = F.coalesce(observed_sum, F.lit(0.0)) + filled_count * F.col(
        "fill_price"
    )
    return (
        totals.filter(F.col("period_ts").isNotNull())
        .withColumn("fill_price", fill_price)
        .withColumn("filled_count", F.col("tx_count") - F.col("observed_count"))
        .withColumn(
            "price_sum", F.when(filled_count == 0, observed_sum).otherwise(filled_sum)
        )
    )


def daily_imputation_impact(bronze: DataFrame) -> DataFrame:
    """Return the daily mean trade price before and after imputation."""
    totals = checkpointed(
        aggregate_before_imputation(parse_records(bronze, TRADE_FIELDS), DAY)
    )
    return impute_totals(totals).select(
        F.col("period_ts").alias("day_ts"),
        "tx_count",
        "filled_count",
        "fill_price",
        F.try_divide("observed_sum", "observed_count").alias("avg_observed"),
        (F.col("price_sum") / F.col("tx_count")).alias("avg_filled"),
    )


def _trade_rejection_reason() -> Column:
    missing_id = F.col("transaction_id").isNull()
    missing_ts = F.col("event_ts").isNull()
    return F.when(missing_id, "no_id").when(missing_ts, "bad_time")


def _tick_rejection_reason() -> Column:
    return (
        F.when(F.col("event_ts").isNull(), "bad_time")
        .when(F.col("exchange").isNull(), "no_exchange")
        .when(F.col("parse_error").isNotNull(), "parse_error")
        .when(F.col("last_price").isNull(), "no_price")
    )
