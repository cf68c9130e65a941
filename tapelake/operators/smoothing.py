"""Exponential moving averages (EMAs) over the full history of a series, parallelized by day.

The recurrence ``average = weight * close + decay * previous`` is linear, so a day's final EMA is
the contribution of its own closes (its *gain*) plus the decayed EMA from the previous day. Gains
are computed for all days in parallel, a prefix scan over one row per day yields each day's seed,
and each day then runs the recurrence from its seed. No factor exceeds 1, so nothing overflows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.functions.times import day_of
from tapelake.operators.frames import null_safe_join
from tapelake.operators.price_series import minute_closes
from tapelake.schemas import SERIES_KEYS

_SERIES_DAY_KEYS = (*SERIES_KEYS, "day_ts")
_SCAN_CHUNK_SIZE = 40


def exponential_moving_averages(
    ticks: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Return each minute's close with its ``ema_<span>`` columns, skipping minutes without ticks."""
    if min(spans) < 1:
        raise ValueError("A span must be at least 1.")
    weights = {f"ema_{span}": 2 / (span + 1) for span in spans}
    minutes = F.sort_array(F.collect_list(F.struct("minute_ts", "close_price"))).alias(
        "minutes"
    )
    closes_by_day = checkpointed(
        minute_closes(ticks).groupBy(*SERIES_KEYS, day_of("minute_ts")).agg(minutes)
    )
    closes = F.col("minutes.close_price")
    ema_columns = {
        name: F.slice(
            _prefix_scan(closes, F.col(name), partial(_ema_step, weight)),
            2,
            F.size(closes),
        )
        for name, weight in weights.items()
    }
    return (
        null_safe_join(
            closes_by_day,
            _compute_daily_ema_seeds(closes_by_day, weights),
            _SERIES_DAY_KEYS,
        )
        .withColumns(
            {
                "minute_ts": F.col("minutes.minute_ts"),
                "close_price": closes,
                **ema_columns,
            }
        )
        .select(
            *SERIES_KEYS, F.inline(F.arrays_zip("minute_ts", "close_price", *weights))
        )
    )


def _compute_daily_ema_seeds(
    closes_by_day: DataFrame, weights: dict[str, float]
) -> DataFrame:
    """Return the EMAs at the start of each day, or null for the first day of a series."""
    closes = F.col("minutes.close_price")
    null_seed = F.lit(None).cast("double")

    def summarize_day(weight: float) -> Column:
        return F.struct(
            F.pow(1 - weight, F.size(closes)).alias("decay"),
            F.aggregate(closes, F.lit(0.0), partial(_ema_step, weight)).alias("gain"),
            closes[0].alias("first_close"),
        )

    def advance_ema(average: Column, day: Column) -> Column:
        return F.coalesce(average, day["first_close"]) * day["decay"] + day["gain"]

    day_summary = F.struct(
        "day_ts",
        *(summarize_day(weight).alias(name) for name, weight in weights.items()),
    )
    seeds = {
        name: F.slice(
            _prefix_scan(F.col("days")[name], null_seed, advance_ema), 1, F.size("days")
        )
        for name in weights
    }
    return (
        closes_by_day.groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(day_summary)).alias("days"))
        .withColumns({"day_ts": F.col("days.day_ts"), **seeds})
        .select(*SERIES_KEYS, F.inline(F.arrays_zip("day_ts", *weights)))
    )


def _ema_step(weight: float, average: Column, close: Column) -> Column:
    return F.coalesce(weight * close + (1 - weight) * average, close)


def _prefix_scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` and each step's result. Runs in chunks because appending copies the array."""

    def append_step(acc: Column, value: Column) -> Column:
        return F.array_append(acc, step(F.element_at(acc, -1), value))

    def append_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk = F.aggregate(
            F.slice(values, chunk_start, _SCAN_CHUNK_SIZE),
            F.slice(acc, -1, 1),
            append_step,
        )
        return F.concat(acc, F.slice(chunk, 2, _SCAN_CHUNK_SIZE))

    chunk_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_CHUNK_SIZE))
    return F.aggregate(chunk_starts, F.array(initial), append_chunk)
