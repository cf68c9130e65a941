"""Dashboard queries over gold tables and ticks, either stored or computed on demand."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.numbers import sum_or_zero
from tapelake.functions.times import ALL_DATES, HOUR, DateRange, interval
from tapelake.operators.frames import (
    top_n_rows,
    max_per_key,
    union_with_label,
    union_by_name,
)

# Live chart time window, preview row limit, and allowed sizes of the country ranking.
RECENT_WINDOW = 2 * HOUR
PREVIEW_ROWS = 25
TOP_COUNTRY_CHOICES = range(5, 31)


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. ``exchanges=None`` selects all; an empty collection selects none."""

    dates: DateRange = ALL_DATES
    exchanges: Collection[str] | None = None
    top_countries: int = 10

    def __post_init__(self) -> None:
        if self.top_countries not in TOP_COUNTRY_CHOICES:
            low = TOP_COUNTRY_CHOICES[0]
            high = TOP_COUNTRY_CHOICES[-1]
            raise ValueError(
                f"The number of top countries must be from {low} to {high}."
            )


NO_FILTERS = Filters()


def filter_by_exchanges(
    rows: DataFrame, exchanges: Collection[str] | None
) -> DataFrame:
    """Filter to the given exchanges, or return all rows if ``exchanges`` is None."""
    return (
        rows
        if exchanges is None
        else rows.filter(F.col("exchange").isin(list(exchanges)))
    )


def recent_window_start(ticks: DataFrame) -> Column:
    """Return the start of the recent window, relative to the latest tick, not wall-clock time."""
    return ticks.agg(F.max("event_ts") - interval(RECENT_WINDOW)).scalar()


def filter_recent_ticks(
    ticks: DataFrame, exchanges: Collection[str] | None = None
) -> DataFrame:
    """Return the last two hours of ticks for ``exchanges``; the window is based on all ticks."""
    return filter_by_exchanges(
        ticks.filter(F.col("event_ts") >= recent_window_start(ticks)), exchanges
    )


def get_latest_prices(
    ticks: DataFrame, exchanges: Collection[str] | None = None
) -> DataFrame:
    """Return the latest recent tick per exchange; ties go to later arrival, then higher price."""
    order_cols = ("event_ts", "arrived_at", "last_price", "quote_symbol")
    recent_ticks = filter_recent_ticks(ticks, exchanges).filter(
        F.col("exchange").isNotNull()
    )
    latest = max_per_key(
        recent_ticks,
        ["exchange"],
        [name for name in order_cols if name in ticks.columns],
    )
    return latest.drop("arrived_at")


def get_filter_options(daily: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Return one row with the first and last trading day and the sorted list of exchanges."""
    options = daily.select("day_ts", F.lit(None).cast("string").alias("exchange"))
    if prices is not None:
        options = union_by_name([options, prices.select("exchange").distinct()])
    return options.agg(
        F.min("day_ts").cast("date").alias("first_day"),
        F.max("day_ts").cast("date").alias("last_day"),
        F.sort_array(F.collect_list("exchange")).alias("exchanges"),
    )


def compute_kpis(daily: DataFrame) -> DataFrame:
    """Return one row of totals. The mean price weights days equally, regardless of volume."""
    return daily.agg(
        *map(sum_or_zero, ("tx_count", "total_volume", "total_notional")),
        F.count("*").alias("day_count"),
        F.avg("avg_price").alias("mean_of_daily_avg"),
    )


def get_top_countries(country_daily: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` countries by notional, ranked in cents to ignore float sum error."""
    sum_cols = ("total_notional", "total_volume", "tx_count")
    countries = country_daily.groupBy("country_code").agg(*map(sum_or_zero, sum_cols))
    order_cols = [F.round("total_notional", 2).desc(), "country_code"]
    return top_n_rows(countries, order_cols, n).select(
        "country_code", "position", *sum_cols
    )


def _align_to_schema(
    rows: DataFrame, layout: Mapping[str, str], **sources: Column | str
) -> DataFrame:
    """Project ``rows`` to the ``layout`` schema using ``sources``; unmapped columns are null."""
    columns = {
        name: F.col(src) if isinstance(src, str) else src
        for name, src in sources.items()
    }
    return rows.select(
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in layout.items()
        )
    )


def build_previews(
    gold: Mapping[str, DataFrame], ticks: DataFrame | None, filters: Filters
) -> DataFrame:
    """Return the latest rows of each table, with the most recent at position 1.

    The date range applies to the daily tables only, and the tick preview shows recent ticks.
    """
    schema = {
        "ts": "timestamp_ntz",
        "label": "string",
        "quote_symbol": "string",
        "price": "double",
        "row_count": "bigint",
    }
    order_cols = [
        F.desc_nulls_first(name) for name in ("ts", "label", "quote_symbol", "price")
    ]

    def build_preview(rows: DataFrame, **sources: Column | str) -> DataFrame:
        latest = top_n_rows(
            _align_to_schema(rows, schema, **sources), order_cols, PREVIEW_ROWS
        )
        return latest.select("position", *schema)

    in_range = filters.dates.covers("day_ts")
    trade_cols = {"price": "avg_price", "row_count": "tx_count"}
    series_cols = {"label": "exchange", "quote_symbol": "quote_symbol"}
    countries = gold["country_daily"].filter(in_range)
    previews = {
        "hourly": build_preview(gold["hourly"], ts="hour_ts", **trade_cols),
        "daily": build_preview(
            gold["daily"].filter(in_range), ts="day_ts", **trade_cols
        ),
        "country_daily": build_preview(
            countries, ts="day_ts", label="country_code", **trade_cols
        ),
    }
    if "price_daily" in gold:
        prices = filter_by_exchanges(
            gold["price_daily"].filter(in_range), filters.exchanges
        )
        previews["price_daily"] = build_preview(
            prices,
            ts="day_ts",
            price="avg_price",
            row_count="tick_count",
            **series_cols,
        )
    if ticks is not None:
        recent_ticks = filter_recent_ticks(ticks, filters.exchanges)
        previews["ticks"] = build_preview(
            recent_ticks,
            ts="event_ts",
            price="last_price",
            row_count=F.lit(1),
            **series_cols,
        )
    return union_with_label("table_name", previews)


def panels(
    gold: Mapping[str, DataFrame], ticks: DataFrame | None, filters: Filters
) -> DataFrame:
    """Return one row per KPI or chart point, skipping panels whose source tables are missing."""
    schema = {
        "label": "string",
        "quote_symbol": "string",
        "ts": "timestamp_ntz",
        "value": "double",
    }

    def build_panel(rows: DataFrame, **sources: str) -> DataFrame:
        return _align_to_schema(rows, schema, **sources)

    in_range = filters.dates.covers("day_ts")
    daily = gold["daily"].filter(in_range)
    kpis = compute_kpis(daily).drop("day_count").unpivot([], None, "name", "figure")
    countries = get_top_countries(
        gold["country_daily"].filter(in_range), filters.top_countries
    )
    panel_dfs = {
        "kpi": build_panel(kpis, label="name", value="figure"),
        "daily_price": build_panel(daily, ts="day_ts", value="avg_price"),
        "daily_volume": build_panel(daily, ts="day_ts", value="total_volume"),
        "top_country": build_panel(
            countries, label="country_code", value="total_notional"
        ),
    }
    if {"price_daily", "price_hourly"} <= gold.keys():
        for grain, ts_col in (("daily", "day_ts"), ("hourly", "hour_ts")):
            prices = gold[f"price_{grain}"].filter(filters.dates.covers(ts_col))
            panel_dfs[f"exchange_{grain}"] = build_panel(
                filter_by_exchanges(prices, filters.exchanges),
                label="exchange",
                quote_symbol="quote_symbol",
                ts=ts_col,
                value="avg_price",
            )
    if ticks is not None:
        latest = get_latest_prices(ticks, filters.exchanges)
        panel_dfs["latest_price"] = build_panel(
            latest, label="exchange", ts="event_ts", value="last_price"
        )
    return union_with_label("panel", panel_dfs)
