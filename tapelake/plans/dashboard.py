"""Plans that serve the dashboard and maintain the exports it reads."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapelake.execution import checkpointed
from tapelake.functions.times import DateRange, day_of
from tapelake.jobs import reports
from tapelake.jobs.dashboard import Dashboard
from tapelake.jobs.export_history import ExportHistory
from tapelake.lake import TICK_EXPORT, Lake
from tapelake.operators import dashboard, export_runs, price_series, rollups
from tapelake.operators.dashboard import NO_FILTERS, Filters
from tapelake.plans.defaults import REPORT_PERIOD
from tapelake.sources.exports import new_run_id
from tapelake.sources.inputs import read_input


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Export the gold tables and ticks, then compute all dashboard panels from the exports."""
    exports = Lake.scratch(spark).exports
    ticks = read_input(spark, data_dir, "price_ticks")
    exports.write(
        new_run_id(), _build_gold_tables(spark, data_dir) | {TICK_EXPORT: ticks}
    )
    return Dashboard.load(exports).panels(filters)


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: the first and last trading day, and the available exchanges."""
    read = partial(read_input, spark, data_dir)
    return dashboard.get_filter_options(
        rollups.daily_trades(read("trades")), read("price_ticks")
    )


def recent_ticks(
    spark: SparkSession,
    data_dir: str,
    exchanges: Collection[str] | None = ("kraken", "okx", "bybit"),
) -> DataFrame:
    """Return the last two hours of ticks from the selected exchanges for the live chart."""
    recent = dashboard.filter_recent_ticks(
        read_input(spark, data_dir, "price_ticks"), exchanges
    )
    return recent.select(*export_runs.TICK_VALUES)


def latest_price_per_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each exchange that reported in the last two hours."""
    return dashboard.get_latest_prices(read_input(spark, data_dir, "price_ticks"))


def price_series_in_range(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = REPORT_PERIOD,
    exchanges: Collection[str] | None = ("binance", "kraken"),
) -> DataFrame:
    """Return daily and hourly price series for the selected dates and exchanges."""
    ticks = read_input(spark, data_dir, "price_ticks").filter(dates.covers("event_ts"))
    return rollups.prices_by_grain(dashboard.filter_by_exchanges(ticks, exchanges))


def period_kpis(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_PERIOD
) -> DataFrame:
    """Compute the KPIs for the selected date range."""
    trades = read_input(spark, data_dir, "trades").filter(dates.covers("event_ts"))
    return dashboard.compute_kpis(rollups.daily_trades(trades))


def top_countries(
    spark: SparkSession, data_dir: str, filters: Filters = Filters(REPORT_PERIOD)
) -> DataFrame:
    """Return the top countries by notional for the selected date range."""
    read = partial(read_input, spark, data_dir)
    trades = read("trades").filter(filters.dates.covers("event_ts"))
    countries = rollups.country_totals(
        trades, read("user_registry"), day_of("event_ts")
    )
    return dashboard.get_top_countries(countries, filters.top_countries)


def table_tails(
    spark: SparkSession, data_dir: str, filters: Filters = Filters(REPORT_PERIOD)
) -> DataFrame:
    """Return the last rows of each table for the preview panel."""
    ticks = read_input(spark, data_dir, "price_ticks")
    return dashboard.build_previews(_build_gold_tables(spark, data_dir), ticks, filters)


def price_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ticks per series and hour with M4, preserving the shape of the full chart."""
    return price_series.downsample_m4(read_input(spark, data_dir, "price_ticks"))


def latest_tick_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tick export, ignoring incomplete runs and metadata files."""
    return export_runs.get_current_export(
        read_input(spark, data_dir, "tick_exports"), TICK_EXPORT
    )


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks added or removed between the two latest completed exports."""
    exports = read_input(spark, data_dir, "tick_exports")
    return export_runs.diff_latest_runs(exports, TICK_EXPORT)


def export_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all completed tick exports into a history table from which each can be restored."""
    history = ExportHistory(Lake.scratch(spark))
    history.add(read_input(spark, data_dir, "tick_exports"))
    return history.read()


def export_retention(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """List the export folders that can be expired, retaining the latest ``keep`` completed runs."""
    folders = checkpointed(
        export_runs.compute_folder_sizes(read_input(spark, data_dir, "tick_exports"))
    )
    return reports.publish_expiry_list(Lake.scratch(spark), folders, TICK_EXPORT, keep)


def _build_gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    read = partial(read_input, spark, data_dir)
    return rollups.build_gold_tables(
        read("trades"), read("price_ticks"), read("user_registry")
    )
