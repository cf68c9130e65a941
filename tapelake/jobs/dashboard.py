"""Dashboard data computed from the latest completed exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.lake import TICK_EXPORT
from tapelake.operators import dashboard as queries
from tapelake.operators.dashboard import NO_FILTERS, Filters
from tapelake.operators.rollups import PRICE_TABLES, TRADE_TABLES
from tapelake.sources.exports import Exports


@dataclass(frozen=True)
class Dashboard:
    """The exports used for a single dashboard refresh."""

    gold: dict[str, DataFrame]
    ticks: DataFrame | None

    @classmethod
    def load(cls, exports: Exports) -> "Dashboard":
        """Load the latest exports. Trade rollups are required; prices and ticks are optional."""
        latest = {name: exports.latest(name) for name in (*TRADE_TABLES, *PRICE_TABLES)}
        missing = [name for name in TRADE_TABLES if latest[name] is None]
        if missing:
            raise FileNotFoundError(
                f"{exports.path} has no finished export of {', '.join(missing)}. "
                "Run the gold job first."
            )
        gold = {name: df for name, df in latest.items() if df is not None}
        return cls(gold, exports.latest(TICK_EXPORT))

    def panels(self, filters: Filters = NO_FILTERS) -> DataFrame:
        """Return one row per metric or chart point."""
        return queries.panels(self.gold, self.ticks, filters)

    def tables(self, filters: Filters = NO_FILTERS) -> dict[str, DataFrame]:
        """Return the tables a front end needs for one refresh, each sorted in display order."""
        previews = queries.build_previews(self.gold, self.ticks, filters)
        tables = {
            "options": queries.get_filter_options(
                self.gold["daily"], self.gold.get("price_daily")
            ),
            "panels": self.panels(filters).orderBy(
                "panel", "ts", "label", "quote_symbol"
            ),
            "previews": previews.orderBy("table_name", F.desc("position")),
        }
        if self.ticks is not None:
            recent_ticks = queries.filter_recent_ticks(self.ticks, filters.exchanges)
            tables["ticks"] = recent_ticks.orderBy("event_ts", "exchange")
        return tables
