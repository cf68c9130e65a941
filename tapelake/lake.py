"""Data lake layout: the location of each zone and table under a single root folder."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapelake.session import new_scratch_path
from tapelake.sources.bronze import Bronze
from tapelake.sources.exports import Exports
from tapelake.sources.filesystem import Folder
from tapelake.sources.ledger import Ledger
from tapelake.sources.tables import BY_EVENT_DATE, Table, WriteResult

TICK_EXPORT = "price_ticks"
DISTINCT_TRADES = "distinct_trades"
COUNTRY_HISTORY = "user_country_history"
SUPERSEDED = "superseded"


@dataclass(frozen=True)
class RefreshResult:
    """The run id of a layer refresh and its write results, keyed by output name."""

    run_id: str
    outputs: dict[str, WriteResult]


@dataclass(frozen=True)
class Lake:
    """A data lake stored under ``root``.

    When migrating from a legacy system, ``inherited_bronze`` holds that system's bronze files and
    ``member_names`` maps the record fields that its producers name differently.
    """

    spark: SparkSession
    root: str
    inherited_bronze: DataFrame | None = None
    member_names: Mapping[str, str] | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, inherited_bronze: DataFrame | None = None
    ) -> "Lake":
        """Create an empty lake in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lake"), inherited_bronze)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> Bronze:
        """The bronze zone, which holds the raw files."""
        return Bronze(self.spark, self.path("bronze"), self.inherited_bronze)

    def ledger(self) -> Ledger:
        """Return the current ingestion ledger for landing files."""
        return Ledger(self.audit("landing_ledger"), self.bronze)

    def silver(self, name: str) -> Table:
        """Return a silver table of typed records, partitioned by event date."""
        return Table(self.spark, self.path(f"silver/{name}"), BY_EVENT_DATE)

    def gold(self, name: str) -> Table:
        """Return a gold table of aggregates."""
        return Table(self.spark, self.path(f"gold/{name}"))

    def audit(self, name: str) -> Table:
        """Return an audit table of logs, rejected rows or findings."""
        return Table(self.spark, self.path(f"audit/{name}"))

    def unused_runs(self) -> list[str]:
        """List run folders that no table references. Call only while no job is writing."""
        root = Folder(self.spark, self.root)
        version_dirs = [
            *root.list("*/_versions"),
            *root.list("{silver,gold,audit}/*/_versions"),
        ]
        tables = (
            Table(self.spark, self.path(name.rpartition("/")[0]))
            for name in version_dirs
        )
        return [run for table in tables for run in table.unused_runs()]

    @property
    def exports(self) -> Exports:
        """The per-run exports of the silver ticks and the gold tables."""
        return Exports(self.spark, self.path("exports"))
