"""Consolidated history of tick exports, deduplicating ticks that are unchanged between runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.lake import TICK_EXPORT, Lake
from tapelake.operators import export_runs
from tapelake.operators.frames import union_by_name
from tapelake.schemas import INPUT_SCHEMAS
from tapelake.sources.inputs import empty_dataframe
from tapelake.sources.tables import Table, WriteResult

_OPEN = {"state=open"}
_CLOSED = {"state=closed"}
_RUNS = {"state=runs"}


class ExportHistory:
    """Validity intervals per tick, each spanning completed runs with the same row count.

    Run names are stored in the same table so that runs and intervals are updated atomically.
    """

    def __init__(self, lake: Lake) -> None:
        state_expr = (
            "if(row_count IS NULL, 'runs', if(end_run IS NULL, 'open', 'closed'))"
        )
        self._table = Table(
            lake.spark, lake.path("gold/tick_history"), {"state": state_expr}
        )
        self._exports = lake.exports

    def read(self) -> DataFrame:
        """Return all validity intervals. ``end_run`` is exclusive, and null for open intervals."""
        return self._table.read(_OPEN | _CLOSED)

    def add(self, exports: DataFrame | None = None) -> WriteResult:
        """Add completed runs newer than the latest recorded run, defaulting to the lake's exports.

        Only the new runs and the open intervals are read.
        """
        latest_run, open_intervals = "", None
        if self._table.exists():
            latest_run = (
                self._table.read(_RUNS).agg(F.max("first_run")).first()[0] or ""
            )
            open_intervals = self._table.read(_OPEN)
        if exports is None:
            empty_df = empty_dataframe(self._table.spark, INPUT_SCHEMAS["tick_exports"])
            exports = union_by_name(
                [empty_df, *self._exports.runs_after(TICK_EXPORT, latest_run)]
            )
        counts = export_runs.count_ticks_per_run(exports, TICK_EXPORT, after=latest_run)
        if open_intervals is not None and counts.isEmpty():
            return WriteResult(self._table.path, 0)
        run_names = counts.select(F.col("folder").alias("first_run")).distinct()
        updates = union_by_name(
            [export_runs.build_validity_intervals(counts, open_intervals), run_names]
        )
        result = self._table.replace(updates, _OPEN)
        self._table.pack()
        return result

    def restore(self, run_name: str) -> DataFrame:
        """Reconstruct the rows of the export folder ``run_name`` using only the history table."""
        if self._table.read(_RUNS).filter(F.col("first_run") == run_name).isEmpty():
            raise ValueError(f"The history holds no run {run_name}.")
        covers_run = (F.col("first_run") <= run_name) & F.coalesce(
            F.col("end_run") > run_name, F.lit(True)
        )
        exploded = (
            self.read()
            .filter(covers_run)
            .select("*", F.explode(F.sequence(F.lit(1), "row_count")))
        )
        return exploded.select(*export_runs.TICK_VALUES)
