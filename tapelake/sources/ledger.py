"""Track the ingestion outcome of each landing file to avoid reading it again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.operators.frames import union_by_name
from tapelake.operators.ingest import content_digest
from tapelake.operators.narrowing import semi_join
from tapelake.sources.bronze import Bronze
from tapelake.sources.tables import Batch, StagedWrite, Table

_COLUMNS = ("file_name", "modified_at", "digest", "accepted")


class Ledger:
    """A log of each processed file's name, modification time, digest and acceptance status.

    Bronze is the source of truth: files ingested after the last ledger commit, e.g. by an
    interrupted run, also count as entries.
    """

    def __init__(self, table: Table, bronze: Bronze) -> None:
        self._table, self._unnoted = table, []
        last_recorded_ingest = max(table.last_applied("bronze"), 0)
        if bronze.last_ingest_number() > last_recorded_ingest:
            new_df = bronze.ingested_after(last_recorded_ingest)
            entries_df = new_df.select(
                "landing_name", "modified_at", content_digest(), F.lit(True)
            )
            self._unnoted = [entries_df.toDF(*_COLUMNS)]

    def entries_for(self, files: DataFrame) -> DataFrame | None:
        """Return the entries matching ``files`` by name, or ``None`` before the first ingest."""
        dfs = (
            [*self._unnoted, self._table.read()]
            if self._table.exists()
            else self._unnoted
        )
        return (
            checkpointed(semi_join(union_by_name(dfs), files, ["file_name"]))
            if dfs
            else None
        )

    def draft(self, routed_df: DataFrame) -> StagedWrite:
        """Stage the entries for newly processed files."""
        return self._table.draft(
            union_by_name([routed_df.select(*_COLUMNS), *self._unnoted])
        )

    def publish(self, staged: StagedWrite, ingest_number: int) -> None:
        """Commit staged entries. Their files must already be in bronze under ``ingest_number``."""
        self._table.publish(staged, (), Batch("bronze", ingest_number))
        self._table.pack()
