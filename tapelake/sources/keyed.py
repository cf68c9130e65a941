"""Merge-on-read tables with one current row per key. Upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators.frames import max_per_key, union_by_name
from tapelake.operators.narrowing import semi_join, anti_join
from tapelake.sources.tables import MANY_RUNS, Table, WriteResult


class UpsertTable:
    """A table whose current row for each non-null key is the maximum by ``order``.

    ``order`` lists all ``columns`` except the key. Inserts are appended to the partition derived
    from the SQL in ``partition_by``. Updates are appended to a small delta partition (``amended``),
    which is merged on read and periodically compacted into the base partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        order: Sequence[str],
        partition_by: tuple[str, str],
    ) -> None:
        part_col, sql = partition_by
        (self._key,) = set(columns) - set(order)
        self._columns = columns
        self._order = order
        self._amended = {f"{part_col}=amended"}
        self.table = Table(
            spark, path, {part_col: f"if(amends, 'amended', string({sql}))"}
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._current(self.table.partitions())

    def replace(
        self, rows: DataFrame, partitions: set[str] | None = None
    ) -> WriteResult:
        """Overwrite the table or the given partitions. Keys in ``rows`` must be unique."""
        base_df = rows.select(*self._columns, F.lit(False).alias("amends"))
        return self.table.replace(base_df, partitions)

    def merge(self, source_df: DataFrame) -> WriteResult:
        """Atomically upsert the rows of ``source_df`` that are new or supersede the current row.

        Stored rows with other keys are filtered out during the scan and are never shuffled.
        """
        source_df = source_df.select(*self._columns)
        if not self.table.exists():
            return self.replace(self._greatest(source_df))
        target_df = semi_join(
            self.table.read().select(*self._columns), source_df, [self._key]
        )
        combined_df = union_by_name(
            [target_df.withColumn("is_stored", F.lit(True)), source_df]
        )
        latest_df = combined_df.groupBy(self._key).agg(
            F.max(F.struct(*self._order, "is_stored")).alias("best"),
            (F.count("is_stored") > 0).alias("amends"),
        )
        changes_df = latest_df.select(self._key, "best.*", "amends").filter(
            "is_stored IS NULL"
        )
        result = self.table.append(changes_df.select(*self._columns, "amends"))
        if fragmented_partitions := self.table.partitions(least_runs=MANY_RUNS):
            affected_partitions = fragmented_partitions | self._unfolded()
            self.replace(self._current(affected_partitions), affected_partitions)
        return result

    def remove(self, unwanted: DataFrame) -> None:
        """Delete all current and superseded rows that match ``unwanted`` on its columns.

        The delta partition is compacted in the same write, so superseded rows cannot reappear.
        """
        if matching_partitions := self.table.partitions_holding(unwanted):
            partitions = matching_partitions | self._unfolded()
            self.replace(anti_join(self._current(partitions), unwanted), partitions)

    def _unfolded(self) -> set[str]:
        """Return the partitions containing uncompacted updates or the rows they supersede."""
        affected_df = semi_join(
            self.table.read(), self.table.read(self._amended), [self._key]
        )
        return self.table.partitions_of(affected_df)

    def _current(self, partitions: set[str]) -> DataFrame:
        base_df = self.table.read(partitions - self._amended).select(*self._columns)
        if not partitions & self._amended:
            return base_df
        delta_df = self.table.read(self._amended)
        unchanged_df = base_df.join(delta_df, self._key, "left_anti")
        return union_by_name([unchanged_df, self._greatest(delta_df)]).select(
            *self._columns
        )

    def _greatest(self, rows: DataFrame) -> DataFrame:
        return max_per_key(rows, [self._key], self._order)
