"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, and a plain append can leave
partial output. Here every write is staged in a new ``run=<id>`` directory and committed by a small
version file that references it. Readers see a consistent snapshot, and directories from failed
runs are never referenced. If two writes are concurrent, the second to commit is rejected.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapelake.functions.times import DateRange
from tapelake.operators.narrowing import semi_join
from tapelake.sources.filesystem import Folder
from tapelake.sources.inputs import empty_dataframe

BY_EVENT_DATE = {"event_date": "cast(event_ts AS date)"}
# Compaction threshold: a partition is worth rewriting once it spans this many writes.
MANY_RUNS = 50


@dataclass(frozen=True)
class WriteResult:
    """The output path and row count of a write."""

    path: str
    rows: int


@dataclass(frozen=True)
class Batch:
    """A numbered batch from one source. Tables track the last batch applied per source."""

    source: str
    number: int


@dataclass(frozen=True)
class StagedWrite:
    """The directories of an uncommitted write and the table version it is based on."""

    folders: list[str]
    schema: dict
    rows: int
    follows: int


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 means the table does not exist yet."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


def event_date_partitions(dates: DateRange) -> set[str]:
    """Return the partition names for ``dates`` in a table partitioned ``BY_EVENT_DATE``."""
    return {f"event_date={day}" for day in dates.days()}


def write_and_count(
    rows: DataFrame, path: str, partition_by: Collection[str] = ()
) -> int:
    """Write ``rows`` as Parquet to the new directory ``path``, counting them in the same pass."""
    obs = Observation()
    rows.observe(obs, F.count("*").alias("rows")).write.partitionBy(
        *partition_by
    ).parquet(path)
    return obs.get["rows"]


class Table:
    """A versioned table at ``path``. ``partition_by`` maps partition columns to SQL expressions.

    Partitions are identified by directory name, e.g. ``event_date=2026-01-02``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = dict(partition_by or {})
        self._root = Folder(spark, self.path)
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._newest_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Load version ``number``, defaulting to the latest."""
        number = self._newest() if number is None else number
        if number == 0:
            return Version()
        return Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() > 0

    def last_applied(self, source: str) -> int:
        """Return the last batch number committed for ``source``, or -1 if there is none."""
        return self.version().applied.get(source, -1)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch.number <= self.last_applied(batch.source)

    def read(
        self, partitions: Collection[str] | None = None, added_after: int = 0
    ) -> DataFrame:
        """Read the current snapshot, which is unaffected by later writes.

        The read can be restricted to ``partitions``, or to data written after version
        ``added_after``. Other directories are pruned without being listed.
        """
        current = self.version()
        if not current.number:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        folders = sorted(set(current.folders) - set(self.version(added_after).folders))
        if partitions is not None:
            folders = [
                folder for folder in folders if _parse_partition(folder) in partitions
            ]
        return self._scan(folders, current.schema)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been committed."""
        return self._scan(staged.folders, staged.schema)

    def partitions(self, least_runs: int = 1) -> set[str]:
        """Return the partitions containing rows from at least ``least_runs`` separate writes."""
        run_counts = Counter(map(_parse_partition, self.version().folders))
        return {
            partition for partition, count in run_counts.items() if count >= least_runs
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that ``rows`` map to."""
        segments = [
            F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
            for c in self._partition_by
        ]
        partitions_df = (
            self._with_partitions(rows).select(*self._partition_by).distinct()
        )
        return {
            name
            for (name,) in partitions_df.select(F.concat_ws("/", *segments)).collect()
        }

    def partitions_holding(self, keys_df: DataFrame) -> set[str]:
        """Return the partitions containing rows that match ``keys_df`` on its columns."""
        if not self.exists():
            return set()
        return self.partitions_of(semi_join(self.read(), keys_df, keys_df.columns))

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage ``rows`` in new directories without making them visible to readers."""
        run_dir = f"run={uuid.uuid4().hex}"
        partition_cols = list(self._partition_by)
        schema = rows.schema.jsonValue()
        base_version = self.version().number
        if partition_cols:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            rows = self._with_partitions(rows).hint("rebalance", *partition_cols)
        count = write_and_count(rows, f"{self.path}/{run_dir}", partition_cols)
        pattern = "/".join([run_dir, *(f"{column}=*" for column in partition_cols)])
        return StagedWrite(
            self._root.list(pattern) if count else [], schema, count, base_version
        )

    def publish(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None = None,
        *batches: Batch | None,
    ) -> WriteResult:
        """Commit ``staged``, overwriting the partitions in ``replacing`` (all by default)."""
        base, retained = self.version(staged.follows), []
        if replacing is not None:
            retained = [
                name for name in base.folders if _parse_partition(name) not in replacing
            ]
        applied = base.applied | {
            batch.source: batch.number for batch in batches if batch
        }
        version = Version(
            base.number + 1, retained + staged.folders, staged.schema, applied
        )
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        return WriteResult(self.path, staged.rows)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> WriteResult:
        """Overwrite the whole table or the given partitions, even if that leaves them empty."""
        return self.publish(self.draft(rows), partitions, batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> WriteResult:
        """Append ``rows`` to the table."""
        return self.publish(self.draft(rows), (), batch)

    def note(self, batch: Batch) -> None:
        """Mark ``batch`` as applied with a metadata-only commit."""
        current = self.version()
        self.publish(StagedWrite([], current.schema, 0, current.number), (), batch)

    def pack(self) -> None:
        """Compact partitions fragmented by many appends to bound their directory count."""
        if fragmented_partitions := self.partitions(least_runs=MANY_RUNS):
            self.replace(self.read(fragmented_partitions), fragmented_partitions)

    def unused_runs(self) -> list[str]:
        """List the directories of overwritten or failed runs for storage lifecycle rules to delete.

        For a run that is still referenced, only its overwritten partitions are listed.
        """
        in_use = set(self.version().folders)
        active_runs = set(map(_parse_run_id, in_use))
        depth = min(in_use, default="").count("/")
        stale = set(self._root.list("run=*" + "/*=*" * depth)) - in_use
        unused = [run for run in self._root.list("run=*") if run not in active_runs]
        unused += [
            folder for folder in sorted(stale) if _parse_run_id(folder) in active_runs
        ]
        return [f"{self.path}/{folder}" for folder in unused]

    def _newest(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self._versions.exists(_version_file_name(number))

        latest, step = self._newest_seen, 1
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect_left(range(latest + 1, latest + step), True, key=is_missing)
        self._newest_seen = latest
        return latest

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.expr(sql) for name, sql in self._partition_by.items()}
        )

    def _scan(self, folders: list[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _parse_run_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]
