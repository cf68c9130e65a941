"""Plain Parquet exports of tables, one directory per run, for tools that read files directly."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tapelake.execution import run_concurrently
from tapelake.functions.times import from_instant, lenient_time
from tapelake.sources.filesystem import Folder
from tapelake.sources.tables import WriteResult, write_and_count

_TIMESTAMP_PARSERS = {"timestamp": from_instant, "string": lenient_time}


def new_run_id() -> str:
    """Return the current UTC time as a sortable run ID, e.g. ``20260102T030405678901Z``."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}Z"


class Exports:
    """A directory of exports named ``<table>__<run id>``. Earlier runs are never modified."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def write(
        self, run_id: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, WriteResult]:
        """Export ``tables`` concurrently, renaming each staging directory once it is complete."""

        def export_table(name: str, df: DataFrame) -> WriteResult:
            row_count = write_and_count(df, f"{self.path}/_{name}")
            self._folder.reveal(f"_{name}", name)
            return WriteResult(f"{self.path}/{name}", row_count)

        tasks = {
            name: partial(export_table, f"{name}__{run_id}", tables[name])
            for name in tables
        }
        return run_concurrently(self._spark, tasks)

    def latest(self, table: str) -> DataFrame | None:
        """Read the current export of ``table``, or return ``None`` if there is none.

        A directory with the exact table name pins the export. Otherwise the latest run with
        data files is used, so incomplete runs are skipped.
        """
        for name in self._folder.list(table) + self._folder.list(f"{table}__*")[::-1]:
            if self._has_data(name):
                return _normalize_timestamps(
                    self._data_files().parquet(f"{self.path}/{name}")
                )
        return None

    def runs(self, table: str) -> DataFrame:
        """Return the ``folder`` and ``is_finished`` status of each run of ``table``."""
        statuses = [
            (name, self._has_data(name)) for name in self._folder.list(f"{table}__*")
        ]
        return self._spark.createDataFrame(
            statuses, "folder string, is_finished boolean"
        )

    def runs_after(self, table: str, folder: str) -> list[DataFrame]:
        """Read each completed run after ``folder``, adding a ``file_path`` prefixed by the run."""
        run_names = [name for name in self._folder.list(f"{table}__*") if name > folder]
        return [
            self._data_files()
            .parquet(f"{self.path}/{name}")
            .withColumn("file_path", F.concat(F.lit(f"{name}/"), "_metadata.file_name"))
            for name in filter(self._has_data, run_names)
        ]

    def folders(self) -> list[str]:
        """List the run directory paths for all tables."""
        return [f"{self.path}/{name}" for name in self._folder.list("*__*")]

    def _has_data(self, name: str) -> bool:
        files_df = self._data_files().load(f"{self.path}/{name}", format="binaryFile")
        return bool(files_df.inputFiles())

    def _data_files(self) -> DataFrameReader:
        return self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )


def _normalize_timestamps(df: DataFrame) -> DataFrame:
    """Normalize ``*_ts`` columns from any writer to UTC and drop rows where any is null."""
    timestamp_dtypes = {
        name: dtype for name, dtype in df.dtypes if name.endswith("_ts")
    }
    for name, dtype in timestamp_dtypes.items():
        if dtype in _TIMESTAMP_PARSERS:
            df = df.withColumn(name, _TIMESTAMP_PARSERS[dtype](F.col(name)))
    return df.dropna(subset=list(timestamp_dtypes))
