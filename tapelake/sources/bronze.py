"""The bronze layer: every accepted file, unmodified, partitioned by ``year=/month=/day=``.

Each file is stored as one row, so a daily partition holds a few large Parquet files instead of
millions of small ones. Each row also records its source landing file and ingest number, so
bronze doubles as the log of what has been ingested and when.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.paths import folder_date
from tapelake.operators.frames import union_by_name
from tapelake.schemas import INPUT_SCHEMAS
from tapelake.sources.filesystem import Folder
from tapelake.sources.inputs import empty_dataframe, read_parquet
from tapelake.sources.landing import binary_file_columns
from tapelake.sources.tables import Batch, Table

# Records that the legacy files have been copied into the table.
LEGACY_BATCH = Batch("inherited", 0)

_BY_FOLDER_DATE = {
    "year": "substring_index(cast(folder_date AS string), '-', 1)",
    "month": "substring(cast(folder_date AS string), -5, 2)",
    "day": "substring(cast(folder_date AS string), -2, 2)",
}


def read_legacy_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy bronze layer stored as date-partitioned single-record files or as a table."""
    folder = Folder(spark, path)
    if folder.last("year=*") is None:
        return read_parquet(spark, path, "bronze_files")
    folder.require_all_names_visible()
    files = spark.read.format("binaryFile").load(f"{path}/year=*/month=*/day=*")
    file_path = F.substring_index("path", "/", -4)
    return files.select(
        file_path.alias("file_path"),
        folder_date(file_path).alias("folder_date"),
        *binary_file_columns(),
    )


def convert_legacy_files(files: DataFrame) -> DataFrame:
    """Convert legacy files to the bronze table schema, assigning them ingest number 0."""
    return files.select(
        "file_path",
        "folder_date",
        "modified_at",
        "content",
        F.lit(None).cast("string").alias("landing_name"),
        F.lit(0).alias("ingest_number"),
    )


class Bronze:
    """The bronze layer stored at ``path``.

    ``inherited`` holds the files of a legacy bronze layer. They are read in place until compaction
    copies them into the table, so migrating an existing lake needs no upfront rewrite.
    """

    def __init__(
        self, spark: SparkSession, path: str, inherited: DataFrame | None = None
    ) -> None:
        self.table = Table(spark, path, _BY_FOLDER_DATE)
        self.inherited = inherited

    def read(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Read all files, or only the partitions for ``days``, pruning the rest."""
        dfs = []
        if self.table.exists():
            dfs.append(
                self.table.read(None if days is None else set(map(_folder, days)))
            )
        if self.inherited is not None and not self.table.has_applied(LEGACY_BATCH):
            dates = [F.expr(f"DATE '{day}'") for day in days or ()]
            date_filter = (
                F.lit(True) if days is None else F.col("folder_date").isin(dates)
            )
            dfs.append(convert_legacy_files(self.inherited.filter(date_filter)))
        if not dfs:
            return convert_legacy_files(
                empty_dataframe(self.table.spark, INPUT_SCHEMAS["bronze_files"])
            )
        return union_by_name(dfs)

    def last_ingest_number(self) -> int:
        """Return the ``ingest_number`` high-water mark, exceeded only by future ingests."""
        return self.table.version().number

    def ingested_after(self, ingest_number: int) -> DataFrame:
        """Read the files ingested after ``ingest_number``, without scanning older folders."""
        if ingest_number < 0 or not self.table.exists():
            files = self.read()
        else:
            files = self.table.read(added_after=ingest_number)
        return files.filter(F.col("ingest_number") > ingest_number)


def _folder(day: date | str) -> str:
    return "year={}/month={}/day={}".format(*str(day).rsplit("-", 2))
