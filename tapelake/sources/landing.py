"""Read the landing zone as rows of ``file_name``, ``modified_at`` and ``content``.

Three layouts are supported: a directory of single-record files, a Parquet table of files,
and bundles, the multi-record JSON Lines files written by the envelope job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tapelake.functions.json_values import to_json_object
from tapelake.functions.paths import with_suffix
from tapelake.functions.times import EPOCH, from_instant, utc_literal
from tapelake.sources.filesystem import Folder, list_input_paths
from tapelake.sources.inputs import read_parquet, stream_parquet

LAYOUTS = ("files", "table", "bundles")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BUNDLE_SCHEMA = (
    "poll_id bigint, file_name string, polled_at timestamp_ntz, envelope string"
)


def binary_file_columns() -> list[Column]:
    """Return a binary file's ``modified_at`` and ``content`` columns; invalid UTF-8 becomes null.

    Filters on ``modified_at`` are pushed down to the listing, so excluded files are not opened.
    """
    return [
        from_instant(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    ]


def write_bundle(envelopes: DataFrame, landing_dir: str, name: str) -> str:
    """Write envelopes as JSON Lines to the new directory ``name`` and return its path.

    Each line contains an envelope plus the name and timestamp it would have as a standalone file.
    """
    landing = Folder(envelopes.sparkSession, landing_dir)
    fields = {column: F.col(column) for column in ("poll_id", "file_name", "envelope")}
    fields["polled_at"] = F.col("polled_at").cast("string")
    json_line = to_json_object(fields, verbatim="envelope")
    envelopes.select(json_line).write.text(f"{landing.path}/_{name}")
    landing.reveal(f"_{name}", name)
    return f"{landing.path}/{name}"


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all bundles under ``path``."""
    return spark.read.json(path, schema=_BUNDLE_SCHEMA, recursiveFileLookup=True)


@dataclass(frozen=True)
class Landing:
    """A landing zone at ``path`` in one of the ``LAYOUTS``."""

    path: str
    layout: str = "files"

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(f"The landing layout must be one of {', '.join(LAYOUTS)}.")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current landing files. In the ``files`` layout, empty ones are dated 1970-01-01.

        Filters on ``file_name`` prune the directory listing, so excluded files are not opened.
        """
        self._require(spark)
        if self.layout == "table":
            return read_parquet(spark, self.path, "landing_files")
        df = self.each_once(self._load(spark.read))
        return (
            df.unionByName(self._empty_files(spark)) if self.layout == "files" else df
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream landing files as they arrive."""
        self._require(spark)
        if self.layout == "table":
            return stream_parquet(spark, self.path, "landing_files", files_per_batch)
        options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        return self._load(spark.readStream.options(**options))

    def each_once(self, files: DataFrame) -> DataFrame:
        """Deduplicate ``files`` by name. Only bundles have duplicates, from redelivered polls."""
        return (
            files.dropDuplicates(["file_name"]) if self.layout == "bundles" else files
        )

    def _require(self, spark: SparkSession) -> None:
        folder = Folder(spark, self.path)
        if not folder.exists():
            raise FileNotFoundError(f"There is no landing zone at {self.path}.")
        if self.layout == "files":
            folder.require_all_names_visible()

    def _empty_files(self, spark: SparkSession) -> DataFrame:
        """Return a row for each empty file, since Spark lists them but produces no rows."""
        files_df = spark.read.load(
            self.path, format="binaryFile", schema=_BINARY_FILE_SCHEMA
        )
        file_name = F.substring_index("path", "/", -1)
        empty_files_df = (
            list_input_paths(files_df)
            .select(_decode_uri_segment(file_name))
            .subtract(files_df.select(file_name))
        )
        return empty_files_df.select("*", utc_literal(EPOCH), F.lit("")).toDF(
            "file_name", "modified_at", "content"
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.layout == "files":
            files_df = reader.load(
                self.path, format="binaryFile", schema=_BINARY_FILE_SCHEMA
            )
            file_name = _decode_uri_segment(F.col("_metadata.file_name"))
            return files_df.select(file_name.alias("file_name"), *binary_file_columns())
        records_df = reader.json(
            self.path, schema=_BUNDLE_SCHEMA, recursiveFileLookup=True
        )
        # Polls in the same microsecond share a file name, so add the poll ID to make it unique.
        return records_df.select(
            with_suffix(F.col("file_name"), F.col("poll_id").cast("string")).alias(
                "file_name"
            ),
            F.col("polled_at").alias("modified_at"),
            F.col("envelope").alias("content"),
        )


def _decode_uri_segment(segment: Column) -> Column:
    """Percent-decode a URI path segment. Unlike in form decoding, ``+`` is preserved."""
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
