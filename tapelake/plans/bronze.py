"""Plans for the landing zone and the bronze layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.jobs import bronze, sweep
from tapelake.lake import Lake
from tapelake.operators import bronze_audits, discovery, ingest
from tapelake.sources.inputs import read_input

log = logging.getLogger(__name__)


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid landing files into the existing bronze layer and return each file's outcome."""
    lake = Lake.scratch(spark, read_input(spark, data_dir, "bronze_files"))
    report = bronze.ingest(lake, read_input(spark, data_dir, "landing_files"))
    return report.files.drop("folder_date", "modified_at", "ingest_number")


def bronze_dry_run(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Preview an ingest of up to ``limit`` files, returning each file's action and destination."""
    preview = ingest.preview_ingest(read_input(spark, data_dir, "landing_files"), limit)
    preview = checkpointed(preview.drop("content"))
    log.info("Dry run: %s", ingest.count_ingest_outcomes(preview).first())
    action = F.when(F.col("accepted"), "move").otherwise("skip")
    return preview.select("file_name", "position", action.alias("action"), "folder")


def landing_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive landing files that are already in bronze and report why the others remain."""
    lake = Lake.scratch(spark, read_input(spark, data_dir, "bronze_files"))
    report = sweep.archive_landing_files(
        lake, read_input(spark, data_dir, "landing_files")
    )
    log.info("%s", report)
    return report.files.drop("destination")


def landing_stuck_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files stuck in landing because they are ineligible for ingestion, with the reason."""
    return ingest.find_ineligible_files(read_input(spark, data_dir, "landing_files"))


def bronze_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and type in bronze to detect new fields and type conflicts."""
    return discovery.build_field_inventory(read_input(spark, data_dir, "bronze_files"))


def bronze_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the wrong date partition, which a read of their actual date would miss."""
    return bronze_audits.find_misplaced_files(
        read_input(spark, data_dir, "bronze_files")
    )


def bronze_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file contents, which are counted more than once in gold."""
    return bronze_audits.find_duplicate_contents(
        read_input(spark, data_dir, "bronze_files")
    )


def bronze_yield_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze files per date by outcome: trade, tick or rejected."""
    return bronze_audits.count_daily_file_outcomes(
        read_input(spark, data_dir, "bronze_files")
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-record files and return the size and hash of each stored record."""
    lake = Lake.scratch(spark, read_input(spark, data_dir, "bronze_files"))
    log.info("%s", bronze.compact(lake))
    return lake.bronze.table.read().select(
        "file_path",
        "folder_date",
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )
