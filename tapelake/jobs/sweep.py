"""Clean up landing files that are already in bronze, for example after a restore."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.lake import Lake
from tapelake.operators.ingest import content_digest, plan_landing_cleanup
from tapelake.operators.narrowing import semi_join

_FILE_KEY_COLUMNS = ["file_name", "digest"]


@dataclass(frozen=True)
class SweepResult:
    """File counts for a cleanup run, with each file's action and destination in ``files``."""

    scanned: int
    archived: int
    kept: int
    files: DataFrame = field(repr=False, compare=False)


def archive_landing_files(
    lake: Lake, landing: DataFrame, mark_ingested: bool = False, dry_run: bool = False
) -> SweepResult:
    """Idempotently copy files verified to be in bronze to the ``landing_archive`` audit table.

    With ``mark_ingested``, they are also recorded in the ledger as ingested: they are no longer
    pending, later ingests skip them, and storage may expire them. Nothing is deleted.
    """
    archive = lake.audit("landing_archive")
    should_archive = F.col("action") == "archive"
    plan = checkpointed(plan_landing_cleanup(landing, lake.bronze.read()))
    num_scanned, num_archived = plan.agg(
        F.count("*"), F.count_if(should_archive)
    ).first()
    if num_archived and not dry_run:
        eligible = unarchived = plan.filter(should_archive)
        if archive.exists():
            unarchived = eligible.join(archive.read(), _FILE_KEY_COLUMNS, "left_anti")
        archive.append(
            semi_join(
                landing.select("*", content_digest()), unarchived, _FILE_KEY_COLUMNS
            )
        )
        if mark_ingested:
            ingest_number = lake.bronze.last_ingest_number()
            ledger = lake.ledger()
            ledger.publish(
                ledger.draft(eligible.withColumn("accepted", F.lit(True))),
                ingest_number,
            )
    files = plan.withColumn("destination", F.when(should_archive, archive.path))
    return SweepResult(
        num_scanned,
        num_archived,
        num_scanned - num_archived,
        files.drop("modified_at", "digest"),
    )
