"""Landing-to-bronze ingestion and bronze table maintenance."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import cached, checkpointed, run_concurrently
from tapelake.functions.paths import matches_glob
from tapelake.functions.times import EPOCH, utc_literal
from tapelake.lake import SUPERSEDED, Lake
from tapelake.operators import ingest as rules
from tapelake.operators.frames import union_by_name
from tapelake.operators.narrowing import semi_join, anti_join
from tapelake.sources.bronze import LEGACY_BATCH, convert_legacy_files
from tapelake.sources.tables import WriteResult

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestOptions:
    """Options for selecting which landing files to ingest.

    ``limit`` selects the first files in name order. Skipped files count toward the limit unless
    ``count_skipped`` is false.
    """

    pattern: str = rules.DEFAULT_PATTERN
    limit: int | None = None
    count_skipped: bool = True
    dry_run: bool = False

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 1:
            raise ValueError("The file limit must be at least 1.")


ALL_FILES = IngestOptions()


@dataclass(frozen=True)
class IngestResult:
    """File counts for an ingest run, with per-file outcomes in ``files``."""

    scanned: int
    moved: int
    skipped: int
    files: DataFrame = field(repr=False, compare=False)


def ingest(
    lake: Lake, landing: DataFrame, options: IngestOptions = ALL_FILES
) -> IngestResult:
    """Append pending files that contain valid JSON to bronze, exactly once.

    Files are identified by name and content, so touched or restored files are not re-ingested.
    Only files whose name and modification time are missing from the ledger are parsed; with a
    limit, only the first of those. A file counts as moved once it is in bronze: a single write
    stores it and marks it as ingested, so an interruption cannot lose or duplicate it. Per-file
    outcomes are recorded in the audit table ``last_ingest``.
    """
    ingest_number = lake.bronze.last_ingest_number() + 1
    ledger = lake.ledger()
    files = landing.filter(matches_glob(F.col("file_name"), options.pattern))
    known = ledger.entries_for(files)
    with _parse_new_files(files, known, options) as parsed:
        pending = parsed.filter(~F.col("is_taken"))
        if known is not None:
            previously_rejected = known.filter(~F.col("accepted")).join(
                files, rules.LISTING_COLUMNS, "left_semi"
            )
            pending = union_by_name([pending, previously_rejected])
        if options.limit is not None:
            pending = rules.apply_file_limit(
                pending, options.limit, options.count_skipped
            )
        # This action materializes the cache, so the concurrent writes do not each recompute it.
        scanned, moved, days = _summarize_pending_files(pending)
        outcomes = rules.with_outcomes(pending, lake.bronze.read(days))
        outcomes = outcomes.withColumn("ingest_number", F.lit(ingest_number))
        if options.dry_run:
            journal_rows = checkpointed(rules.to_journal_rows(outcomes))
            return _log_report(
                IngestResult(scanned, moved, scanned - moved, journal_rows)
            )

        journal = lake.audit("last_ingest")
        table = lake.bronze.table
        ledger_updates = union_by_name(
            [pending.filter("was_read"), parsed.filter("is_taken")]
        )
        writes = {
            "journal": partial(journal.draft, rules.to_journal_rows(outcomes)),
            "ledger": partial(ledger.draft, ledger_updates),
        }
        if moved:
            writes["bronze"] = partial(table.draft, rules.to_bronze_rows(outcomes))
        drafts = run_concurrently(lake.spark, writes)
    if moved:
        # Optimistic concurrency check: fail if another run has ingested since bronze was read.
        table.publish(
            replace(drafts["bronze"], follows=ingest_number - 1), replacing=()
        )
    ledger.publish(drafts["ledger"], ingest_number if moved else ingest_number - 1)
    journal.publish(drafts["journal"])
    return _log_report(
        IngestResult(
            scanned, moved, scanned - moved, journal.read_draft(drafts["journal"])
        )
    )


def get_pending_files(lake: Lake, landing: DataFrame) -> DataFrame:
    """Return the landing files that have not been ingested into bronze."""
    flagged = rules.with_ingested_flag(landing, lake.ledger().entries_for(landing))
    return flagged.filter(~F.col("is_taken")).select(*landing.columns)


def compact(lake: Lake) -> WriteResult:
    """Compact date partitions written by multiple ingests, and any legacy files, into large files.

    Already compacted partitions are skipped, and erased files are not restored. The new files are
    published only if every date matches its source on record count and on the checksum of paths
    and contents.
    """
    table = lake.bronze.table
    legacy_files = lake.inherited_bronze
    fragmented_partitions = table.partitions(least_runs=2)
    if not table.exists():
        files = lake.bronze.read()
    elif legacy_files is None:
        files = table.read(fragmented_partitions)
    else:
        unmigrated = legacy_files.join(
            table.read(), ["modified_at", "file_path"], "left_anti"
        )
        if (erased := lake.audit(SUPERSEDED)).exists():
            unmigrated = anti_join(unmigrated, erased.read().toDF("file_path"))
        files = union_by_name(
            [table.read(fragmented_partitions), convert_legacy_files(unmigrated)]
        )
    draft = table.draft(files)
    mismatch = _find_mismatched_dates(files, table.read_draft(draft)).first()
    if mismatch is not None:
        raise RuntimeError(
            f"The compacted copy of {mismatch.folder_date} differs from its source."
        )
    return table.publish(
        draft, fragmented_partitions, None if legacy_files is None else LEGACY_BATCH
    )


@contextmanager
def _parse_new_files(
    files: DataFrame, known: DataFrame | None, options: IngestOptions
) -> Iterator[DataFrame]:
    """Parse and cache new files. With a limit, widen the scan in name order until it is met."""
    new_files = files.select(*rules.LISTING_COLUMNS)
    scan_limit = options.limit
    if known is not None:
        new_files = new_files.join(known, rules.LISTING_COLUMNS, "left_anti")
    counts_toward_limit = ~F.col("is_taken") & (
        F.col("accepted") | F.lit(options.count_skipped)
    )
    while True:
        file_keys = (
            new_files
            if scan_limit is None
            else new_files.orderBy("file_name").limit(scan_limit)
        )
        candidates = (
            files
            if known is None and scan_limit is None
            else _fetch_files_by_name(files, file_keys)
        )
        with cached(rules.route(candidates, options.pattern)) as routed:
            parsed = rules.with_ingested_flag(routed, known).withColumn(
                "was_read", F.lit(True)
            )
            is_exhausted = scan_limit is None or routed.count() < scan_limit
            if (
                is_exhausted
                or parsed.filter(counts_toward_limit).count() >= options.limit
            ):
                yield parsed
                return
        scan_limit *= 4


def _fetch_files_by_name(files: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Return matching files, filtering on modification time to avoid opening most others."""
    file_keys = checkpointed(file_keys)
    time_range = file_keys.agg(F.min("modified_at"), F.max("modified_at")).first()
    candidates = files.filter(
        F.col("modified_at").between(
            *(utc_literal(bound or EPOCH) for bound in time_range)
        )
    )
    return semi_join(candidates, file_keys, rules.LISTING_COLUMNS)


def _summarize_pending_files(pending: DataFrame) -> tuple[int, int, list[str]]:
    """Return the pending and accepted file counts, and the accepted files' partition dates."""
    listings = pending.groupBy(*rules.LISTING_COLUMNS).agg(
        F.count("*").alias("rows"), F.max("folder_date").cast("string").alias("day")
    )
    daily_stats = listings.groupBy("day").agg(F.sum("rows"), F.max("rows")).collect()
    if any(max_occurrences > 1 for _, _, max_occurrences in daily_stats):
        raise RuntimeError("Landing lists a file twice, so nothing was moved.")
    accepted_by_day = {day: count for day, count, _ in daily_stats if day}
    return (
        sum(count for _, count, _ in daily_stats),
        sum(accepted_by_day.values()),
        list(accepted_by_day),
    )


def _log_report(report: IngestResult) -> IngestResult:
    log.info("%s", report)
    return report


def _find_mismatched_dates(source: DataFrame, target: DataFrame) -> DataFrame:
    checksum = F.xxhash64("file_path", "content").alias("checksum")
    signed = union_by_name(
        files.select("folder_date", checksum, F.lit(sign).alias("sign"))
        for sign, files in ((1, source), (-1, target))
    )
    diffs = signed.groupBy("folder_date").agg(
        F.sum("sign").alias("records"), F.bit_xor("checksum").alias("checksum")
    )
    return diffs.filter((F.col("records") != 0) | (F.col("checksum") != 0))
